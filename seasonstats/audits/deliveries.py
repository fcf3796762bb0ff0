"""Ingestion audits: late-arriving data, duplicates, corrections and wrongly selected files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    year,
)

from seasonstats.functions.aggregates import row_count, sums_or_zero
from seasonstats.operators.frames import union_by_name
from seasonstats.operators.joins import join_lookup
from seasonstats.operators.ordered import with_previous
from seasonstats.plans.games import LINE_KEY, filter_dated_games, ingestion_lag_days
from seasonstats.plans.sheets import qualification_thresholds
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.roster import listed_entries
from seasonstats.sources.schemas import (
    BATTER_DAILY,
    BATTER_ROSTER,
    BATTER_YEARLY,
    FIELDING,
    GAME_LOGS,
    PLAYER_SEASON,
    TEAM_YEARLY,
)
from seasonstats.workspace import materialize

TRACKED_FIELDING_FIELDS = ("g", "ip", "po", "assists", "errors", "sb", "cs")


def late_rows_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Report the ingestion lag in days after the game, per game log and season.

    Use it to size the lookback window of a nightly or streaming load. The 99th percentile is
    exact: it is computed from a histogram of lag days, whose size is bounded by the date range.
    """
    reader = RawTableReader(spark, data_root)
    lines = union_by_name(
        filter_dated_games(games).select(
            lit(log.name).alias("source"),
            "season",
            ingestion_lag_days().alias("delay"),
            (year("loaded_at") > col("season")).alias("next_year"),
        )
        for log, games in zip(GAME_LOGS, reader.read_all(*GAME_LOGS))
    )
    delay_counts = lines.groupBy("source", "season", "delay").agg(
        row_count("lines"), count_if("next_year").alias("next_year")
    )
    season_window = Window.partitionBy("source", "season")
    cumulative_count = F.sum("lines").over(season_window.orderBy("delay"))
    covers_99_percent = 100 * cumulative_count >= 99 * F.sum("lines").over(
        season_window
    )
    delay = col("delay")
    buckets = {
        "early": delay < 0,
        "same_day": delay == 0,
        "within_week": delay.between(1, 7),
        "within_month": delay.between(8, 30),
        "later": delay > 30,
    }
    return (
        delay_counts.withColumn("sufficient_delay", when(covers_99_percent, delay))
        .groupBy("source", "season")
        .agg(
            F.sum("lines").alias("total"),
            *(
                F.sum(col("lines") * cond.cast("int")).alias(name)
                for name, cond in buckets.items()
            ),
            F.sum("next_year").alias("next_year"),
            F.max("delay").alias("max_delay"),
            F.min("sufficient_delay").alias("p99_delay"),
        )
    )


def double_delivery_audit(spark: SparkSession, data_root: str) -> DataFrame:
    """Find batter-seasons whose published totals include duplicate game lines.

    The season documents don't deduplicate deliveries. ``extra_g``, ``extra_pa`` and ``extra_h``
    are the amounts contributed by duplicates, and ``qualified_by_copies`` flags batters who would
    not qualify without them.
    """
    reader = RawTableReader(spark, data_root)
    games, sheets, clubs = reader.read_all(BATTER_DAILY, BATTER_YEARLY, TEAM_YEARLY)
    lines = games.groupBy(*LINE_KEY, "pa", "h").agg(row_count("copies"))
    metrics = {
        "g": "copies",
        "extra_g": "copies - 1",
        "pa": "copies * pa",
        "extra_pa": "(copies - 1) * pa",
        "h": "copies * h",
        "extra_h": "(copies - 1) * h",
    }
    line_metrics = filter_dated_games(lines).withColumns(
        {name: F.expr(expr) for name, expr in metrics.items()}
    )
    inflated = (
        line_metrics.groupBy(*PLAYER_SEASON)
        .agg(*sums_or_zero(*metrics))
        .where("extra_g > 0")
    )
    flag_expr = (
        "(pa >= needed AND pa - extra_pa < needed) IS TRUE AS qualified_by_copies"
    )
    joined = inflated.join(
        qualification_thresholds(sheets, clubs), list(PLAYER_SEASON), "left"
    )
    return joined.selectExpr(*inflated.columns, flag_expr)


def fielding_field_changes(spark: SparkSession, data_root: str) -> DataFrame:
    """Build a field-level change log of refetched fielding records, with old and new values."""
    fields = TRACKED_FIELDING_FIELDS
    fielding = RawTableReader(spark, data_root).read(FIELDING)
    versions = fielding.select(*FIELDING.key, "loaded_at", *fields).distinct()
    comparisons = [
        struct(
            lit(name).alias("field"),
            col("previous")[name].cast("double").alias("old_value"),
            col(name).cast("double").alias("new_value"),
        )
        for name in fields
    ]
    return (
        with_previous(versions, FIELDING.key, "loaded_at", struct(*fields))
        .where("previous IS NOT NULL")
        .select(*FIELDING.key, "loaded_at", inline(array(*comparisons)))
        .where("old_value IS DISTINCT FROM new_value")
    )


def _extract_digit_sequences(files: DataFrame, lengths: list[int]) -> DataFrame:
    """Extract the distinct digit substrings of the given lengths from each file path."""
    overlapping_matches = [
        regexp_extract_all("source_file", lit(f"(?=([0-9]{{{length}}}))"))
        for length in lengths
    ]
    entry = explode(array_distinct(concat(*overlapping_matches)))
    return files.select("source_file", entry.alias("entry"))


def roster_path_match(spark: SparkSession, data_root: str) -> DataFrame:
    """List the game log files selected by matching roster ids as substrings of the path.

    With substring matching, 123 also selects 61234.parquet, and an empty roster selects every
    file. ``entries`` counts the roster entries found in a path, and ``on_roster`` is false if none
    of the file's players is on the roster. The batter job matches on player id instead.

    Digit substrings are extracted from each path and equi-joined to the entries, which avoids a
    cross join with the roster.
    """
    games, roster = RawTableReader(spark, data_root).read_all(
        BATTER_DAILY, BATTER_ROSTER
    )
    entries = listed_entries(roster)
    listed = entries.select("player_id", lit(True).alias("listed")).distinct()
    players = games.groupBy("source_file", "player_id").agg(row_count("games"))
    files = (
        join_lookup(players, listed, ["player_id"])
        .groupBy("source_file")
        .agg(F.sum("games").alias("games"), (count("listed") > 0).alias("on_roster"))
    )
    # Safe to collect: entries have at most MAX_ID_DIGITS digits, which bounds the list size.
    (lengths,) = entries.agg(sort_array(collect_set(F.length("entry")))).first()
    if lengths:
        files = materialize(files)
        sequences = _extract_digit_sequences(files, lengths)
        matches = join_lookup(
            sequences, entries.select("entry").distinct(), ["entry"], "left_semi"
        )
        selected = files.join(
            matches.groupBy("source_file").agg(row_count("entries")), "source_file"
        )
    else:
        selected = files.withColumn("entries", lit(0).cast("bigint"))
    return selected.select("source_file", "games", "entries", "on_roster")
