"""Game log maintenance: quarantine invalid rows and compact files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, expr, length, lit, when

from seasonstats.files import join_path
from seasonstats.functions.aggregates import DECISIONS, row_count
from seasonstats.operators.joins import join_lookup
from seasonstats.plans.games import LINE_KEY, with_season
from seasonstats.session import run_concurrently
from seasonstats.sinks.table import VersionedTable
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import (
    BATTER_DAILY,
    BATTING_COUNTS,
    PITCHER_DAILY,
    PITCHING_COUNTS,
    RawTable,
)
from seasonstats.workspace import materialize, output_folder

# Rejection reason -> SQL predicate matching invalid rows. The first matching rule is reported.
BATTING_VALIDATION_RULES = {
    "no_date": "game_date IS NULL",
    "missing_count": "pa IS NULL OR ab IS NULL OR h IS NULL",
    "negative_count": f"least({', '.join(BATTING_COUNTS)}) < 0",
    "hits_over_ab": "h > ab",
    "ab_over_pa": "ab > pa",
    "extra_bases_over_hits": "nvl(doubles, 0L) + nvl(triples, 0L) + nvl(hr, 0L) > h",
    "future_date": "game_date > date(loaded_at)",
}
PITCHING_VALIDATION_RULES = {
    "no_date": "game_date IS NULL",
    "missing_count": "ip IS NULL OR h IS NULL OR r IS NULL OR er IS NULL",
    "negative_count": f"least(ip, {', '.join(PITCHING_COUNTS)}) < 0",
    "ip_not_in_thirds": "abs(3 * ip - rint(3 * ip)) > 0.01",
    "earned_over_runs": "er > r",
    "home_runs_over_hits": "hr > h",
    "unknown_decision": f"res NOT IN {tuple(DECISIONS.values())}",
    "future_date": "game_date > date(loaded_at)",
}


def validate(games: DataFrame, rules: Mapping[str, str], output_dir: str) -> DataFrame:
    """Split a game log into ``accepted`` and ``quarantine`` tables and summarize the latter.

    Each row is written in full to exactly one table, with a ``reason`` if quarantined. A rerun
    overwrites both. The summary has one row per line key and reason, with the count in ``copies``.
    """
    spark = games.sparkSession
    accepted = VersionedTable(spark, join_path(output_dir, "accepted"))
    quarantine = VersionedTable(spark, join_path(output_dir, "quarantine"))
    reason = coalesce(
        *(when(expr(predicate), name) for name, predicate in rules.items())
    )
    validated = games.withColumn("reason", reason)
    writes = [
        partial(accepted.overwrite, validated.where("reason IS NULL").drop("reason")),
        partial(quarantine.overwrite, validated.where("reason IS NOT NULL")),
    ]
    run_concurrently(spark, writes)
    return quarantine.read().groupBy(*LINE_KEY, "reason").agg(row_count("copies"))


def _validate_log(
    reader: RawTableReader,
    log_table: RawTable,
    rules: Mapping[str, str],
    output_root: str | None,
) -> DataFrame:
    """Validate a log, writing to a directory named after it so logs can share an output root."""
    output_dir = join_path(
        output_folder(reader.spark, output_root, "validation"), log_table.name
    )
    return validate(reader.read(log_table, undeclared=True), rules, output_dir)


def game_log_validation(
    spark: SparkSession, data_root: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine invalid or incomplete batting rows with a reason, and write the valid rows."""
    return _validate_log(
        RawTableReader(spark, data_root),
        BATTER_DAILY,
        BATTING_VALIDATION_RULES,
        output_root,
    )


def pitching_log_validation(
    spark: SparkSession, data_root: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine pitching rows that would distort a season document, and write the valid rows.

    Besides impossible values, this rejects innings written like 5.1, which the aggregation treats
    as a plain decimal, and results that it doesn't recognize as a decision.
    """
    return _validate_log(
        RawTableReader(spark, data_root),
        PITCHER_DAILY,
        PITCHING_VALIDATION_RULES,
        output_root,
    )


def game_log_compaction(
    spark: SparkSession, data_root: str, output_root: str | None = None
) -> DataFrame:
    """Compact the batter game log into one deduplicated table partitioned by season.

    A rerun overwrites the table, which is also readable as plain Parquet. Returns, per season, the
    input row count and statistics read back from the table: rows, players, hits and max note length.
    """
    games = with_season(
        RawTableReader(spark, data_root).read(BATTER_DAILY, undeclared=True)
    )
    # Materialize the counts before writing, because the table may be compacted in place.
    input_counts = materialize(games.groupBy("season").agg(row_count("rows_in")))
    table = VersionedTable(
        spark, output_folder(spark, output_root, "game-log"), by_season=True
    )
    table.overwrite(games.distinct())
    by_season = table.read().groupBy("season")
    output_stats = by_season.agg(
        row_count("rows_out"),
        count_distinct("player_id").alias("players"),
        coalesce(F.sum("h"), lit(0)).alias("hits"),
        F.max(length("note")).alias("longest_note"),
    )
    return join_lookup(input_counts, output_stats, ["season"])
