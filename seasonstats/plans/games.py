"""Daily and season aggregations of game logs.

A catch-all player id can heavily skew a log. These functions reduce the log with map-side partial
aggregation, after which a player's row count is bounded by the number of dates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, year

from seasonstats.functions.aggregates import (
    closing_value,
    decision_counts,
    row_count,
    nullable_sums,
    sums_or_zero,
)
from seasonstats.functions.innings import outs
from seasonstats.operators.sizing import repartition_if_needed
from seasonstats.sources.schemas import PLAYER_DAY, PLAYER_SEASON

# Deduplication key for game lines. The two lines of a doubleheader have different load times.
LINE_KEY = (*PLAYER_DAY, "loaded_at")


def with_season(games: DataFrame) -> DataFrame:
    """Add ``season``, the year of ``game_date``, or null if the date is missing."""
    return games.withColumn("season", year("game_date"))


def with_outs(games: DataFrame) -> DataFrame:
    return games.withColumn("outs", outs())


def filter_dated_games(games: DataFrame) -> DataFrame:
    """Drop rows with a null ``game_date`` and add ``season``."""
    return with_season(games.where("game_date IS NOT NULL"))


def played_before(season: int) -> Column:
    """Match games before ``season``, using the raw date so predicate pushdown skips row groups."""
    return expr(f"game_date < DATE '{season:04d}-01-01'")


def played_in(season: int) -> Column:
    return ~played_before(season) & played_before(season + 1)


def ingestion_lag_days() -> Column:
    """Return the days from ``game_date`` to ``loaded_at``; negative if loaded before the game."""
    return expr("datediff(date(loaded_at), game_date)")


def deduplicate_game_lines(games: DataFrame, *columns: Column | str) -> DataFrame:
    """Return dated game lines with the given columns, removing duplicate deliveries."""
    lines = games.select(*LINE_KEY, *columns).where("game_date IS NOT NULL")
    return with_season(repartition_if_needed(lines, PLAYER_DAY).distinct())


def day_totals(games: DataFrame, *stat_cols: str) -> DataFrame:
    """Count games (``g``) and sum ``stat_cols`` per player and date, adding ``season``."""
    return filter_dated_games(
        games.groupBy(*PLAYER_DAY).agg(row_count("g"), *sums_or_zero(*stat_cols))
    )


def season_totals(games: DataFrame, *stat_cols: str) -> DataFrame:
    """Count dated games (``g``) and sum ``stat_cols`` per player and season."""
    return (
        filter_dated_games(games)
        .groupBy(*PLAYER_SEASON)
        .agg(row_count("g"), *sums_or_zero(*stat_cols))
    )


def pitching_totals(games: DataFrame, *stat_cols: str) -> DataFrame:
    """Compute ``season_totals`` for a pitching log, including outs and decisions."""
    seasons = filter_dated_games(with_outs(games)).groupBy(*PLAYER_SEASON)
    return seasons.agg(
        row_count("g"), *sums_or_zero("outs", *stat_cols), *decision_counts()
    )


def aggregate_player_seasons(
    games: DataFrame, running_col: str, *additive_aggs: Column
) -> DataFrame:
    """Compute totals, ``last_game`` and the final ``running_col`` per player-season in one pass.

    ``running_col`` is a season-to-date stat such as batting average; if the last date has several
    values, the highest is used. Comparing (date, value) structs would make Spark sort the whole
    log, because it can only hash-aggregate primitive numbers. The pair is therefore packed into a
    bigint, with the value in thousandths. The rare value that can't be packed exactly gets its own
    group, and only those partial aggregates are then compared as structs.
    """
    thousandths = f"try_cast(rint({running_col} * 1000) AS int)"
    inexact_value = expr(
        f"if({thousandths} / 1000 = {running_col}, NULL, {running_col})"
    )
    packed_key = f"shiftleft(bigint(unix_date(game_date)), 33) + coalesce({thousandths}, -{2**32})"
    grouped = filter_dated_games(games).groupBy(
        *PLAYER_SEASON, inexact_value.alias("unusual")
    )
    partial_totals = grouped.agg(
        F.max("game_date").alias("game_date"),
        expr(f"max_by({running_col}, {packed_key}) AS {running_col}"),
        *additive_aggs,
    )
    return partial_totals.groupBy(*PLAYER_SEASON).agg(
        *nullable_sums(*partial_totals.columns[-len(additive_aggs) :]),
        F.max("game_date").alias("last_game"),
        closing_value(running_col).alias(running_col),
    )
