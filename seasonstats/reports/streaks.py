"""Hitting streaks.

Streaks depend on row order, and a skewed player id can account for a large share of the rows.
Each player-season is therefore range-partitioned into slices, and each slice is reduced to at
most three rows: its leading streak, its trailing streak and its longest interior streak. Only
these summaries are shuffled together to merge streaks that span slice boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from seasonstats.operators.ordered import SLICE, with_range_slices
from seasonstats.operators.sizing import estimate_task_count
from seasonstats.plans.games import deduplicate_game_lines
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import BATTER_DAILY, PLAYER_SEASON

GAME_ORDER = ("game_date", "loaded_at")


def _longest_streak() -> Column:
    """Return an aggregate expression for the longest streak, choosing the earliest on ties."""
    streak = struct("length", "start_date", "end_date")
    return min_by(streak, struct(-col("length"), "run")).alias("best")


def _streaks_by_slice(game_lines: DataFrame, num_partitions: int) -> DataFrame:
    """Find the streaks in each slice; ``run`` n is the streak after its n-th hitless game."""
    cumulative_window = Window.partitionBy(*PLAYER_SEASON, SLICE).orderBy(*GAME_ORDER)
    hit_date = when(col("hit"), col("game_date"))
    return (
        with_range_slices(game_lines, PLAYER_SEASON, GAME_ORDER, num_partitions)
        .repartition(num_partitions, *PLAYER_SEASON, SLICE)
        .withColumn("run", count_if(~col("hit")).over(cumulative_window))
        .groupBy(*PLAYER_SEASON, SLICE, "run")
        .agg(
            count_if("hit").alias("length"),
            F.min(hit_date).alias("start_date"),
            F.max(hit_date).alias("end_date"),
        )
    )


def _summarize_slice_streaks(streaks: DataFrame) -> DataFrame:
    """Keep each slice's first, last and longest interior streak; ``others`` counts the rest."""
    last_run_id = F.max("run").over(Window.partitionBy(*PLAYER_SEASON, SLICE))
    segment = when(col("run") == 0, 0).when(col("run") < last_run_id, 1).otherwise(2)
    other_count = greatest(count_if(col("length") > 0) - 1, lit(0))
    return (
        streaks.withColumn("part", segment)
        .groupBy(*PLAYER_SEASON, SLICE, "part")
        .agg(_longest_streak(), other_count.alias("others"))
        .select(*PLAYER_SEASON, SLICE, "part", "best.*", "others")
    )


def _merge_boundary_streaks(slice_summaries: DataFrame) -> DataFrame:
    """Merge each slice's leading streak (before any hitless game) into the preceding streak."""
    cumulative_window = Window.partitionBy(*PLAYER_SEASON).orderBy(SLICE, "part")
    return (
        slice_summaries.withColumn(
            "run", count_if(col("part") > 0).over(cumulative_window)
        )
        .groupBy(*PLAYER_SEASON, "run")
        .agg(
            F.sum("length").alias("length"),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("others").alias("others"),
        )
    )


def hitting_streaks(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the longest streak, streak count and final streak for each batter-season with a hit.

    A game with an at bat but no hit ends a streak. Games with neither are ignored.
    """
    games = RawTableReader(spark, data_root).read(BATTER_DAILY).where("h > 0 OR ab > 0")
    game_lines = deduplicate_game_lines(
        games, (col("h") > 0).eqNullSafe(True).alias("hit")
    )
    num_partitions = estimate_task_count(games)
    streaks = _merge_boundary_streaks(
        _summarize_slice_streaks(
            _streaks_by_slice(game_lines, num_partitions)
        ).repartition(num_partitions, *PLAYER_SEASON)
    )
    season_stats = streaks.groupBy(*PLAYER_SEASON).agg(
        _longest_streak(),
        (count_if(col("length") > 0) + F.sum("others")).alias("streaks"),
        max_by("length", "run").alias("closing"),
    )
    return (
        season_stats.where("streaks > 0")
        .select(*PLAYER_SEASON, "best.*", "streaks", "closing")
        .withColumnRenamed("length", "longest")
    )
