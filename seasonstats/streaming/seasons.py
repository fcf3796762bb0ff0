"""Running season totals, kept in Spark's state store.

The cost of a micro-batch depends on its size, not on the length of the history. Each batch
appends full totals rather than increments to its table, so replays are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from seasonstats.functions.aggregates import (
    closing_value,
    decision_counts,
    row_count,
    sums_or_zero,
)
from seasonstats.functions.rates import batting_average
from seasonstats.plans.games import filter_dated_games, season_totals, with_outs
from seasonstats.plans.sheets import qualification_thresholds
from seasonstats.sinks.table import TOMBSTONE
from seasonstats.sources.schemas import BATTERS, PITCHERS, PLAYER_SEASON, TEAM_YEARLY
from seasonstats.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from seasonstats.workspace import materialize


def stream_pitcher_season_totals(
    spark: SparkSession,
    data_root: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain pitchers' season totals, decisions and latest reported ERA in ``season_totals``."""
    job = StreamJob(spark, data_root, folder, pace)
    games_df = filter_dated_games(with_outs(job.read(PITCHERS.games)))
    totals_df = games_df.groupBy(*PLAYER_SEASON).agg(
        row_count("g"),
        *sums_or_zero("outs", "h", "bb", "so", "er"),
        *decision_counts(),
        F.max("game_date").alias("last_game"),
        closing_value("season_era").alias("era"),
    )
    table = job.table("season_totals", PLAYER_SEASON)
    job.on_batch("season_totals", totals_df, table.append)
    job.run()
    return table.read()


def stream_qualified_batters(
    spark: SparkSession,
    data_root: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the batters with enough plate appearances to qualify in ``qualified_batters``.

    Thresholds are computed from the stat sheets at job start. A batter is re-evaluated whenever
    one of their games arrives, and is deleted from the table if below the threshold.
    """
    job = StreamJob(spark, data_root, folder, pace)
    thresholds_df = materialize(
        qualification_thresholds(*job.records.read_all(BATTERS.sheets, TEAM_YEARLY))
    )
    totals_df = season_totals(job.read(BATTERS.games), "pa", "ab", "h")
    updates_df = totals_df.join(thresholds_df, list(PLAYER_SEASON)).select(
        *thresholds_df.columns,
        "pa",
        batting_average().alias("avg"),
        expr(f"pa < needed AS {TOMBSTONE}"),
    )
    table = job.table("qualified_batters", PLAYER_SEASON)
    job.on_batch("qualified_batters", updates_df, table.append)
    job.run()
    return table.read()
