"""Alerts for overworked pitchers.

The job maintains daily totals per pitcher. After each micro-batch it recomputes alerts
incrementally, only for the rolling periods that overlap the dates of a pitcher's new game lines.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, date_sub, explode, expr, when

from seasonstats.functions.aggregates import nullable_sums
from seasonstats.operators.sizing import estimate_task_count
from seasonstats.plans.games import LINE_KEY, day_totals, with_outs
from seasonstats.sinks.merging import merge_increments, build_replacement_rows
from seasonstats.sinks.table import Progress, VersionedTable
from seasonstats.sources.schemas import PITCHER_DAILY, PLAYER_DAY
from seasonstats.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from seasonstats.workspace import materialized

PERIOD_DAYS = 7
OUTINGS_ALERT_THRESHOLD = 4
OUTS_ALERT_THRESHOLD = 45


def workload_alerts(days: DataFrame) -> DataFrame:
    """Return the periods that reach a threshold, given ``g`` and ``outs`` per pitcher and day."""
    period_ends = array(
        *(date_add("game_date", offset) for offset in range(PERIOD_DAYS))
    )
    # Shuffle before exploding into periods. Rows per pitcher are bounded by the number of days.
    periods_df = (
        days.repartition(estimate_task_count(days, PERIOD_DAYS), "player_id")
        .withColumn("period_end", explode(period_ends))
        .groupBy("player_id", "period_end")
        .agg(*nullable_sums("g", "outs"))
    )
    high_outings = col("g") >= OUTINGS_ALERT_THRESHOLD
    high_outs = col("outs") >= OUTS_ALERT_THRESHOLD
    reason = (
        when(high_outings & high_outs, "both")
        .when(high_outings, "outings")
        .otherwise("outs")
    )
    season = F.year("period_end")
    return periods_df.where(high_outings | high_outs).withColumns(
        {"reason": reason, "season": season}
    )


def _affected_date_ranges(lines: DataFrame) -> DataFrame:
    """Return the date bounds of the periods affected by ``lines``, per ``pitcher`` and year."""
    group_keys = col("player_id").alias("pitcher"), F.year("game_date").alias("year")
    return lines.groupBy(*group_keys).agg(
        date_sub(F.min("game_date"), PERIOD_DAYS - 1).alias("first_day"),
        F.min("game_date").alias("first_end"),
        date_add(F.max("game_date"), PERIOD_DAYS - 1).alias("last_end"),
    )


def _alert_changes(
    days: VersionedTable, alerts: VersionedTable, ranges_df: DataFrame
) -> DataFrame:
    """Return the alerts to upsert or delete within the given date ranges."""

    def filter_to_ranges(
        date_column: str, start_column: str, df: DataFrame
    ) -> DataFrame:
        in_range = expr(
            f"player_id = pitcher AND {date_column} BETWEEN {start_column} AND last_end"
        )
        return df.join(ranges_df, in_range, "left_semi")

    filter_periods = partial(filter_to_ranges, "period_end", "first_end")
    filter_days = partial(filter_to_ranges, "game_date", "first_day")
    years_df = ranges_df.selectExpr(
        "explode(sequence(year(first_day), year(last_end)))"
    ).distinct()
    seasons = [year for (year,) in years_df.collect()]
    recomputed_df = filter_periods(
        workload_alerts(days.read(seasons, keep=filter_days))
    )
    return build_replacement_rows(
        alerts.read(seasons, keep=filter_periods), recomputed_df, alerts.key
    )


def update_alerts(
    days: VersionedTable, alerts: VersionedTable, lines: DataFrame, progress: Progress
) -> None:
    """Merge new lines into the daily totals, then recompute alerts. Both steps are idempotent."""
    merge_increments(days, day_totals(lines, "outs"), progress)
    if alerts.head() is None:
        alerts.append(workload_alerts(days.read()))
    else:
        with materialized(_affected_date_ranges(lines)) as ranges_df:
            alerts.append(_alert_changes(days, alerts, ranges_df))


def stream_pitcher_workload_alerts(
    spark: SparkSession,
    data_root: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain alerts in ``workload_alerts`` for seven-day periods with too many outings or outs.

    Periods are sliding windows: one ends on every calendar day, with or without a game.
    """
    job = StreamJob(spark, data_root, folder, pace)
    days = job.table("workload_days", (*PLAYER_DAY, "season"), by_season=True)
    alerts = job.table(
        "workload_alerts", ("player_id", "period_end", "season"), by_season=True
    )
    games_df = with_outs(job.read(PITCHER_DAILY).where("game_date IS NOT NULL"))
    lines_df = games_df.select(*LINE_KEY, "outs")
    job.on_new_lines("workload_alerts", lines_df, partial(update_alerts, days, alerts))
    job.run()
    return alerts.read().drop("season")
