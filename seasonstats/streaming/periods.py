"""Weekly and daily aggregates, updated incrementally from each batch's new records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, trunc, when, year

from seasonstats.functions.aggregates import row_count, nullable_sums, sums_or_zero
from seasonstats.functions.rates import batting_average
from seasonstats.operators.frames import with_labels, union_by_name
from seasonstats.plans.games import LINE_KEY, ingestion_lag_days, with_season
from seasonstats.sinks.merging import merge_increments, merge_into
from seasonstats.sinks.table import Progress
from seasonstats.sources.schemas import BATTER_DAILY, PITCHER_DAILY
from seasonstats.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

OVERDUE_AFTER_DAYS = 14

WEEK_KEY = ("player_id", "week_start", "season")
WEEK_COUNTS = ("pa", "ab", "h", "hr")
CLUB_DAY_KEY = ("club", "game_date", "season")


def _weekly_totals(games: DataFrame) -> DataFrame:
    week_start = trunc("game_date", "week")
    games_with_week = games.withColumns(
        {"week_start": week_start, "season": year(week_start)}
    )
    return games_with_week.groupBy(*WEEK_KEY).agg(
        row_count("g"), *sums_or_zero(*WEEK_COUNTS)
    )


def _merge_weekly_totals(parts: DataFrame) -> DataFrame:
    totals_df = parts.groupBy(*WEEK_KEY).agg(*nullable_sums("g", *WEEK_COUNTS))
    return totals_df.withColumn("avg", batting_average())


def stream_weekly_batting(
    spark: SparkSession,
    data_root: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each batter's Monday-to-Sunday totals in ``weekly_batting``, ignoring duplicates.

    Records with no game date, or loaded more than 14 days after their game, are quarantined in the
    plain Parquet table ``set_aside``. This depends on the record's columns, not on processing time.
    """
    job = StreamJob(spark, data_root, folder, pace)
    weekly_table = job.table("weekly_batting", WEEK_KEY, by_season=True)

    def merge_batch(batch_df: DataFrame, progress: Progress) -> None:
        merge_into(
            weekly_table,
            _weekly_totals(batch_df),
            WEEK_KEY,
            _merge_weekly_totals,
            progress,
        )

    games = job.read(BATTER_DAILY)
    is_on_time = (ingestion_lag_days() <= OVERDUE_AFTER_DAYS).eqNullSafe(True)
    on_time_df = games.where(is_on_time).select(*LINE_KEY, *WEEK_COUNTS)
    reason = when(isnull("game_date"), "undated").otherwise("overdue")
    job.on_new_lines("weekly_batting", on_time_df, merge_batch)
    job.save("set_aside", games.where(~is_on_time).withColumn("reason", reason))
    job.run()
    return weekly_table.read().drop("season")


def _lines_against_clubs(games: DataFrame, pitched: bool) -> DataFrame:
    valid_df = games.dropna(subset=["opponent", "game_date"]).fillna(
        0, subset=["r", "h"]
    )
    return with_labels(
        valid_df.selectExpr(*LINE_KEY, "opponent AS club", "r", "h"), pitched=pitched
    )


def _club_day_totals(games: DataFrame) -> DataFrame:
    by_club_day = with_season(games).groupBy(*CLUB_DAY_KEY)
    return by_club_day.agg(
        expr("count_if(pitched) AS pitcher_rows"),
        expr("sum(r) FILTER (WHERE pitched) AS runs_for"),
        expr("sum(h) FILTER (WHERE pitched) AS hits_for"),
        expr("count_if(NOT pitched) AS batter_rows"),
        expr("sum(r) FILTER (WHERE NOT pitched) AS runs_against"),
        expr("sum(h) FILTER (WHERE NOT pitched) AS hits_against"),
    )


def stream_club_day_scores(
    spark: SparkSession,
    data_root: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each club's daily runs and hits, scored and allowed, in ``club_days``.

    Opposing pitchers' records give what a club scored, and opposing batters' what it allowed. The
    two streams are unioned and aggregated instead of joined, so neither has to wait for the other.
    """
    job = StreamJob(spark, data_root, folder, pace)
    daily_table = job.table("club_days", CLUB_DAY_KEY, by_season=True)

    def merge_batch(batch_df: DataFrame, progress: Progress) -> None:
        merge_increments(daily_table, _club_day_totals(batch_df), progress)

    scored = _lines_against_clubs(job.read(PITCHER_DAILY), pitched=True)
    allowed = _lines_against_clubs(job.read(BATTER_DAILY), pitched=False)
    job.on_new_lines(
        "club_days",
        union_by_name([scored, allowed]),
        merge_batch,
        key=("pitched", *LINE_KEY),
    )
    job.run()
    return daily_table.read().drop("season")
