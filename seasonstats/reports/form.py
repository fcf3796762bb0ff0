"""Reports on player performance over the course of a season.

Game logs are aggregated by player and day (or month) before any window function runs, so window
partitions are bounded by the number of calendar days, even for a heavily skewed player id.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    make_date,
    month,
    sequence,
    unix_date,
    when,
)

from seasonstats.functions import rates
from seasonstats.functions.aggregates import closing_value, nullable_sums, sums_or_zero
from seasonstats.functions.innings import outs
from seasonstats.operators.sizing import estimate_task_count
from seasonstats.plans.games import (
    filter_dated_games,
    day_totals,
    deduplicate_game_lines,
)
from seasonstats.plans.sheets import qualification_thresholds
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import (
    BATTERS,
    PITCHERS,
    PLAYER_DAY,
    PLAYER_SEASON,
    TEAM_YEARLY,
)

FORM_DAYS = 30
LAST_MONTH_OF_SEASON = 10

# Minimum rest days per bucket, in descending order because the first match is used.
REST_DAY_BUCKETS = {"6+": 6, "4-5": 4, "2-3": 2, "1": 1, "0": 0}


def batter_rolling_form(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute each batter's rolling 30-day totals and rates for every day they played."""
    stat_cols = ("ab", "h", "hr", "bases")
    games = RawTableReader(spark, data_root).read(BATTERS.games).fillna(0)
    game_lines = deduplicate_game_lines(
        games.withColumn("bases", expr(rates.TOTAL_BASES)), *stat_cols
    )
    cumulative_window = Window.partitionBy("player_id").orderBy(unix_date("game_date"))
    expired_window = cumulative_window.rangeBetween(
        Window.unboundedPreceding, -FORM_DAYS
    )

    def rolling_sum(name: str) -> Column:
        # Subtract two cumulative sums: Spark recomputes a sliding frame for every row, but
        # evaluates an expanding frame incrementally.
        return F.sum(name).over(cumulative_window) - coalesce(
            F.sum(name).over(expired_window), lit(0)
        )

    daily_stats = day_totals(game_lines, *stat_cols).repartition(
        estimate_task_count(games), "player_id"
    )
    rolling_totals = daily_stats.select(
        *PLAYER_DAY, *(rolling_sum(name).alias(name) for name in ("g", *stat_cols))
    )
    with_rates = rolling_totals.withColumns(
        {"avg": rates.batting_average(), "slg": rates.ratio("bases", "ab")}
    )
    return with_rates.drop("bases")


def pitcher_rest_splits(spark: SparkSession, data_root: str) -> DataFrame:
    """Aggregate each pitcher's season stats by days of rest before an outing."""
    games = RawTableReader(spark, data_root).read(PITCHERS.games)
    stat_cols = ("outs", "er", "so")
    daily_stats = day_totals(
        deduplicate_game_lines(games, outs().alias("outs"), "er", "so"), *stat_cols
    )
    prev_game_date = lag("game_date").over(
        Window.partitionBy(*PLAYER_SEASON).orderBy("game_date")
    )
    bucket_exprs = [
        when(col("rest") >= min_days, label)
        for label, min_days in REST_DAY_BUCKETS.items()
    ]
    return (
        daily_stats.withColumn("rest", datediff("game_date", prev_game_date) - 1)
        .groupBy(
            *PLAYER_SEASON, coalesce(*bucket_exprs, lit("first")).alias("rest_class")
        )
        .agg(*nullable_sums("g", *stat_cols))
        .withColumn("era", rates.earned_run_average())
    )


def qualification_dates(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the date each batter reached the plate appearance threshold, or their shortfall.

    Batters are excluded if their team's game count is unknown.
    """
    reader = RawTableReader(spark, data_root)
    games, player_sheets, team_sheets = reader.read_all(
        BATTERS.games, BATTERS.sheets, TEAM_YEARLY
    )
    cumulative_window = Window.partitionBy(*PLAYER_SEASON).orderBy("game_date")
    daily_stats = day_totals(games, "pa").withColumns(
        {
            "pa_so_far": F.sum("pa").over(cumulative_window),
            "g_so_far": F.sum("g").over(cumulative_window),
        }
    )
    is_qualified = col("pa_so_far") >= col("needed")
    return (
        qualification_thresholds(player_sheets, team_sheets)
        .join(daily_stats, list(PLAYER_SEASON), "left")
        .groupBy(*PLAYER_SEASON, "team", "needed")
        .agg(
            *sums_or_zero("pa"),
            F.min(when(is_qualified, col("game_date"))).alias("reached_on"),
            F.min(when(is_qualified, col("g_so_far"))).alias("games_taken"),
        )
        .withColumn("lacking", greatest(col("needed") - col("pa"), lit(0)))
    )


def pitcher_month_end_era(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each pitcher's reported ERA at each month end, from first outing through October.

    Months without a game are forward-filled; ``idle_days`` is the age of the value in days.
    """
    games = filter_dated_games(
        RawTableReader(spark, data_root).read(PITCHERS.games)
    ).where("season_era IS NOT NULL")
    monthly_era = games.groupBy(*PLAYER_SEASON, month("game_date").alias("month")).agg(
        F.max("game_date").alias("as_of"), closing_value("season_era").alias("era")
    )
    next_active_month = lead("month").over(
        Window.partitionBy(*PLAYER_SEASON).orderBy("month")
    )
    last_fill_month = coalesce(
        next_active_month - 1, greatest("month", lit(LAST_MONTH_OF_SEASON))
    )
    month_end = last_day(make_date("season", "month", lit(1)))
    return (
        monthly_era.withColumn("through", last_fill_month)
        .withColumn("month", explode(sequence("month", "through")))
        .select(*PLAYER_SEASON, month_end.alias("month_end"), "as_of", "era")
        .withColumn("idle_days", datediff("month_end", "as_of"))
    )
