"""Reconciliation of stats that are reported by two sources or can be computed in two ways."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    max_by,
    rint,
    when,
)

from seasonstats.functions import innings
from seasonstats.functions.aggregates import row_count, sums_or_zero
from seasonstats.functions.rates import earned_run_average
from seasonstats.functions.situations import BATTER_FAMILIES, situation_family
from seasonstats.operators.versions import get_latest_records
from seasonstats.plans.games import (
    filter_dated_games,
    deduplicate_game_lines,
    aggregate_player_seasons,
    season_totals,
)
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import (
    BATTER_DAILY,
    BATTER_SITUATION,
    PITCHER_DAILY,
    PLAYER_SEASON,
)

# Half a unit in the reported value's last decimal place, plus a margin for floating-point error.
AVERAGE_TOLERANCE = 0.00051
ERA_TOLERANCE = 0.0051


def innings_drift_audit(spark: SparkSession, data_root: str) -> DataFrame:
    """Compare each pitcher-season's published innings, in outs, with the actual outs recorded.

    Drift occurs because published innings sum thirds rounded to three decimal places, and because
    some game lines record thirds as .1 and .2.
    """
    games = filter_dated_games(
        RawTableReader(spark, data_root).read(PITCHER_DAILY)
    ).where("ip IS NOT NULL")
    seasons = (
        games.withColumn("thousandths", innings.innings_thousandths())
        .groupBy(*PLAYER_SEASON)
        .agg(
            F.sum("thousandths").alias("summed"),
            F.sum(innings.recorded_outs("thousandths")).alias("true_outs"),
            count_if(innings.in_scorebook_notation("thousandths")).alias(
                "scorebook_rows"
            ),
        )
    )
    return seasons.withColumn(
        "rule_outs", innings.thousandths_to_outs("summed")
    ).selectExpr(
        *PLAYER_SEASON,
        "rule_outs",
        "true_outs",
        "scorebook_rows",
        "rule_outs - true_outs AS drift"
    )


def season_avg_reconciliation(spark: SparkSession, data_root: str) -> DataFrame:
    """Count the days on which a batter's reported running average doesn't match the game log.

    A day matches if any average reported for it is within tolerance of cumulative hits divided by
    cumulative at bats. The number of averages per day is unbounded, so they are first reduced to
    the min and max of each tolerance-wide bucket. If any value matches, one of these does too.
    """
    lines = deduplicate_game_lines(
        RawTableReader(spark, data_root).read(BATTER_DAILY), "ab", "h", "season_avg"
    )
    bucket = rint(col("season_avg") / AVERAGE_TOLERANCE).alias("band")
    buckets = lines.groupBy(*PLAYER_SEASON, "game_date", bucket).agg(
        *sums_or_zero("ab", "h"),
        F.min("season_avg").alias("low"),
        F.max("season_avg").alias("high")
    )
    cumulative_window = Window.partitionBy(*PLAYER_SEASON).orderBy("game_date")
    at_bats, hits = (F.sum(name).over(cumulative_window) for name in ("ab", "h"))
    abs_error = least(
        *(F.abs(col(bound) - col("true_avg")) for bound in ("low", "high"))
    )
    days = (
        buckets.withColumn("true_avg", when(at_bats > 0, hits / at_bats))
        .groupBy(*PLAYER_SEASON, "game_date", "true_avg")
        .agg((F.min(abs_error) > AVERAGE_TOLERANCE).alias("bad"))
    )
    return days.groupBy(*PLAYER_SEASON).agg(
        count("bad").alias("checked_days"),
        count_if("bad").alias("bad_days"),
        F.min(when(col("bad"), col("game_date"))).alias("first_bad_date"),
        max_by("true_avg", "game_date").alias("true_avg"),
    )


def season_era_reconciliation(spark: SparkSession, data_root: str) -> DataFrame:
    """Check the ERA reported after a pitcher's last game against the season's game log.

    The season documents publish the reported value without validation, so a mismatch indicates
    missing or incorrect game lines. Lines are deduplicated, and both innings notations are
    supported. ``agrees`` is null if either ERA is null.
    """
    games = RawTableReader(spark, data_root).read(PITCHER_DAILY)
    outs = innings.recorded_outs("thousandths").alias("outs")
    with_innings = games.withColumn("thousandths", innings.innings_thousandths())
    lines = deduplicate_game_lines(
        with_innings, outs, "er", col("season_era").alias("printed_era")
    )
    return (
        aggregate_player_seasons(lines, "printed_era", *sums_or_zero("outs", "er"))
        .withColumn("true_era", earned_run_average())
        .withColumn("agrees", expr("abs(printed_era - true_era)") <= ERA_TOLERANCE)
    )


def splits_reconciliation(spark: SparkSession, data_root: str) -> DataFrame:
    """Check that each family of a batter's splits sums to the season totals in the game log."""
    splits, games = RawTableReader(spark, data_root).read_all(
        BATTER_SITUATION, BATTER_DAILY
    )
    split_totals = (
        get_latest_records(splits, BATTER_SITUATION.key)
        .groupBy(*PLAYER_SEASON, situation_family(BATTER_FAMILIES).alias("family"))
        .agg(row_count("categories"), *sums_or_zero("ab", "h"))
        .withColumnsRenamed({"ab": "split_ab", "h": "split_h"})
    )
    log_totals = season_totals(
        deduplicate_game_lines(games, "ab", "h"), "ab", "h"
    ).selectExpr(*PLAYER_SEASON, "ab AS log_ab", "h AS log_h")
    totals_match = expr("split_ab = log_ab AND split_h = log_h")
    status = (
        when(isnull("log_ab"), "no_games")
        .when(totals_match, "equal")
        .otherwise("differs")
    )
    return split_totals.join(log_totals, list(PLAYER_SEASON), "left").withColumn(
        "status", status
    )
