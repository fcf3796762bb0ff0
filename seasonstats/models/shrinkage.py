"""Empirical Bayes estimates that shrink small-sample rates toward the group mean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, try_divide, when

from seasonstats.functions.aggregates import pooled_rate, nullable_sums
from seasonstats.functions.chances import from_log_odds, log_odds, clip_probability
from seasonstats.functions.rates import batting_average, ratio
from seasonstats.operators.groups import with_group_aggregates
from seasonstats.operators.joins import join_lookup
from seasonstats.plans.games import season_totals
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import (
    BATTER_DAILY,
    BATTER_SITUATION,
    CURRENT_SEASON,
    VERSUS,
)
from seasonstats.workspace import materialize

# Fallback rates used when there is no training data.
DEFAULT_AVERAGE = 0.25
DEFAULT_STRIKEOUT_RATE = 0.2

# Round predictions so they don't depend on Spark's floating-point summation order.
PREDICTION_DECIMALS = 9


def with_shrinkage_estimate(
    df: DataFrame, by: Sequence[str], successes: str, trials: str
) -> DataFrame:
    """Add the group's pooled rate as ``norm`` and the row's rate shrunk toward it as ``estimate``.

    The prior variance is the variance of the observed rates in excess of sampling noise. Each row's
    deviation from the pooled rate is scaled by its reliability, which depends on that variance and
    the row's trial count. Rows must have ``0 <= successes <= trials`` and at least one trial.
    """
    observed_rate = ratio(successes, trials)
    group_rate = pooled_rate(successes, trials)
    sum_squares = F.sum(col(successes) * observed_rate) - F.sum(successes) * group_rate
    excess_sum_squares = sum_squares - count("*") * group_rate * (1 - group_rate)
    prior_variance = greatest(try_divide(excess_sum_squares, F.sum(trials)), lit(0.0))
    fitted = with_group_aggregates(
        df, by, group_rate.alias("norm"), prior_variance.alias("spread")
    )

    signal = col(trials) * col("spread")
    noise = col("norm") * (1 - col("norm"))
    reliability = coalesce(try_divide(signal, signal + noise), lit(0.0))
    estimate = col("norm") + reliability * (observed_rate - col("norm"))
    return fitted.withColumn("estimate", estimate).drop("spread")


def split_average_shrinkage(spark: SparkSession, data_root: str) -> DataFrame:
    """Shrink batters' split averages toward the pooled average for their season and category."""
    splits = (
        RawTableReader(spark, data_root)
        .read_latest(BATTER_SITUATION)
        .where("category IS NOT NULL AND ab > 0 AND h BETWEEN 0 AND ab")
        .select(*BATTER_SITUATION.key, "ab", "h")
    )
    return with_shrinkage_estimate(splits, ["season", "category"], "h", "ab").select(
        *BATTER_SITUATION.key,
        "ab",
        batting_average().alias("raw_avg"),
        "norm",
        "estimate",
    )


def batter_average_projection(
    spark: SparkSession, data_root: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Project a season's batting average for every player who batted in the previous season.

    The projection is the player's career average before that season, shrunk toward the pooled
    career average. Games in the target season only supply ``ab`` and ``actual_avg`` for evaluation.
    """

    def sum_where(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    def average_where(condition: Column) -> Column:
        at_bats = sum_where("ab", condition)
        return when(at_bats > 0, sum_where("h", condition) / at_bats)

    is_valid_history = (col("season") < season) & col("h").between(0, col("ab"))
    is_previous_season = col("season") == season - 1
    is_target_season = col("season") == season
    players = (
        season_totals(RawTableReader(spark, data_root).read(BATTER_DAILY), "ab", "h")
        .groupBy("player_id")
        .agg(
            sum_where("ab", is_valid_history).alias("career_ab"),
            sum_where("h", is_valid_history).alias("career_h"),
            sum_where("ab", is_target_season).alias("actual_ab"),
            average_where(is_previous_season).alias("last_avg"),
            average_where(is_target_season).alias("actual_avg"),
        )
        .withColumn("has_career", col("career_ab") > 0)
    )
    estimate = F.round(coalesce("estimate", lit(DEFAULT_AVERAGE)), PREDICTION_DECIMALS)
    return (
        with_shrinkage_estimate(players, ["has_career"], "career_h", "career_ab")
        .where("last_avg IS NOT NULL")
        .withColumns(
            {"ab": col("actual_ab"), "projected_avg": clip_probability(estimate)}
        )
        .select("player_id", "ab", "last_avg", "actual_avg", "projected_avg")
    )


def matchup_strikeout_model(
    spark: SparkSession, data_root: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Predict the strikeout probability of each matchup in a season, training on earlier seasons.

    The pitcher and batter each add an offset to the base log-odds: the log-odds difference between
    their shrunk strikeout rate and the base rate. Unseen players have an offset of zero.
    """
    roles = ["pitcher_id", "batter_id"]
    matchups = materialize(
        RawTableReader(spark, data_root)
        .read_latest(VERSUS)
        .where("pa > 0 AND so BETWEEN 0 AND pa")
        .select(*VERSUS.key, "pa", "so")
    )
    history = matchups.where(col("season") < season)
    (base_rate,) = history.agg(pooled_rate("so", "pa")).first()
    careers = history.unpivot(["pa", "so"], roles, "role", "player").groupBy(
        "role", "player"
    )
    players = with_shrinkage_estimate(
        careers.agg(*nullable_sums("pa", "so")), ["role"], "so", "pa"
    )

    scored = matchups.where(col("season") == season).withColumn("shift", lit(0.0))
    for role in roles:
        offsets = players.where(col("role") == role).select(
            col("player").alias(role),
            (log_odds("estimate") - log_odds("norm")).alias("own"),
        )
        total_offset = col("shift") + coalesce("own", lit(0.0))
        scored = (
            join_lookup(scored, offsets, [role])
            .withColumn("shift", total_offset)
            .drop("own")
        )
    if base_rate is None:
        probability = lit(DEFAULT_STRIKEOUT_RATE)
    else:
        probability = from_log_odds(log_odds(lit(base_rate)) + col("shift"))
    return scored.select(
        *roles,
        "pa",
        "so",
        lit(base_rate).cast("double").alias("base_rate"),
        F.round(probability, PREDICTION_DECIMALS).alias("so_chance"),
    )
