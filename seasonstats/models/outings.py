"""Run value and win probability models for individual pitching lines."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, get, lit, sqrt

from seasonstats.functions.aggregates import DECISIONS, pooled_rate, row_count
from seasonstats.functions.chances import from_log_odds
from seasonstats.operators.joins import join_lookup
from seasonstats.operators.regression import least_squares
from seasonstats.plans.games import (
    LINE_KEY,
    filter_dated_games,
    deduplicate_game_lines,
    played_before,
    played_in,
)
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import CURRENT_SEASON, PITCHER_DAILY

RUN_TERMS = {
    "hit_value": "bigint(h) - hr",
    "hr_value": "hr",
    "walk_value": "bigint(bb) + hbp",
    "inning_value": "ip",
}

# Dimensions of the win table. The last bucket of each dimension is open-ended.
INNING_BUCKETS = 8
RUN_BUCKETS = 7
EXTRA_FEATURES = ("h", "hr", "bb", "so", "er")

# Prior strength: each win table cell is smoothed with this many outings at the overall win rate.
PRIOR_OUTINGS = 5

# Keeps an extra feature's coefficient near 0 until a few hundred outings support it.
RIDGE_PENALTY = 50


def run_value_weights(spark: SparkSession, data_root: str) -> DataFrame:
    """Estimate per-season run values of a hit, a home run, a walk or hit-by-pitch, and an inning.

    The weights come from an ordinary least-squares fit with no intercept. The weights and ``rmse``
    are null for seasons where the fit has no unique solution.
    """
    games = filter_dated_games(RawTableReader(spark, data_root).read(PITCHER_DAILY))
    terms = [f"{term} AS {name}" for name, term in RUN_TERMS.items()]
    complete_lines = games.selectExpr("season", *terms, "r").dropna()
    # Aggregate identical lines into counts so the fit and its residuals share one scan of the log.
    line_counts = complete_lines.groupBy(*complete_lines.columns).agg(
        row_count("lines")
    )
    fits = least_squares(line_counts, ["season"], list(RUN_TERMS), "r", weight="lines")
    weights = {name: col("coefficients")[index] for index, name in enumerate(RUN_TERMS)}
    predicted = sum(weight * col(name) for name, weight in weights.items())
    return (
        join_lookup(line_counts, fits, ["season"])
        .withColumn("residual", col("r") - predicted)
        .groupBy("season")
        .agg(
            F.sum("lines").alias("n"),
            *(first(weight).alias(name) for name, weight in weights.items()),
            sqrt(pooled_rate("lines * residual * residual", "lines")).alias("rmse"),
        )
    )


def _win_table_cell() -> Column:
    """Return a line's win table cell index, based on whole innings pitched and runs allowed."""
    inning_bucket = f"int(least(greatest(ip, 0), {INNING_BUCKETS - 1}))"
    run_bucket = f"least(greatest(r, 0), {RUN_BUCKETS - 1})"
    return expr(f"{inning_bucket} * {RUN_BUCKETS} + {run_bucket}")


def _moments_by_cell(outings: DataFrame) -> np.ndarray:
    """Compute each cell's Gram matrix over a constant 1, ``won`` and the extra features."""
    terms = ["1D", "double(won)", *(f"double({name})" for name in EXTRA_FEATURES)]
    products = ", ".join(f"sum({left} * {right})" for left in terms for right in terms)
    moments = np.zeros((INNING_BUCKETS * RUN_BUCKETS, len(terms), len(terms)))
    for cell, sums in outings.groupBy("cell").agg(expr(f"array({products})")).collect():
        moments[cell].flat = sums
    return moments


def _fit_win_probability(outings: DataFrame) -> Column:
    """Fit the model in one pass and return the predicted win probability as a column expression.

    Each cell's baseline is its smoothed win rate. One Newton step of logistic regression then
    estimates each extra feature's within-cell effect on the log-odds.
    """
    moments = _moments_by_cell(outings)
    counts, wins = moments[:, 0, 0], moments[:, 0, 1]
    overall_rate = (wins.sum() + 1) / (counts.sum() + 2)
    win_rates = (wins + PRIOR_OUTINGS * overall_rate) / (counts + PRIOR_OUTINGS)

    means = moments[:, 0] / np.maximum(counts, 1)[:, None]
    scatter = moments - np.einsum("c,ci,cj->cij", counts, means, means)
    information = np.tensordot(win_rates * (1 - win_rates), scatter[:, 2:, 2:], axes=1)
    ridge = RIDGE_PENALTY * np.eye(len(EXTRA_FEATURES))
    slopes = np.linalg.solve(information + ridge, scatter[:, 1, 2:].sum(axis=0))
    intercepts = np.log(win_rates / (1 - win_rates)) - means[:, 2:] @ slopes

    linear_terms = (
        slope * col(name) for slope, name in zip(slopes.tolist(), EXTRA_FEATURES)
    )
    return from_log_odds(sum(linear_terms, get(lit(intercepts.tolist()), "cell")))


def pitcher_win_model(
    spark: SparkSession, data_root: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Predict the win probability of each outing in a season, training on earlier seasons.

    Comparing the probability with ``won`` shows which pitchers were lucky. The scoring rules cause
    a discontinuity at five innings, so innings and runs are modelled with a lookup table and the
    other features as linear terms. Incomplete lines are dropped.
    """
    games = RawTableReader(spark, data_root).read(PITCHER_DAILY)
    complete_lines = games.dropna(subset=["ip", "r", *EXTRA_FEATURES])
    won = col("res").eqNullSafe(DECISIONS["w"]).alias("won")
    outings = deduplicate_game_lines(
        complete_lines, _win_table_cell().alias("cell"), *EXTRA_FEATURES, won
    )
    probability = _fit_win_probability(outings.where(played_before(season)))
    return outings.where(played_in(season)).select(
        *LINE_KEY, "won", probability.alias("win_chance")
    )
