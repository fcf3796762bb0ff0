"""Probability expressions, clipped away from 0 and 1 to keep logarithms finite."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, greatest, least, lit, log

MIN_PROBABILITY = 1e-6


def clip_probability(probability: Column | str) -> Column:
    return least(greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY))


def log_odds(probability: Column | str) -> Column:
    return -log(1 / clip_probability(probability) - 1)


def from_log_odds(logit: Column) -> Column:
    return clip_probability(1 / (1 + exp(-logit)))
