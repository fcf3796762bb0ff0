"""Salted joins of rows to their group's aggregates, for skewed group keys.

Each row is assigned a salt. The aggregation also records which salts occur in each group, and the
aggregates are replicated only for those salts. Small groups add no overhead, while a skewed group
is spread over many join keys, which adaptive query execution can split further.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, pmod

from seasonstats.operators.groups import SALT_BUCKETS
from seasonstats.operators.joins import join_lookup
from seasonstats.workspace import materialize


def add_salt(df: DataFrame, *salt_by: Column | str) -> DataFrame:
    return df.withColumn("salt", pmod(F.hash(*salt_by), SALT_BUCKETS))


def salt_bitmask() -> Column:
    """Return the ``salts`` aggregate: a bitmask of the salts present in the group."""
    return expr("bit_or(shiftleft(1L, salt)) AS salts")


def join_salted_aggregates(
    df: DataFrame, aggregates: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join salted ``df`` to ``aggregates``, which has one row per group and a ``salts`` bitmask."""
    salts = expr(
        f"filter(sequence(0, {SALT_BUCKETS - 1}), salt -> bit_get(salts, salt) = 1)"
    )
    replicated = aggregates.withColumn("salt", explode(salts)).drop("salts")
    return join_lookup(df, replicated, [*keys, "salt"], how).drop("salt")


def join_salted(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join salted ``df`` to any ``lookup`` with one row per join key."""
    key_salts = df.groupBy(*keys).agg(salt_bitmask())
    return join_salted_aggregates(
        df, join_lookup(key_salts, lookup, keys, "inner"), *keys, how=how
    )


def with_first_of_group(df: DataFrame, sort_key: Column) -> DataFrame:
    """Replace ``group`` with ``first`` (its minimum ``sort_key``) and an ``is_first`` flag."""
    df = add_salt(materialize(df), sort_key)
    aggregates = df.groupBy("group").agg(F.min(sort_key).alias("first"), salt_bitmask())
    joined = join_salted_aggregates(df, aggregates, "group").drop("group")
    return joined.withColumn("is_first", sort_key == col("first"))
