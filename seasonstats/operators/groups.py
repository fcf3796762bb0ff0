"""Add group-level aggregates to each row without shuffling a whole group to a single task.

These operators read their input twice. When both reads need the same columns, Spark runs the
input's scans and shuffles only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, expr, pmod

from seasonstats.operators.joins import join_lookup

# Maximum number of salted join keys per group, one for each bit of a bigint bitmask.
SALT_BUCKETS = 64

# Target number of rows per salted join key when the salt is reused across joins.
ROWS_PER_SALT = 200


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Add each group's aggregates to all of its rows, treating null as a regular group key.

    Groups such as seasons are few and very large, so the join is salted. The aggregation records
    which salts each group uses, and its results are replicated only for those salts.
    """
    # The salt must be deterministic, and floating-point sums can differ between the two reads.
    hash_cols = [name for name, dtype in df.dtypes if dtype not in ("float", "double")]
    salted = df.withColumn("_salt", pmod(F.hash(*hash_cols), SALT_BUCKETS))
    aggregated = salted.groupBy(*group_cols).agg(
        *aggs, expr("bit_or(shiftleft(1L, _salt)) AS _salts")
    )
    used_salts = (
        f"filter(sequence(0, {SALT_BUCKETS - 1}), salt -> bit_get(_salts, salt) = 1)"
    )
    replicated = aggregated.withColumn("_salt", explode(expr(used_salts))).drop(
        "_salts"
    )
    return join_lookup(salted, replicated, [*group_cols, "_salt"]).drop("_salt")


def with_salt(
    df: DataFrame, group_cols: Sequence[str], hash_col: str, *aggs: Column
) -> DataFrame:
    """Salt rows to avoid skew in repeated joins on ``group_cols``.

    Adds ``salts`` (the group's bucket count, which grows with its size), the row's ``salt`` and any
    extra group-level ``aggs``. The salt comes from ``hash_col``, which must vary within the group.
    """
    num_salts = ceil(count("*") / ROWS_PER_SALT).cast("int").alias("salts")
    with_salt_counts = with_group_aggregates(df, group_cols, num_salts, *aggs)
    return with_salt_counts.withColumn("salt", pmod(F.hash(hash_col), col("salts")))


def explode_salts(df: DataFrame) -> DataFrame:
    """Replicate each group's row once per salt, for joining to the output of ``with_salt``."""
    return df.withColumn("salt", expr("explode(sequence(0, salts - 1))")).drop("salts")


def with_cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], rate_col: str
) -> DataFrame:
    """Add exact counts: ``group_size`` and ``at_most``, the group's rows with a rate <= this row's.

    Only the counts per distinct rate are sorted. Rates are ratios of season counts, so their
    cardinality stays low regardless of group size. Rows with a null rate aren't counted.
    """
    rate_counts = df.groupBy(*group_cols, rate_col).agg(count(rate_col).alias("_rows"))
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = rate_counts.select(
        *group_cols,
        rate_col,
        F.sum("_rows").over(group_window.orderBy(rate_col)).alias("at_most"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    return join_lookup(df, cumulative_counts, [*group_cols, rate_col])
