"""Partition sizing that keeps task size constant as the data grows.

A session has a fixed number of shuffle partitions, and Spark coalesces partitions and splits files
by compressed size. Records take up twenty times that size in a sort or a hash table.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession

from seasonstats.session import session_defaults

ROWS_PER_TASK = 400_000
# Approximate number of rows sampled per task to detect skewed keys.
SAMPLED_PER_TASK = 100


def estimate_task_count(df: DataFrame, fanout: int = 1) -> int:
    """Estimate the number of tasks needed when each row of ``df`` is repeated ``fanout`` times."""
    return _task_count_for_rows(df.sparkSession, df.count() * fanout)


def _task_count_for_rows(spark: SparkSession, count: int) -> int:
    return max(-(-count // ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def repartition_if_needed(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Repartition ``df`` by ``key`` into partitions of bounded size before a per-key reduction.

    Small inputs are returned unchanged. So are skewed inputs in which a single key would fill a
    task: the downstream step has to reduce those on the map side, before its own shuffle.
    """
    num_rows = df.count()
    if num_rows <= ROWS_PER_TASK:
        return df
    sample = df.select(*key).sample(SAMPLED_PER_TASK / ROWS_PER_TASK, seed=0)
    if (
        not sample.groupBy(*sample.columns)
        .count()
        .where(f"count > {SAMPLED_PER_TASK}")
        .isEmpty()
    ):
        return df
    return df.repartition(_task_count_for_rows(df.sparkSession, num_rows), *key)


def small_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily shrink scan partitions to fit in memory, unless a size is already configured."""
    return session_defaults(spark, {"spark.sql.files.maxPartitionBytes": "16m"})
