"""Ordered window operations for groups too large for a single task.

A plain window shuffles a whole group to one task. Here groups are first range-partitioned into
evenly sized, contiguous slices. Windows then run within each slice, and only the one or two
boundary rows of each slice are shuffled to a common partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, spark_partition_id, when

SLICE = "_slice"


def with_range_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    num_slices: int | None = None,
) -> DataFrame:
    """Range-partition ``df`` and add a slice id that is non-decreasing in each group's sort order.

    ``order_cols`` must be unique within a group. Range boundaries are sampled and can change
    between evaluations, so read the result once or materialize it. ``num_slices`` defaults to the
    session's number of shuffle partitions.
    """
    partition_args = [num_slices] if num_slices else []
    return df.repartitionByRange(*partition_args, *group_cols, *order_cols).withColumn(
        SLICE, spark_partition_id()
    )


def with_previous(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value: Column
) -> DataFrame:
    """Add ``previous``, the lag of ``value`` within each group (null for the first row)."""
    slice_window = Window.partitionBy(*group_cols, SLICE).orderBy(order_col)
    lagged = with_range_slices(df, group_cols, [order_col]).withColumns(
        {
            "previous": lag(value).over(slice_window),
            "_opens": lag(lit(False), default=True).over(slice_window),
            "_closes": lead(lit(False), default=True).over(slice_window),
        }
    )
    # A group's slice boundary rows share one window partition; the rest stay partitioned by slice.
    interior_slice = when(~col("_opens") & ~col("_closes"), col(SLICE))
    boundary_lag = lag(value).over(
        Window.partitionBy(*group_cols, interior_slice).orderBy(order_col)
    )
    previous = when(col("_opens"), boundary_lag).otherwise(col("previous"))
    return lagged.select(*df.columns, previous.alias("previous"))
