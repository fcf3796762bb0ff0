"""Helpers for unioning DataFrames, adding label columns and reordering columns."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_labels(df: DataFrame, **labels: str | int) -> DataFrame:
    """Prepend literal columns that identify each row's source after a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def move_columns_first(df: DataFrame, *names: str) -> DataFrame:
    """Move the named columns to the front, preserving the order of the others."""
    return df.selectExpr(
        *(f"`{name}`" for name in dict.fromkeys([*names, *df.columns]))
    )
