"""Joins on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key, using null-safe equality.

    ``df`` may be heavily skewed and the lookup may grow with the data, so there is no broadcast
    hint. Spark broadcasts the lookup if it turns out to be small. Otherwise adaptive query
    execution (AQE) splits each skewed partition of ``df`` and replicates its lookup rows.

    AQE splits skewed partitions only when both sides come directly from a shuffle. A plain
    equi-join would prevent this by reusing the partitioning of the aggregation that built the
    lookup; null-safe keys are hashed differently, so the optimization still applies.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    aliased_lookup = lookup.toDF(
        *(key_aliases.get(name, name) for name in lookup.columns)
    )
    return df.join(aliased_lookup, condition, how).drop(*key_aliases.values())
