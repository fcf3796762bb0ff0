"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number


def get_latest_records(
    df: DataFrame, key: Sequence[str], version: str = "loaded_at"
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, treating null as a key value.

    Spark also applies the one-row-per-key limit before the shuffle, so a hot key with many
    versions or duplicates shuffles only one row from each input task.
    """
    latest_first = Window.partitionBy(*key).orderBy(desc(version))
    return (
        df.withColumn("_age", row_number().over(latest_first))
        .where("_age = 1")
        .drop("_age")
    )
