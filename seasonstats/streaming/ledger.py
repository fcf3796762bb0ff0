"""Deduplication of game records across micro-batches, using a ledger of processed keys.

Duplicates share the same ``loaded_at``, so a batch only has to be checked against records with the
same load dates, and the ledger is partitioned by load date. Deduplication is exact regardless of
arrival order and requires no executor state.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, left, lit, when

from seasonstats.files import escape_glob, exists, list_folder_names, join_path
from seasonstats.operators.sizing import repartition_if_needed

# A batch with more distinct load dates than this is treated as a backfill.
MAX_DAY_FOLDERS = 31
# Length of the ISO date prefix used as the partition value at each granularity.
YEAR, MONTH, DAY = 4, 7, 10


class LedgerEntry:
    """A batch's entry in the ledger at ``path``, which stores the ``key`` of every record read."""

    def __init__(
        self, path: str, key: Sequence[str], batch_df: DataFrame, batch_id: int
    ):
        self._path = path
        self._key = list(key)
        self._lines = batch_df
        self._number = batch_id
        self._entries = batch_df.selectExpr(
            *key, f"bigint({batch_id}) AS batch", "date(loaded_at) AS landed_on"
        )
        load_dates = self._entries.select("landed_on").dropna().distinct().collect()
        self._days: list[date] = [day for (day,) in load_dates]

    def record(self) -> None:
        """Append the batch's keys to the ledger. Safe to retry after a full or partial write.

        A backfill would write small files to thousands of partitions. To avoid this, only its last
        month, which the next batches will query, is partitioned by day. Earlier months of that year
        are partitioned by month, and anything older by year.
        """
        prefix_length = lit(DAY)
        if len(self._days) > MAX_DAY_FOLDERS:
            load_date = col("landed_on")
            last_month = max(self._days).replace(day=1)
            by_year = when(load_date < last_month.replace(month=1), YEAR)
            prefix_length = by_year.when(load_date < last_month, MONTH).otherwise(DAY)
        entries_df = self._entries.withColumn(
            "period", left("landed_on", prefix_length)
        )
        sorted_df = entries_df.sortWithinPartitions("period", "landed_on")
        sorted_df.write.mode("append").partitionBy("period").parquet(self._path)

    def first_deliveries(self) -> DataFrame:
        """Return the batch's distinct records that did not appear in an earlier batch.

        A replayed batch returns the same records. Only the ledger partitions that cover the batch's
        load dates are read, including the monthly and yearly partitions written by backfills.
        """
        # Partition without loaded_at so that aggregating by game needs no second shuffle.
        game_key = [name for name in self._key if name != "loaded_at"]
        deduped_df = repartition_if_needed(self._lines, game_key).distinct()
        if not (folders := self._folders_to_check()):
            return deduped_df
        date_literals = ", ".join(f"DATE '{day}'" for day in self._days)
        seen_df = (
            self._lines.sparkSession.read.schema(self._entries.schema)
            .parquet(*map(escape_glob, folders))
            .where(f"landed_on IN ({date_literals}) AND batch < {self._number}")
        )
        return deduped_df.join(
            seen_df.select(*self._key).distinct(), self._key, "left_anti"
        )

    def _folders_to_check(self) -> list[str]:
        spark = self._lines.sparkSession
        if not exists(spark, self._path):
            return []
        names = {
            f"period={str(day)[:length]}"
            for day in self._days
            for length in (YEAR, MONTH, DAY)
        }
        if len(self._days) > MAX_DAY_FOLDERS:
            # One directory listing is cheaper than thousands of existence checks.
            names &= set(list_folder_names(spark, self._path))
        folders = (join_path(self._path, name) for name in names)
        return [folder for folder in folders if exists(spark, folder)]
