"""Incremental merges of small batches into a keyed table.

Scans are pruned to the season partitions in the batch, and only the matching stored rows are
processed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct

from seasonstats.functions.aggregates import nullable_sums
from seasonstats.operators.frames import union_by_name
from seasonstats.sinks.table import TOMBSTONE, Commit, Progress, VersionedTable
from seasonstats.workspace import materialized


def read_matching_rows(
    table: VersionedTable, updates: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Read the stored rows that match ``updates`` on ``join_keys``, a subset of the table key."""
    seasons = None
    if table.by_season:
        seasons = [row.season for row in updates.select("season").distinct().collect()]
    return table.read(
        seasons, keep=lambda df: df.join(updates, list(join_keys), "left_semi")
    )


def build_replacement_rows(
    old: DataFrame, new: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Build the upserts and tombstones to append to replace the ``old`` rows with ``new``."""
    value_struct = struct(*(name for name in new.columns if name not in key))
    return (
        new.select(*key, value_struct.alias("after"))
        .join(old.select(*key, value_struct.alias("before")), list(key), "full")
        .where("after IS DISTINCT FROM before")
        .select(*key, "after.*", isnull("after").alias(TOMBSTONE))
    )


def merge_into(
    table: VersionedTable,
    updates: DataFrame,
    merge_keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    progress: Progress,
) -> Commit:
    """Replace each updated ``merge_keys`` group with ``merge_fn`` of its stored and incoming rows.

    ``progress`` must increase with each merge. Already committed merges are skipped, so retries
    are idempotent. A merge from a different source raises an error.
    """
    head = table.head()
    if head is None:
        return table.append(merge_fn(updates), progress)
    table.require_source(progress.source)
    if head.progress and head.progress.number >= progress.number:
        return head
    with materialized(updates) as incoming:
        matched = read_matching_rows(table, incoming, merge_keys)
        if tuple(merge_keys) == table.key:
            return table.append(merge_fn(union_by_name([matched, incoming])), progress)
        # Groups span multiple rows, so diff them to skip unchanged rows and detect deletes.
        with materialized(matched) as existing:
            return table.append(
                build_replacement_rows(
                    existing, merge_fn(union_by_name([existing, incoming])), table.key
                ),
                progress,
            )


def merge_increments(
    table: VersionedTable, increments: DataFrame, progress: Progress
) -> Commit:
    """Merge ``increments`` into a table by summing its non-key columns, which must be additive."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.key).agg(*nullable_sums(*df.drop(*table.key).columns))

    return merge_into(table, increments, table.key, sum_by_key, progress)
