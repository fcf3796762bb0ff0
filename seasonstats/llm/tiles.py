"""Pairwise comparison of bucket members in bounded-size tiles, without materializing the pairs.

Each bucket is split into blocks, and a tile is a pair of blocks compared by a single task. Members
with the same ``label`` are already known to be in the same cluster. Blocks of a bucket's dominant
label are never compared with each other, so a large cluster of near-duplicates only costs its
comparisons against the differently labelled members of its bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from seasonstats.llm.arrays import sizes_to_offsets, concat_ranges
from seasonstats.llm.salting import join_salted_aggregates, add_salt, salt_bitmask
from seasonstats.operators.joins import join_lookup

TILE_KEY = ("bucket", "left_block", "right_block")
OUTPUT_ROWS = 10_000

Tile = dict[str, np.ndarray]


def assign_tiles(members_df: DataFrame) -> DataFrame:
    """Assign members to tiles so that each differently labelled pair in a bucket shares one tile.

    ``members_df`` has ``bucket``, ``item``, ``label`` and ``load``, the fraction of a block that
    the member occupies. ``on_left`` and ``on_right`` give a member's side of the tile; both are
    true when a block is compared with itself.
    """
    members_df = add_salt(members_df, "item")
    label_loads_df = members_df.groupBy("bucket", "label").agg(
        F.sum("load").alias("load"), salt_bitmask()
    )
    mixed_buckets_df = (
        label_loads_df.groupBy("bucket")
        .agg(
            expr("max(struct(load, label)) AS main"),
            expr("sum(load) AS total"),
            expr("count(*) AS labels"),
            expr("bit_or(salts) AS salts"),
        )
        .where("labels > 1")
        .selectExpr(
            "bucket",
            "salts",
            "main.label AS main_label",
            "if(total <= 1, 0L, bigint(ceil(main.load))) AS main_blocks",
            "bigint(ceil(total - main.load)) AS other_blocks",
        )
    )
    in_main_block = "label = main_label AND main_blocks > 0"
    block_expr = f"""if({in_main_block}, other_blocks + pmod(xxhash64(item), main_blocks),
                              pmod(xxhash64(item), other_blocks))"""
    paired_blocks_expr = (
        f"sequence(0L, other_blocks + if({in_main_block}, 0, main_blocks) - 1)"
    )
    assignments_df = join_salted_aggregates(
        members_df, mixed_buckets_df, "bucket"
    ).selectExpr(
        "bucket",
        "item",
        "label",
        f"{block_expr} AS block",
        f"explode({paired_blocks_expr}) AS partner",
    )
    return assignments_df.selectExpr(
        "bucket",
        "least(block, partner) AS left_block",
        "greatest(block, partner) AS right_block",
        "item",
        "label",
        "block <= partner AS on_left",
        "block >= partner AS on_right",
    )


def as_arrays(batch: pa.RecordBatch) -> Tile:
    return {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.column_names
    }


def tile_numbers(rows: Tile) -> np.ndarray:
    """Return each row's zero-based tile index. Rows must be sorted by tile."""
    key_changed = np.any(
        [rows[name][1:] != rows[name][:-1] for name in TILE_KEY], axis=0
    )
    return sizes_to_offsets(key_changed)


def take_rows(rows: Tile, indexer: slice | np.ndarray) -> Tile:
    return {name: values[indexer] for name, values in rows.items()}


def _rebatch_by_tile(batches: Iterable[Tile]) -> Iterator[Tile]:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    pending: Tile = {}
    for rows in batches:
        if pending:
            rows = {name: np.concatenate([pending[name], rows[name]]) for name in rows}
        tile_ids = tile_numbers(rows)
        if last_tile_start := np.searchsorted(tile_ids, tile_ids[-1]):
            yield take_rows(rows, slice(last_tile_start))
        pending = take_rows(rows, slice(last_tile_start, None))
    if pending:
        yield pending


def iter_tiles(rows: Tile) -> Iterator[Tile]:
    offsets = sizes_to_offsets(np.bincount(tile_numbers(rows))).tolist()
    return (take_rows(rows, slice(start, end)) for start, end in pairwise(offsets))


def candidate_pairs_bulk(rows: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of every candidate pair in a batch of tiles."""
    tile_ids = tile_numbers(rows)
    on_left = rows["on_left"]
    on_right = rows["on_right"]
    left = np.flatnonzero(on_left)
    right = np.flatnonzero(on_right)
    starts, ends = (
        np.searchsorted(tile_ids[right], tile_ids[left], side)
        for side in ("left", "right")
    )
    pair_left = np.repeat(left, ends - starts)
    pair_right = right[concat_ranges(starts, ends - starts)]
    is_symmetric_duplicate = (
        (pair_left > pair_right) & on_right[pair_left] & on_left[pair_right]
    )
    is_candidate = ~is_symmetric_duplicate & (
        rows["label"][pair_left] != rows["label"][pair_right]
    )
    return pair_left[is_candidate], pair_right[is_candidate]


def candidate_pairs(tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left row indices, right row indices and a mask of the pairs to compare."""
    left = np.flatnonzero(tile["on_left"])
    right = np.flatnonzero(tile["on_right"])
    pair_mask = tile["label"][left, None] != tile["label"][right]
    return left, right, np.triu(pair_mask) if np.array_equal(left, right) else pair_mask


def map_tiles(
    assignments_df: DataFrame,
    items_df: DataFrame,
    compare: Callable[[Tile], Iterable[tuple[int, ...]]],
    *output_cols: str,
    unpack: Callable[[Iterator[pa.RecordBatch]], Iterable[Tile]] = partial(
        map, as_arrays
    ),
    in_bulk: bool = False,
) -> DataFrame:
    """Join tile assignments to ``items_df`` and return the bigint rows ``compare`` emits per tile.

    With ``in_bulk``, ``compare`` receives several complete tiles per call.
    """

    def to_record_batch(rows: list[tuple[int, ...]]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*rows)], output_cols
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = []
        for tiles in _rebatch_by_tile(unpack(batches)):
            for tile in [tiles] if in_bulk else iter_tiles(tiles):
                rows.extend(compare(tile))
            if len(rows) >= OUTPUT_ROWS:
                yield to_record_batch(rows)
                rows = []
        if rows:
            yield to_record_batch(rows)

    joined_df = join_lookup(assignments_df, items_df, ["item"], "inner")
    sorted_df = joined_df.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)
    return sorted_df.mapInArrow(
        process_partition, ", ".join(f"{name} bigint" for name in output_cols)
    )
