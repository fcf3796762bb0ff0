"""Find connected components of similar texts from their locality-sensitive hashing (LSH) buckets.

The result is identical to verifying every pair in every bucket, but much cheaper to compute:

1. Each member is compared with its bucket's pivot, the minimum item. This takes linear time and
   connects nearly every cluster of near-duplicates.
2. Members of a bucket that are still in different components are compared in tiles.

Both steps emit only edges that merge two components.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import combinations
from typing import Any, Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from seasonstats.llm.arrays import generate_seeds
from seasonstats.llm.frames import SLICE_BYTES, iter_slices, to_string_list
from seasonstats.llm.salting import join_salted_aggregates, add_salt, salt_bitmask
from seasonstats.llm.tiles import (
    TILE_KEY,
    Tile,
    as_arrays,
    assign_tiles,
    iter_tiles,
    map_tiles,
    candidate_pairs,
    candidate_pairs_bulk,
    take_rows,
    tile_numbers,
)
from seasonstats.operators.components import connected_components
from seasonstats.operators.joins import join_lookup
from seasonstats.workspace import materialize

# Buckets are split into blocks of about this many texts or words, whichever limit is hit first.
BLOCK_TEXTS = 400
BLOCK_WORDS = 400_000
# A pivot has candidates from many buckets and is cheap to replicate, so it uses smaller blocks.
MAX_PIVOT_ROUNDS = 8
# For tiles of up to this many texts, verifying every pair is faster than prefiltering.
SMALL_TILE_TEXTS = 8
# Prefilter a text's candidates in batches of this size, as one match often makes the rest redundant.
PREFILTER_TEXTS = 48
# Bulk mode: approximate bytes of text per batch of tiles, and pairs per verification call.
BULK_BYTES = 2 << 20
BULK_PAIRS = 8192

# Takes two arrays of text indices and returns the exact match result for each pair.
Verifier = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Comparer(Protocol):
    def prepare(self, texts: list[str]) -> Sequence:
        """Convert each text to the representation used by ``may_match`` and ``matches``."""

    def may_match(
        self, prepared: Sequence, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a pairwise mask over these indices, false only for pairs that can't match."""

    def matches(self, left: Any, right: Any) -> bool:
        """Return whether the pair matches, using the exact similarity."""


@runtime_checkable
class PrefilterComparer(Protocol):
    """A comparer that is faster when checking one text against a batch of candidates."""

    def sift(self, query: Any, candidates: Sequence) -> np.ndarray:
        """Return a mask that is false only for ``candidates`` that can't match ``query``."""


@runtime_checkable
class BulkComparer(Comparer, Protocol):
    """A comparer that is faster when verifying thousands of pairs of short texts at once."""

    def is_long(self, prepared: Sequence) -> np.ndarray:
        """Return a mask of the texts that are better compared per tile than in bulk."""

    def verifier(self, prepared: Sequence) -> Verifier:
        """Return a function that verifies pairs of these texts by index."""


def _prepare_batches(
    comparer: Comparer, batches: Iterator[pa.RecordBatch]
) -> Iterator[Tile]:
    chunk_bytes = BULK_BYTES if isinstance(comparer, BulkComparer) else SLICE_BYTES
    for batch in batches:
        for chunk in iter_slices(batch["text"], chunk_bytes):
            texts, rows = batch["text"][chunk], as_arrays(
                batch[chunk].drop_columns("text")
            )
            prepared = (
                text
                for part in iter_slices(texts)
                for text in comparer.prepare(to_string_list(texts[part]))
            )
            yield rows | {"text": np.fromiter(prepared, object)}


def _iter_candidate_pairs(
    comparer: Comparer, tile: Tile, labels: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the pairs to verify, picking up in-place updates to ``labels`` during iteration."""
    if len(labels) <= SMALL_TILE_TEXTS:
        left, right = tile["on_left"].tolist(), tile["on_right"].tolist()
        pairs = combinations(range(len(labels)), 2)
        yield from (
            (i, j) for i, j in pairs if (left[i] and right[j]) or (left[j] and right[i])
        )
        return
    left, right, pairs = candidate_pairs(tile)
    pairs &= comparer.may_match(tile["text"], left, right)
    can_prefilter = isinstance(comparer, PrefilterComparer)
    for row in np.flatnonzero(pairs.any(axis=1)):
        i, candidates = left[row], right[pairs[row]]
        while (
            can_prefilter
            and len(candidates := candidates[labels[candidates] != labels[i]]) > 1
        ):
            batch, candidates = (
                candidates[:PREFILTER_TEXTS],
                candidates[PREFILTER_TEXTS:],
            )
            passed = comparer.sift(tile["text"][i], tile["text"][batch])
            yield from ((i, j) for j in batch[passed])
        yield from ((i, j) for j in candidates[labels[candidates] != labels[i]])


def _find_spanning_edges(comparer: Comparer, tile: Tile) -> Iterator[tuple[int, int]]:
    """Yield edges between a tile's component labels, skipping pairs that are already connected."""
    texts, labels = tile["text"], tile["label"].copy()
    for i, j in _iter_candidate_pairs(comparer, tile, labels):
        if labels[i] != labels[j] and comparer.matches(texts[i], texts[j]):
            yield labels[i], labels[j]
            labels[labels == labels[j]] = labels[i]


def _find_spanning_edges_bulk(
    comparer: BulkComparer, rows: Tile
) -> Iterator[tuple[int, int]]:
    """Bulk version of ``_find_spanning_edges`` that verifies pairs from several tiles together."""
    tile_ids = tile_numbers(rows)
    in_long_tile = np.isin(tile_ids, tile_ids[comparer.is_long(rows["text"])])
    if in_long_tile.any():
        for tile in iter_tiles(take_rows(rows, in_long_tile)):
            yield from _find_spanning_edges(comparer, tile)
    left, right = candidate_pairs_bulk(rows := take_rows(rows, ~in_long_tile))
    if not len(left):
        return
    # Deduplicate texts and pairs across tiles. In random order, a few pairs connect most of a cluster.
    _, first_idx, inverse = np.unique(
        rows["item"], return_index=True, return_inverse=True
    )
    pairs = np.sort([inverse[left], inverse[right]], axis=0)
    unique_pair_idx = np.unique(
        pairs[0] * len(first_idx) + pairs[1], return_index=True
    )[1]
    pairs = pairs[:, unique_pair_idx[np.argsort(generate_seeds(len(unique_pair_idx)))]]
    labels, components = np.unique(rows["label"][first_idx], return_inverse=True)
    verify = comparer.verifier(rows["text"][first_idx])
    for start in range(0, len(unique_pair_idx), BULK_PAIRS):
        batch = pairs[:, start : start + BULK_PAIRS]
        batch = batch[:, components[batch[0]] != components[batch[1]]]
        for i, j in batch[:, verify(*batch)].T.tolist():
            if components[i] != components[j]:
                yield labels[components[i]], labels[components[j]]
                components[components == components[j]] = components[i]


def _in_shared_buckets(items: DataFrame) -> DataFrame:
    """Return the members of multi-item buckets, with each bucket's pivot and block count."""
    members = add_salt(
        items.select("item", "n_words", explode("buckets").alias("bucket")), "item"
    )
    bucket_stats = members.groupBy("bucket").agg(
        expr("count(*) AS size"),
        expr("min(item) AS pivot"),
        expr(
            f"ceil(greatest(count(*) / {BLOCK_TEXTS}, sum(n_words) / {BLOCK_WORDS})) AS blocks"
        ),
        salt_bitmask(),
    )
    return join_salted_aggregates(members, bucket_stats.where("size > 1"), "bucket")


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles of a pivot and a block of its candidates, deduplicating pairs across buckets."""
    pivot_pairs = (
        members.where("item != pivot")
        .groupBy("pivot", "item")
        .agg(F.max("blocks").alias("n"))
    )
    endpoints = pivot_pairs.selectExpr(
        "pivot AS bucket",
        "0L AS left_block",
        f"if(n > 1, pmod(xxhash64(item), {MAX_PIVOT_ROUNDS} * n), 0) AS right_block",
        "explode(array(pivot, item)) AS item",
    )
    return endpoints.distinct().selectExpr(
        *TILE_KEY,
        "item",
        "item AS label",
        "item = bucket AS on_left",
        "item != bucket AS on_right",
    )


def group_similar(
    items: DataFrame, with_texts: Callable[[DataFrame], DataFrame], comparer: Comparer
) -> DataFrame:
    """Return each ``item`` that matches another, with the ``label`` of its connected component.

    ``items`` is a materialized table of distinct texts: ``item`` (bigint), ``n_words`` and
    ``buckets``. ``with_texts`` adds ``text`` to a DataFrame of the items that share a bucket.
    """
    members = materialize(_in_shared_buckets(items))
    texts = materialize(
        with_texts(members.select("item").distinct()).select("item", "text")
    )

    def find_components(tiles: DataFrame) -> DataFrame:
        in_bulk = isinstance(comparer, BulkComparer)
        compare = partial(
            _find_spanning_edges_bulk if in_bulk else _find_spanning_edges, comparer
        )
        unpack = partial(_prepare_batches, comparer)
        edges = map_tiles(
            tiles, texts, compare, "a", "b", unpack=unpack, in_bulk=in_bulk
        )
        return materialize(
            connected_components(materialize(edges)).toDF("item", "label")
        )

    pivot_components = find_components(_build_pivot_tiles(members))
    # Use decimal loads so their sums, and thus tile assignments, are deterministic on task retry.
    load = f"cast(greatest(1 / {BLOCK_TEXTS}, n_words / {BLOCK_WORDS}) AS decimal(8, 4)) AS load"
    non_pivots = members.where("size > 2 AND item != pivot").join(
        pivot_components, "item", "left"
    )
    labelled = non_pivots.selectExpr(
        "bucket", "item", "coalesce(label, item) AS label", load
    )
    merged = find_components(assign_tiles(labelled))

    label_mapping = join_lookup(
        pivot_components, merged.toDF("label", "merged"), ["label"]
    )
    newly_matched = merged.join(pivot_components, "item", "left_anti")
    return label_mapping.selectExpr("item", "coalesce(merged, label) AS label").union(
        newly_matched
    )
