"""Find LSH bucket collisions when each line has dozens of buckets and most are singletons.

One row per (line, bucket) would be many times larger than the corpus, so entries are shuffled as
packed pairs of integers: the bucket hash with the line length in its low bits, and the line id.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, collect_set, split

from seasonstats.llm.arrays import sizes_to_offsets, fast_mod, settle_imports
from seasonstats.llm.frames import (
    MAX_PARTITIONS,
    PARTITION_BYTES,
    decoded,
    limit_arrow_batch_size,
    iter_slices,
)
from seasonstats.llm.overlap import meets_threshold
from seasonstats.llm.salting import join_salted_aggregates, add_salt, salt_bitmask
from seasonstats.workspace import keeps_only_result, materialize

ENTRY_BYTES = 16
# Approximate in-memory size of an entry once it is unpacked into a row.
ROW_BYTES = 64
# Lengths are capped at this value, which can only add candidates. Length 0 flags a hot bucket.
LENGTH_MASK = np.uint64(0xFFFF)
# Maximum number of bands whose entries are on disk at once. Each pass rescans the texts.
BANDS_PER_PASS = 33
# Approximate lines per packed chunk. A bucket with at least HOT_BUCKET_SIZE of them is hot.
CHUNK_LINES = 16_384
HOT_BUCKET_SIZE = 16
SHARD_BYTES = 1 << 20
MIN_SHARDS = 2048

# Maps (texts, bands) to each line's id, length (must be positive) and row of bucket hashes.
Bucketer = Callable[[list[str], range], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _run_lengths(continues_run: np.ndarray) -> np.ndarray:
    """Return run lengths, given whether each element after the first continues the current run."""
    return np.diff(np.flatnonzero(np.concatenate([[True], ~continues_run, [True]])))


def _find_hot_buckets(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of entries in hot buckets, with and without each bucket's first entry."""
    # Prefilter on counts of the low bits, so that most buckets never need to be sorted.
    slots = buckets.view(np.int64) & (1 << (len(buckets) // 8).bit_length()) - 1
    indices = np.flatnonzero((np.bincount(slots) >= HOT_BUCKET_SIZE).take(slots))
    indices = indices[np.argsort(buckets[indices])]
    if not len(indices):
        return indices, indices
    continues_run = buckets[indices[1:]] == buckets[indices[:-1]]
    sizes = _run_lengths(continues_run)
    is_hot = np.repeat(sizes >= HOT_BUCKET_SIZE, sizes)
    return indices[is_hot], indices[1:][is_hot[1:] & continues_run]


def _pack_chunk(parts: list[tuple], shards: int) -> pa.RecordBatch:
    ids, lengths, buckets = map(np.concatenate, zip(*parts))
    ids, unique_indices = np.unique(ids, return_index=True)
    lengths = np.minimum(lengths[unique_indices].astype(np.uint64), LENGTH_MASK)
    buckets = buckets.take(unique_indices, axis=0)
    entries = np.empty((*buckets.shape, 2), np.uint64)
    entries[..., 0], entries[..., 1] = (
        buckets & ~LENGTH_MASK | lengths[:, None],
        ids[:, None],
    )
    entries = entries.reshape(-1, 2)
    shard_keys = buckets.ravel()
    hot_indices, scatter_indices = _find_hot_buckets(shard_keys)
    entries[hot_indices, 0] &= ~LENGTH_MASK
    # Shard hot buckets by line id to avoid skew. One entry stays in the bucket's shard to flag it.
    shard_keys[scatter_indices] = entries[scatter_indices, 1]
    shard_keys = fast_mod(shard_keys, np.uint64(shards)).astype(
        np.min_scalar_type(shards)
    )
    sizes = np.bincount(shard_keys)
    used_shards = np.flatnonzero(sizes)
    offsets = (sizes_to_offsets(sizes[used_shards]) * ENTRY_BYTES).astype(np.int32)
    entries = entries.take(np.argsort(shard_keys, kind="stable"), axis=0)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries)]
    packed = pa.Array.from_buffers(pa.binary(), len(used_shards), buffers)
    return pa.record_batch([pa.array(used_shards), packed], ["shard", "entries"])


def _pack_bucket_entries(
    bucketer: Bucketer, bands: range, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts, n_lines = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            parts.append(bucketer(decoded(batch["text"][row_slice]), bands))
            n_lines += len(parts[-1][0])
            if n_lines >= CHUNK_LINES:
                yield _pack_chunk(parts, shards)
                parts, n_lines = [], 0
    if n_lines:
        yield _pack_chunk(parts, shards)
        settle_imports()


def _split_into_runs(
    keys: np.ndarray, length_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted keys at bucket boundaries and where adjacent lengths fail ``length_ratio``.

    Hot buckets are not split by length. Returns each run's size and whether it is a hot bucket.
    """
    buckets = keys & ~LENGTH_MASK
    lengths = keys & LENGTH_MASK
    same_bucket = buckets[1:] == buckets[:-1]
    sizes = _run_lengths(same_bucket)
    is_hot = np.repeat(lengths[sizes_to_offsets(sizes)[:-1]] == 0, sizes)
    sizes = _run_lengths(
        same_bucket
        & (is_hot[1:] | meets_threshold(lengths[:-1], length_ratio * lengths[1:]))
    )
    return sizes, is_hot[sizes_to_offsets(sizes)[:-1]]


def _filter_colliding_entries(entries: np.ndarray) -> np.ndarray:
    """Sort and deduplicate entries, dropping most that collide only with their own duplicates."""
    # Sorting values with their index packed into the low bits is much faster than argsort.
    index_mask = LENGTH_MASK | np.uint64((1 << len(entries).bit_length()) - 1)
    sort_keys = np.sort(
        entries[:, 0] & ~index_mask | np.arange(len(entries), dtype=np.uint64)
    )
    entries = entries.take((sort_keys & index_mask).view(np.int64), axis=0)
    continues_run = sort_keys[1:] ^ sort_keys[:-1] <= index_mask
    has_collision = entries[:, 0] & LENGTH_MASK == 0
    has_collision[1:] |= continues_run & (entries[1:, 1] != entries[:-1, 1])
    run_ids = sizes_to_offsets(~continues_run)
    is_shared = np.zeros(len(entries), bool)
    is_shared[run_ids[has_collision]] = True
    entries = entries.compress(is_shared.take(run_ids), axis=0)
    entries = entries.take(np.lexsort(entries.T[::-1]), axis=0)
    is_new = np.ones(len(entries), bool)
    is_new[1:] = np.logical_or(*(entries[1:] != entries[:-1]).T)
    return entries.compress(is_new, axis=0)


def _find_shard_collisions(entries: np.ndarray, length_ratio: float) -> np.ndarray:
    """Return an (id, bucket) pair for each colliding entry in a shard."""
    entries = _filter_colliding_entries(entries)
    if not len(entries):
        return entries
    keys, ids = entries.T
    sizes, is_hot = _split_into_runs(keys, length_ratio)
    # Labeling by minimum id collapses the many buckets of a near-duplicate cluster into a few.
    starts = sizes_to_offsets(sizes)[:-1]
    labels = np.where(
        is_hot, keys[starts] & ~LENGTH_MASK, np.minimum.reduceat(ids, starts)
    )
    return np.stack([ids, np.repeat(labels, sizes)], axis=1)[
        np.repeat(is_hot | (sizes > 1), sizes)
    ]


def _iter_shard_buffers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Buffer]]:
    """Yield each shard in each batch with the contiguous buffer of its packed entries."""
    for batch in filter(len, batches):
        shard_ids = batch["shard"].to_numpy()
        packed = batch["entries"].cast(pa.large_binary())
        _, offsets, entries = packed.buffers()
        offsets = np.frombuffer(offsets, np.int64)[packed.offset :]
        for start, end in pairwise(
            sizes_to_offsets(_run_lengths(shard_ids[1:] == shard_ids[:-1]))
        ):
            yield shard_ids[start], entries[offsets[start] : offsets[end]]


def _iter_bucket_members(
    length_ratio: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, buffers in groupby(_iter_shard_buffers(batches), itemgetter(0)):
        entries = np.frombuffer(
            b"".join(buffer for _, buffer in buffers), np.uint64
        ).reshape(-1, 2)
        members = _find_shard_collisions(entries, length_ratio).view(np.int64)
        yield pa.record_batch(list(members.T), ["id", "bucket"])


@keeps_only_result
def shared_buckets(
    texts: DataFrame,
    bucketer: Bucketer,
    bands: int,
    length_ratio: float,
    lines: int | None = None,
) -> DataFrame:
    """Return the ``id`` and ``shared`` buckets of each colliding line in ``texts``.

    Two lines are guaranteed a common ``shared`` bucket if ``bucketer`` puts them in the same bucket
    and the shorter is at least ``length_ratio`` of the longer's length. Ids must be line hashes.

    ``lines`` is the line count used to size the shuffles. Omitting it costs an extra scan.
    """
    spark = texts.sparkSession
    limit_arrow_batch_size(spark)
    if lines is None:
        (lines,) = texts.agg(F.sum(array_size(split("text", "\n")))).first()
    texts = texts.selectExpr("binary(coalesce(text, '')) AS text")
    n_passes = -(-bands // BANDS_PER_PASS)
    pass_bytes = (lines or 0) * ENTRY_BYTES * bands // n_passes
    shards = max(pass_bytes // SHARD_BYTES, MIN_SHARDS)

    def num_partitions(n_bytes: int) -> int:
        needed = min(n_bytes // PARTITION_BYTES, MAX_PARTITIONS)
        return max(needed, spark.sparkContext.defaultParallelism)

    def repartition_by_id(rows: DataFrame, n_rows: int) -> DataFrame:
        return rows.repartition(num_partitions(n_rows * ROW_BYTES), "id")

    def run_pass(pass_index: int) -> DataFrame:
        pass_bands = range(
            bands * pass_index // n_passes, bands * (pass_index + 1) // n_passes
        )
        pack = partial(_pack_bucket_entries, bucketer, pass_bands, shards)
        packed = texts.mapInArrow(pack, "shard long, entries binary")
        by_shard = packed.repartition(
            num_partitions(pass_bytes), "shard"
        ).sortWithinPartitions("shard")
        members = by_shard.mapInArrow(
            partial(_iter_bucket_members, length_ratio), "id long, bucket long"
        )
        return materialize(members)

    members = reduce(DataFrame.union, map(run_pass, range(n_passes)))
    members = add_salt(
        materialize(repartition_by_id(members, members.count()).distinct()), "id"
    )
    # Hot buckets span shards, so labeling them by minimum id needs a global aggregation.
    labels = members.groupBy("bucket").agg(F.min("id").alias("name"), salt_bitmask())
    labeled = repartition_by_id(
        join_salted_aggregates(members, labels, "bucket"), members.count()
    )
    return labeled.groupBy("id").agg(collect_set("name").alias("shared"))
