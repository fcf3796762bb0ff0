"""Find exact duplicate passages across documents that start or end mid-paragraph.

Paragraph-level similarity misses these passages, so this module compares sliding windows of words
instead. Each window's signature is a single MinHash value, which adjacent windows usually share:
a document has about one value per dozen words. Only windows whose MinHash collides with another
document's are then checked for equality.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    lit,
    monotonically_increasing_id,
)

from seasonstats.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from seasonstats.llm.frames import (
    join_once,
    map_texts,
    tune_shuffle_partitions,
    to_string_list,
)
from seasonstats.llm.salting import join_salted_aggregates, add_salt, salt_bitmask
from seasonstats.llm.text import Words
from seasonstats.workspace import materialize

# Approximate shuffle size of one window row.
WINDOW_BYTES = 56


class _Windows(NamedTuple):
    """Sliding windows of a batch of texts: row index, character span, MinHash and content hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    minhashes: np.ndarray
    digests: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _build_windows(texts: list[str], length: int) -> _Windows:
    words = Words(texts)
    word_hashes = words.hashed()
    window_counts = np.maximum(words.counts - length + 1, 0)
    rows = sizes_to_segment_ids(window_counts)
    first_word_idx = concat_ranges(word_hashes.bounds[:-1], window_counts)
    hasher = SpanHasher(word_hashes.values)
    shingle_size = (length + 1) // 2
    shingle_starts = np.arange(len(word_hashes.values) - shingle_size + 1)
    minhashes = _sliding_minimum(
        hasher(shingle_starts, shingle_starts + shingle_size), length - shingle_size + 1
    )
    text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])[rows] + 1
    return _Windows(
        rows,
        (words.starts[first_word_idx] - text_offsets).astype(np.int32),
        (words.ends[first_word_idx + length - 1] - text_offsets).astype(np.int32),
        minhashes[first_word_idx].view(np.int64),
        hasher(first_word_idx, first_word_idx + length).view(np.int64),
    )


def _find_minhash_runs(batch: pa.RecordBatch, length: int) -> list:
    """Return each document's runs of consecutive windows with the same MinHash."""
    rows, starts, ends, minhashes, _ = _build_windows(
        to_string_list(batch["text"]), length
    )
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (minhashes[1:] != minhashes[:-1])
    first_idx = np.flatnonzero(is_boundary[:-1])
    last_idx = np.flatnonzero(is_boundary[1:])
    runs = pa.StructArray.from_arrays(
        [starts[first_idx], ends[last_idx], minhashes[first_idx]],
        ["start", "end", "minhash"],
    )
    offsets = sizes_to_offsets(np.bincount(rows[first_idx], minlength=len(batch)))
    return [batch["key"], pa.ListArray.from_arrays(offsets, runs)]


def _find_colliding_windows(batch: pa.RecordBatch, length: int) -> list:
    """Return the windows whose MinHash is in their document's ``colliding`` array."""
    windows = _build_windows(to_string_list(batch["text"]), length)
    colliding = batch["colliding"]
    lookup_keys = colliding.flatten().to_numpy() + sizes_to_segment_ids(
        colliding.value_lengths().to_numpy()
    )
    matched_idx = np.flatnonzero(
        pd.Index(windows.minhashes + windows.rows).isin(lookup_keys)
    )
    rows, *window_columns = (column[matched_idx] for column in windows)
    return [batch["key"].take(rows), *window_columns]


def _find_colliding_minhashes(
    texts_df: DataFrame, removed_df: DataFrame, length: int
) -> DataFrame:
    """Return each ``key`` with its MinHashes that occur more than once, ignoring removed spans."""
    schema = "runs array<struct<start: int, end: int, minhash: long>>"
    runs_df = map_texts(texts_df, partial(_find_minhash_runs, length=length), schema)
    joined_df = join_once(runs_df, removed_df, how="left")
    remaining_expr = """filter(runs, run -> spans IS NULL OR
        NOT exists(spans, span -> span.start <= run.start AND run.end <= span.end)).minhash"""
    minhashes_df = joined_df.selectExpr("key", f"{remaining_expr} AS minhashes")
    exploded_df = materialize(minhashes_df).select(
        "key", explode("minhashes").alias("minhash")
    )
    exploded_df = add_salt(exploded_df, "key")
    repeated_df = (
        exploded_df.groupBy("minhash")
        .agg(count("*").alias("n"), salt_bitmask())
        .where("n > 1")
    )
    collisions_df = join_salted_aggregates(exploded_df, repeated_df, "minhash")
    return collisions_df.groupBy("key").agg(collect_set("minhash").alias("colliding"))


def _find_later_duplicates(windows_df: DataFrame) -> DataFrame:
    windows_df = add_salt(windows_df, "key", "start")
    key_ranges_df = windows_df.groupBy("minhash", "digest").agg(
        F.min("key").alias("first"), F.max("key").alias("last"), salt_bitmask()
    )
    duplicates_df = join_salted_aggregates(
        windows_df, key_ranges_df.where("first != last"), "minhash", "digest"
    )
    return duplicates_df.where("key != first").select("key", "start", "end")


def _merge_overlapping_windows(windows_df: DataFrame) -> DataFrame:
    """Merge overlapping windows into single spans, since a passage yields one window per word."""
    window_spec = Window.partitionBy("key").orderBy("start")
    is_span_start = col("start") >= lag("end", default=0).over(window_spec)
    with_span_ids_df = windows_df.withColumn("opens", is_span_start).withColumn(
        "chain", count_if("opens").over(window_spec)
    )
    span_bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return with_span_ids_df.groupBy("key", "chain").agg(*span_bounds).drop("chain")


def find_duplicate_windows(
    texts_df: DataFrame, removed_df: DataFrame, length: int
) -> DataFrame:
    """Find windows of ``length`` words that also occur in a document with a smaller key.

    ``texts_df`` has ``key`` and ``text``. ``removed_df`` has the ``spans`` already removed for each
    key, which need not be searched. Returns ``key``, ``start`` and ``end``, with overlapping
    windows merged into one span.
    """
    # Use order-preserving surrogate keys, since Spark has to sort to aggregate structs.
    collisions_df = materialize(
        _find_colliding_minhashes(texts_df, removed_df, length)
    ).orderBy("key")
    collisions_df = materialize(
        collisions_df.withColumn("number", monotonically_increasing_id())
    )
    candidates_df = join_once(texts_df, collisions_df).selectExpr(
        "number AS key", "text", "colliding"
    )
    schema = "start int, end int, minhash long, digest long"
    windows_df = materialize(
        map_texts(
            candidates_df, partial(_find_colliding_windows, length=length), schema
        )
    )
    with tune_shuffle_partitions(windows_df, lit(WINDOW_BYTES)):
        spans_df = materialize(
            _merge_overlapping_windows(_find_later_duplicates(windows_df))
        ).withColumnRenamed("key", "number")
    return spans_df.join(collisions_df, "number").select("key", "start", "end")
