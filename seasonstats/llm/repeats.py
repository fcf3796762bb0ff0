"""Duplicate detection for the lines, paragraphs or whole texts of a corpus.

Exact duplicates are collapsed on a 128-bit digest of their words before the bucket join, so only
distinct texts are compared. Text is left out of those shuffles and fetched only for the few
candidates that share a bucket.
"""

import re
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    monotonically_increasing_id,
    size,
    split,
    struct,
)
from xxhash import xxh3_128_digest

from seasonstats.llm.arrays import sizes_to_offsets, sizes_to_segment_ids
from seasonstats.llm.frames import (
    compute_once,
    document_key,
    join_once,
    select_keyed_texts,
    map_texts,
    tune_shuffle_partitions,
    to_string_list,
    sanitized_text,
)
from seasonstats.llm.linking import Comparer, group_similar
from seasonstats.llm.salting import (
    join_salted_aggregates,
    add_salt,
    salt_bitmask,
    with_first_of_group,
)
from seasonstats.llm.text import Bags
from seasonstats.session import session_defaults
from seasonstats.workspace import materialize

DIGEST_COLUMNS = ("digest_high", "digest_low")
# monotonically_increasing_id fits in this many bits for up to eight million partitions.
UNIT_BITS = 56
# Approximate shuffle size of a unit, per bucket.
BUCKET_BYTES = 48
UNIT_COLUMNS = (
    "position int, start int, end int, n_words int, digest_high long, digest_low long"
)

# Hashes rarely repeat, so Parquet dictionary encoding and two-level aggregate maps only add cost.
HASH_DEFAULTS = {
    "parquet.enable.dictionary": "false",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


class Sketches(NamedTuple):
    """A mask of the units ``chosen`` by an operator, with their hashed words and buckets.

    ``words`` may hold characters instead, in which case ``n_words`` gives the word counts.
    """

    chosen: np.ndarray
    words: Bags
    buckets: np.ndarray
    n_words: np.ndarray | None = None


Sketcher = Callable[[list[str]], Sketches]


def compute_digests(words: Bags) -> np.ndarray:
    """Return the high and low halves of each unit's 128-bit digest as a two-row array."""
    values = words.values.data
    bounds = words.bounds.tolist()
    digests = [xxh3_128_digest(values[start:end]) for start, end in pairwise(bounds)]
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T


def _sketch_units(
    batch: pa.RecordBatch, separator: str | None, sketcher: Sketcher
) -> list:
    units_by_doc = [
        text.split(separator) if separator else [text]
        for text in to_string_list(batch["text"])
    ]
    units = [unit for doc_units in units_by_doc for unit in doc_units]
    is_selected, words, buckets, n_words = sketcher(units)
    n_words = words.sizes if n_words is None else n_words
    selected = np.flatnonzero(is_selected)
    counts = np.array([len(doc_units) for doc_units in units_by_doc])
    row_indices = sizes_to_segment_ids(counts)[selected]
    first_units = sizes_to_offsets(counts)[row_indices]
    lengths = np.array([len(unit) for unit in units])
    offsets = sizes_to_offsets(lengths + len(separator or ""))
    starts = offsets[selected] - offsets[first_units]
    int_columns = selected - first_units, starts, starts + lengths[selected], n_words
    return [
        batch["key"].take(row_indices),
        *(column.astype(np.int32) for column in int_columns),
        *compute_digests(words),
        *buckets.view(np.int64).T,
    ]


def _deduplicate_units(units: DataFrame, bucket_cols: list[str]) -> DataFrame:
    """Return one ``item`` per digest. All aggregates are numeric to avoid a sort-based aggregation.

    An item id is the id of one of its units, with high bits that sort frequent texts first.
    These tend to be the originals of their near duplicates, which makes them the best pivots.
    """
    return units.groupBy(*DIGEST_COLUMNS).agg(
        expr(f"shiftleft(63 - floor(log2(count(*))), {UNIT_BITS}) + min(unit) AS item"),
        expr("count(*) AS copies"),
        expr("max(n_words) AS n_words"),
        *(F.max(name).alias(name) for name in bucket_cols),
        salt_bitmask(),
    )


def _with_texts(
    items: DataFrame, units: DataFrame, docs: DataFrame, separator: str | None
) -> DataFrame:
    item_units = items.withColumn("unit", col("item") % 2**UNIT_BITS).join(
        units, "unit"
    )
    lookup = item_units.groupBy("key").agg(
        expr("collect_list(struct(item, position)) AS wanted")
    )
    split_text = split("text", re.escape(separator)) if separator else array("text")
    matched_docs = join_once(docs.select(document_key().alias("key"), "text"), lookup)
    item_texts = matched_docs.select(
        "wanted", compute_once(split_text, "units")
    ).selectExpr(
        "inline(transform(wanted, one -> struct(one.item AS item, units[one.position] AS text)))"
    )
    return item_texts.withColumn("text", sanitized_text())


def _find_grouped_units(
    units: DataFrame,
    bucket_cols: list[str],
    with_texts: Callable[[DataFrame], DataFrame],
    comparer: Comparer,
    extra_buckets: DataFrame | None,
) -> DataFrame:
    """Return the units that share a ``group`` with at least one other unit."""
    items = _deduplicate_units(units, bucket_cols)
    all_buckets = array(*bucket_cols)
    if extra_buckets is not None:
        joined = items.join(
            extra_buckets.withColumnRenamed("id", DIGEST_COLUMNS[0]),
            DIGEST_COLUMNS[0],
            "left",
        )
        all_buckets = concat(all_buckets, expr("nvl(shared, array())"))
        # Most texts occur once and have no bucket, so they cannot be in a group. Drop them early.
        items = joined.where((col("copies") > 1) | (size(all_buckets) > 0))
    items = materialize(items).withColumn("buckets", all_buckets)
    duplicates = (
        items.join(group_similar(items, with_texts, comparer), "item", "left")
        .where("copies > 1 OR label IS NOT NULL")
        .select(*DIGEST_COLUMNS, "salts", coalesce("label", "item").alias("group"))
    )
    return join_salted_aggregates(units, duplicates, *DIGEST_COLUMNS).drop(
        *DIGEST_COLUMNS, *bucket_cols, "unit"
    )


def find_duplicate_units(
    docs: DataFrame,
    separator: str | None,
    sketcher: Sketcher,
    n_buckets: int,
    comparer: Comparer,
    extra_buckets_fn: Callable[[int], DataFrame] | None = None,
    with_extents: bool = True,
) -> DataFrame:
    """Find all occurrences of units that are identical or transitively similar to another unit.

    Texts are split into units on ``separator``, or used whole if it is None. Returns each unit's
    document ``key``, its ``position`` in the document, the ``first`` key and position in its group,
    and an ``is_first`` flag. ``with_extents`` adds the ``start`` and ``end`` character offsets and
    ``n_words``.

    ``extra_buckets_fn`` is called with the unit count. Each row it returns adds its ``shared``
    buckets to the units whose ``digest_high`` equals its ``id``.
    """
    texts = select_keyed_texts(docs)
    sketch_batch = partial(_sketch_units, separator=separator, sketcher=sketcher)
    # Store one column per bucket, which Parquet writes and reads faster than an array.
    bucket_cols = [f"bucket_{band}" for band in range(n_buckets)]
    units = map_texts(
        texts,
        sketch_batch,
        UNIT_COLUMNS + "".join(f", {name} long" for name in bucket_cols),
    )
    units_with_ids = units.withColumn("unit", monotonically_increasing_id())
    with session_defaults(docs.sparkSession, HASH_DEFAULTS):
        units = add_salt(materialize(units_with_ids), "unit")
        extra_buckets = extra_buckets_fn(units.count()) if extra_buckets_fn else None
        with_texts = partial(_with_texts, units=units, docs=docs, separator=separator)
        unit_bytes = expr(f"greatest(end - start, {BUCKET_BYTES * n_buckets})")
        with tune_shuffle_partitions(units, unit_bytes):
            grouped = _find_grouped_units(
                units, bucket_cols, with_texts, comparer, extra_buckets
            )
            grouped = (
                grouped if with_extents else grouped.drop("start", "end", "n_words")
            )
            return with_first_of_group(grouped, struct("key", "position"))
