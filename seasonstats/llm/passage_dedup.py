"""Passage deduplication using MinHash LSH on paragraphs, verified by exact Jaccard similarity."""

import re
from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    row_number,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from seasonstats.llm.arrays import generate_seeds
from seasonstats.llm.frames import (
    document_key,
    select_keyed_texts,
    measured_broadcasts,
    to_string_list,
    sanitized_text,
    join_results,
)
from seasonstats.llm.overlap import Banding, meets_threshold, shared_weights, tune_bands
from seasonstats.llm.repeats import HASH_DEFAULTS, Sketches, find_duplicate_units
from seasonstats.llm.spliced_passages import find_duplicate_windows
from seasonstats.llm.text import Bags, Words
from seasonstats.session import session_defaults
from seasonstats.workspace import keeps_only_result, materialize


def minhash(bags: Bags, length: int) -> np.ndarray:
    """Compute the MinHash signature of each non-empty bag using ``length`` permutations."""
    starts = bags.bounds[:-1]
    multipliers = generate_seeds(length) | np.uint64(1)
    return np.stack(
        [np.minimum.reduceat(bags.values * m, starts) for m in multipliers], axis=1
    )


def _sketch_paragraphs(paragraphs: list[str], width: int, banding: Banding) -> Sketches:
    all_words = Words(paragraphs).hashed()
    words = all_words.where(all_words.sizes > 0)
    signatures = minhash(words.shingles(width), banding.bands * banding.rows)
    return Sketches(all_words.sizes > 0, words, banding.buckets(signatures))


class JaccardComparer(NamedTuple):
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``."""

    width: int
    threshold: float

    def prepare(self, texts: list[str]) -> list[np.ndarray]:
        sets, _ = Words(texts).hashed().shingles(self.width).counted()
        return sets.split()

    def may_match(
        self, shingle_sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        sets = Bags.joined(shingle_sets)
        n_common, _ = shared_weights(sets, np.ones(len(sets.values)), left, right)
        n_union = np.add.outer(sets.sizes[left], sets.sizes[right]) - n_common
        return meets_threshold(n_common / n_union, self.threshold)

    def matches(self, left: np.ndarray, right: np.ndarray) -> bool:
        n_common = len(np.intersect1d(left, right, assume_unique=True))
        return meets_threshold(
            n_common / (len(left) + len(right) - n_common), self.threshold
        )


@keeps_only_result
def _find_duplicate_paragraphs(
    docs: DataFrame, separator: str, threshold: float, width: int, banding: Banding
) -> DataFrame:
    sketcher = partial(_sketch_paragraphs, width=width, banding=banding)
    comparer = JaccardComparer(width, threshold)
    duplicates = find_duplicate_units(
        docs, separator, sketcher, banding.bands, comparer
    )
    return duplicates.where("key != first.key").drop("first", "is_first")


def _find_long_duplicate_runs(copies: DataFrame, min_words: int) -> DataFrame:
    """Return spans of consecutive duplicate paragraphs totaling at least ``min_words`` words."""
    doc_window = Window.partitionBy("key").orderBy("position")
    return (
        copies.dropDuplicates(["key", "position"])
        .withColumn("run", col("position") - row_number().over(doc_window))
        .groupBy("key", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("n_words").alias("n"),
        )
        .where(col("n") >= min_words)
        .select("key", "start", "end")
    )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("key").agg(
        expr("sort_array(collect_set(struct(start, end))) AS spans")
    )


@keeps_only_result
def _find_spans_to_remove(
    docs: DataFrame, copies: DataFrame, min_words: int
) -> DataFrame:
    runs = materialize(_find_long_duplicate_runs(copies, min_words))
    windows = find_duplicate_windows(
        select_keyed_texts(docs), _collect_spans_by_document(runs), min_words
    )
    return _collect_spans_by_document(runs.union(windows))


def remove_spans(text: str, spans: Iterable[tuple[int, int]], separator: str) -> dict:
    """Remove sorted spans, along with trailing punctuation and any paragraphs left empty."""
    trailing = re.compile(rf"(?:(?!{re.escape(separator)})\W)*")
    merged: list[list[int]] = []
    for start, end in spans:
        if (
            not merged
            or start > merged[-1][1]
            and text[merged[-1][1] : start] != separator
        ):
            merged.append([start, end])
        merged[-1][1] = max(merged[-1][1], trailing.match(text, end).end())
    for span in merged:
        if span[0] == 0 or text.endswith(separator, 0, span[0]):
            if text.startswith(separator, span[1]):
                span[1] += len(separator)
            elif span[0] > 0 and span[1] == len(text):
                span[0] -= len(separator)
    bounds = [0, *(bound for span in merged for bound in span), len(text)]
    cleaned = "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
    return {
        "text": cleaned,
        "n_chars": len(text) - len(cleaned),
        "spans": list(map(tuple, merged)),
    }


def _span_removal_columns(found: Column, separator: str) -> dict[str, Column]:
    schema = StructType.fromDDL(
        "text string, n_chars long, spans array<struct<start:int,end:int>>"
    )

    @arrow_udf(schema)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        def to_pairs(doc_spans: pa.StructArray) -> Iterable[tuple[int, int]]:
            return zip(*(field.to_numpy().tolist() for field in doc_spans.flatten()))

        rows = (
            text and remove_spans(text, to_pairs(doc_spans.values), separator)
            for text, doc_spans in zip(to_string_list(texts), spans)
        )
        return pa.array(list(rows), to_arrow_type(schema))

    cleaned = remove_spans_udf(
        when(found.isNotNull(), sanitized_text()), found["spans"]
    )
    return {
        "text": coalesce(cleaned["text"], "text"),
        "removed_chars": coalesce(cleaned["n_chars"], lit(0)),
        "removed_spans": coalesce(cleaned["spans"], array()),
    }


def dedup_passages(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99,
    max_hashes: int = 64,
    separator: str = "\n",
) -> DataFrame:
    """Remove passages that have an exact or near duplicate in a document with a lower ``doc_id``.

    Texts are split into paragraphs on ``separator`` and tokenized into lowercase alphanumeric
    words. Two paragraphs are linked if they share a MinHash band and the exact Jaccard similarity
    of their shingles is at least ``threshold``; bands are tuned for ``recall`` at that threshold.
    In each connected component, paragraphs outside the first document are duplicates. A run of
    consecutive duplicates is removed if it has at least ``min_words`` words, so isolated headings
    and stock phrases are kept. An exact-match pass then handles passages not aligned to paragraph
    boundaries: any ``min_words`` consecutive words are removed if an earlier document retains them.

    Returns ``docs`` with the deduplicated ``text``, the ``removed_chars`` count and the
    ``removed_spans`` as zero-based, end-exclusive code point offsets into the original text.

    Duplicates within a single document are kept. Null and empty texts are unchanged, a fully
    removed text becomes empty, and paragraphs are compared in full regardless of length. Rows with
    the same id and text are treated as one document and returned once. Different texts with the
    same id are separate documents, in an arbitrary but deterministic order; null ids sort last.
    Empty input produces empty output.
    """
    if min_words < 1 or not separator:
        raise ValueError("a passage needs a word, and paragraphs need a separator")
    banding = tune_bands(threshold, recall, max_hashes)
    with measured_broadcasts(docs.sparkSession):
        duplicates = _find_duplicate_paragraphs(
            docs, separator, threshold, shingle_words, banding
        )
        with session_defaults(docs.sparkSession, HASH_DEFAULTS):
            removals = _find_spans_to_remove(docs, duplicates, min_words)
    build_columns = partial(_span_removal_columns, separator=separator)
    return join_results(docs, document_key(), removals, build_columns, once=True)
