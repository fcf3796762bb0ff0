"""Language identification by word-first backoff (HeLI: Jauhiainen, Linden and Jauhiainen, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its longest character n-grams present
in the model. A text's score for a language is the mean over its words.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log

from seasonstats.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
    generate_seeds,
)
from seasonstats.llm.frames import (
    iter_slices,
    to_string_list,
    sanitized_text,
    with_computed_columns,
)
from seasonstats.llm.text import LETTERS, Words, from_code_points
from seasonstats.workspace import materialized

UNDETERMINED_LANGUAGE = "und"
# Features of order 0 are words; those of order n are character n-grams.
WORD_ORDER = 0
MAX_ORDER = 5
# Bytes of text per batch when counting or scoring. Each distinct word is scored once per batch.
COUNT_BATCH_BYTES = 1 << 21
# A task flushes its partial counts once it has buffered this many rows.
COUNT_BATCH_ROWS = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """Sparse per-language log-frequency ``gains`` of each known feature over an unknown feature.

    ``languages`` is sorted by descending training word count, and ``speakers`` holds each entry's
    index into it. The entries of feature i lie between ``bounds[i]`` and ``bounds[i + 1]``.
    """

    languages: list[str]
    features: pd.Index
    bounds: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's mean gains over its known features, and whether it has any."""
        feature_idx = self.features.get_indexer(features.view(np.int64))
        segment_ids = sizes_to_segment_ids(sizes)[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]
        n_entries = self.bounds[feature_idx + 1] - self.bounds[feature_idx]
        entries = concat_ranges(self.bounds[feature_idx], n_entries)
        flat_idx = self.speakers[entries] * len(sizes) + np.repeat(
            segment_ids, n_entries
        )
        totals = np.bincount(
            flat_idx, self.gains[entries], len(self.languages) * len(sizes)
        )
        n_known = np.bincount(segment_ids, minlength=len(sizes))
        return (
            totals.reshape(len(self.languages), len(sizes)) / np.maximum(n_known, 1),
            n_known > 0,
        )


def _extract_features(
    hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature hashes and their count per word. N-grams include the spaces around a word."""
    if order == WORD_ORDER:
        return hasher(starts, ends), np.ones(len(starts), np.int64)
    sizes = np.maximum(ends - starts + 3 - order, 0)
    ngram_starts = concat_ranges(starts - 1, sizes)
    return hasher(ngram_starts, ngram_starts + order) ^ generate_seeds(1, order), sizes


def _deduplicate_words(
    words: Words, hasher: SpanHasher
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's distinct-word id, and the start and end of one occurrence per id."""
    word_ids, unique_hashes = pd.factorize(hasher(words.starts, words.ends))
    occurrence_idx = np.empty(len(unique_hashes), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    return word_ids, words.starts[occurrence_idx], words.ends[occurrence_idx]


def _slice_by_language(
    batch: pa.RecordBatch, column: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield each language's rows in slices with a bounded amount of text in ``column``."""
    encoded = batch["lang"].dictionary_encode()
    for code, language in enumerate(encoded.dictionary.to_pylist()):
        rows = batch.filter(encoded.indices.to_numpy() == code)
        yield from (
            (language, rows[chunk])
            for chunk in iter_slices(rows[column], COUNT_BATCH_BYTES)
        )


def _merge_partial_counts(
    partial_counts: Iterator[pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts, summing ``n`` by the other columns, before returning them to Spark."""

    def sum_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        keys = tables[0].column_names[:-1]
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns([*keys, "n"]).to_batches()

    buffer: list[pa.Table] = []
    for table in partial_counts:
        buffer.append(table)
        if sum(map(len, buffer)) >= COUNT_BATCH_ROWS:
            yield from sum_counts(buffer)
            buffer = []
    if buffer:
        yield from sum_counts(buffer)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for language, rows in _slice_by_language(batch, "text"):
            words = Words(to_string_list(rows["text"]), LETTERS)
            word_ids, starts, ends = _deduplicate_words(words, SpanHasher(words.codes))
            delimited_codes = words.codes[concat_ranges(starts, ends - starts + 1)]
            unique_words = from_code_points(delimited_codes).split(" ")[:-1]
            columns = [
                pa.repeat(language, len(unique_words)),
                pa.array(unique_words, pa.string()),
            ]
            yield pa.table([*columns, np.bincount(word_ids)], ["lang", "word", "n"])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for language, rows in _slice_by_language(batch, "word"):
            words = Words(to_string_list(rows["word"]), LETTERS)
            hasher = SpanHasher(words.codes)
            counts = np.repeat(rows["n"].to_numpy(), words.counts)
            for order in range(MAX_ORDER + 1):
                features, sizes = _extract_features(
                    hasher, words.starts, words.ends, order
                )
                feature_ids, unique_features = pd.factorize(features.view(np.int64))
                totals = np.bincount(feature_ids, np.repeat(counts, sizes)).astype(
                    np.int64
                )
                labels = [
                    pa.repeat(label, len(unique_features))
                    for label in (language, order)
                ]
                yield pa.table(
                    [*labels, unique_features, totals],
                    ["lang", "order", "feature", "n"],
                )


def _aggregate_counts(
    df: DataFrame, count_fn: Callable[..., Iterator[pa.Table]], key_schema: str
) -> DataFrame:
    partial_counts = df.mapInArrow(
        lambda batches: _merge_partial_counts(count_fn(batches)),
        f"{key_schema}, n long",
    )
    return partial_counts.groupBy(partial_counts.columns[:-1]).agg(
        F.sum("n").alias("n")
    )


def train_language_model(
    docs: DataFrame, min_frequency: float = 5e-6, max_entries: int = 20_000_000
) -> LanguageModel:
    """Train a model on the word and n-gram counts of ``text`` per ``lang``, ignoring nulls.

    All rows are counted. A feature is kept for a language if its relative frequency within that
    language and order exceeds ``min_frequency``; all others are scored at ``min_frequency``. The
    model thus has fewer than 1 / ``min_frequency`` entries per language and order, regardless of
    corpus size. If the total exceeds ``max_entries``, training fails before collecting any entries.
    """
    labelled = docs.where("lang IS NOT NULL").select(
        "lang", sanitized_text().alias("text")
    )
    word_counts = _aggregate_counts(labelled, _count_words, "lang string, word string")
    feature_counts = _aggregate_counts(
        word_counts, _count_features, "lang string, order long, feature long"
    )

    def check_size(df: DataFrame) -> DataFrame:
        if df.count() > max_entries:
            raise ValueError(
                f"the model exceeds {max_entries} entries; raise min_frequency"
            )
        return df

    with materialized(feature_counts) as counts:
        totals = check_size(
            counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
        )
        gain = log(col("n") / col("total")) - math.log(min_frequency)
        frequent_features = counts.join(broadcast(totals), ["lang", "order"]).where(
            gain > 0
        )
        entries = check_size(
            frequent_features.select("feature", "lang", gain.alias("gain"))
        ).toArrow()
        word_totals = totals.where(col("order") == WORD_ORDER).collect()

    languages = [
        row.lang for row in sorted(word_totals, key=lambda row: (-row.total, row.lang))
    ]
    entries = entries.sort_by("feature")
    unique_features, n_entries = np.unique(
        entries["feature"].to_numpy(), return_counts=True
    )
    language_ids = pd.Index(languages, dtype=object).get_indexer(
        entries["lang"].to_pandas()
    )
    return LanguageModel(
        languages,
        pd.Index(unique_features),
        sizes_to_offsets(n_entries),
        language_ids,
        entries["gain"].to_numpy(),
    )


def _mean_text_gains(model: LanguageModel, words: Words) -> np.ndarray:
    """Return the mean word gain of each text, with one row per language."""
    hasher = SpanHasher(words.codes)
    word_ids, starts, ends = _deduplicate_words(words, hasher)
    gains = np.zeros((len(model.languages), len(starts)))
    unknown_idx = np.arange(len(starts))
    for order in (WORD_ORDER, *range(MAX_ORDER, 0, -1)):
        features, sizes = _extract_features(
            hasher, starts[unknown_idx], ends[unknown_idx], order
        )
        gains[:, unknown_idx], is_known = model.mean_gains(features, sizes)
        unknown_idx = unknown_idx[~is_known]
    sums = np.stack(
        [segment_sums(lang_gains[word_ids], words.counts) for lang_gains in gains]
    )
    return sums / np.maximum(words.counts, 1)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text`` only, and its ``score`` from 0 to 1.

    The score is the predicted language's softmax probability over the mean word gains.

    Null texts, texts without letters, and all texts under an empty model get ``und`` and 0. Ties,
    such as for an unknown script, resolve to the language with the most training words. All rows
    are preserved, including duplicates. Empty input returns an empty DataFrame.
    """

    def predict_batch(batch: pa.Array) -> list:
        texts = to_string_list(batch)
        if not model.languages:
            return [[UNDETERMINED_LANGUAGE] * len(texts), np.zeros(len(texts))]
        gains = _mean_text_gains(model, Words(texts, LETTERS))
        predictions = np.array(model.languages, object)[gains.argmax(axis=0)]
        scores = 1 / np.exp(gains - gains.max(axis=0)).sum(axis=0)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        return [
            np.where(has_letter, predictions, UNDETERMINED_LANGUAGE),
            scores * has_letter,
        ]

    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs, sanitized_text(), predict_batch, schema, COUNT_BATCH_BYTES
    )
