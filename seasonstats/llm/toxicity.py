"""Toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression over the text's words and the predicted probabilities of
the preceding categories. Training uses out-of-fold predictions for those probabilities, so later
models weight them according to their accuracy on unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size, xxhash64

from seasonstats.llm.arrays import SpanHasher, segment_sums
from seasonstats.llm.frames import (
    quoted_col,
    to_string_list,
    sanitized_text,
    with_computed_columns,
)
from seasonstats.llm.logistic import SparseRows, fit_logistic, sigmoid
from seasonstats.llm.text import Bags, Words
from seasonstats.workspace import materialized

# Longer words also emit a prefix of this length as a stem, so inflected forms share a feature.
STEM_LENGTH = 4
# Feature selection threshold: the G-test critical value at the 0.1% significance level.
MIN_EVIDENCE = 10.83
# Scale factor for the bias and the preceding categories' probabilities, which widens their prior.
CHAIN_FEATURE_SCALE = 3.0


class CategoryClassifier(NamedTuple):
    """One category's weights for the text features, and for the bias and preceding probabilities."""

    weights: np.ndarray
    carried: np.ndarray

    def predict(
        self, texts: SparseRows, previous_probs: list[np.ndarray]
    ) -> np.ndarray:
        return sigmoid(
            texts.times(self.weights)
            + _build_chain_features(texts, previous_probs) @ self.carried
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Ordered per-category classifiers (``links``), with weights aligned to hashed ``features``."""

    features: pd.Index
    links: dict[str, CategoryClassifier]

    def predict(self, texts: Sequence[str]) -> list[np.ndarray]:
        feature_sets, values = _extract_features(texts)
        columns = self.features.get_indexer(feature_sets.values.view(np.int64))
        is_known = columns >= 0
        shape = (len(texts), len(self.features))
        matrix = SparseRows(
            feature_sets.owners()[is_known], columns[is_known], values[is_known], shape
        )
        probabilities: list[np.ndarray] = []
        for classifier in self.links.values():
            probabilities.append(classifier.predict(matrix, probabilities))
        return probabilities


def _build_chain_features(
    texts: SparseRows, previous_probs: list[np.ndarray]
) -> np.ndarray:
    return CHAIN_FEATURE_SCALE * np.column_stack(
        [np.ones(texts.shape[0]), *previous_probs]
    )


def _extract_features(texts: Sequence[str]) -> tuple[Bags, np.ndarray]:
    """Return each text's hashed words and stems, weighted by ``sqrt(count / sqrt(n_words))``."""
    words = Words(texts)
    has_stem = words.ends - words.starts > STEM_LENGTH
    starts, ends = (
        np.repeat(offsets, 1 + has_stem) for offsets in (words.starts, words.ends)
    )
    stem_idx = np.cumsum(1 + has_stem)[has_stem] - 1
    ends[stem_idx] = starts[stem_idx] + STEM_LENGTH
    hashes = SpanHasher(words.codes)(starts, ends)
    hashes[stem_idx] = ~hashes[stem_idx]
    feature_sets, counts = Bags(
        hashes, segment_sums(1 + has_stem, words.counts)
    ).counted()
    return feature_sets, np.sqrt(
        counts / np.repeat(np.sqrt(words.counts), feature_sets.sizes), dtype=np.float32
    )


def _extract_feature_arrays(texts: pa.Array) -> list[pa.Array]:
    feature_sets, values = _extract_features(to_string_list(texts))
    columns = feature_sets.values.view(np.int64), values
    return [pa.ListArray.from_arrays(feature_sets.bounds, column) for column in columns]


def _fit_category_classifier(
    texts: SparseRows, previous_probs: list[np.ndarray], labels: np.ndarray
) -> CategoryClassifier:
    """Fit one category's classifier, ignoring rows with a NaN label.

    Features are scaled by their squared log-count ratio between classes (after Wang and Manning,
    2012), so a word that occurs only in toxic texts can get a large weight from few examples.
    """
    weights = np.zeros(texts.shape[1])
    columns_by_class = (
        texts.columns[(labels == label)[texts.rows]] for label in (0, 1)
    )
    counts = np.array(
        [np.bincount(columns, minlength=len(weights)) for columns in columns_by_class]
    )
    if not counts[1].any():
        return CategoryClassifier(
            weights, np.array([-np.inf, *np.zeros(len(previous_probs))])
        )
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_ratios = np.log(
        np.maximum(counts, 1) / (class_fractions * np.maximum(counts.sum(axis=0), 1))
    )
    is_selected = 2 * (counts * log_ratios).sum(axis=0) > MIN_EVIDENCE
    scales = np.subtract(*np.log(counts[:, is_selected] / class_fractions + 1)) ** 2

    entry_idx = np.flatnonzero(is_selected[texts.columns])
    columns = (np.cumsum(is_selected) - 1)[texts.columns[entry_idx]]
    shape = texts.shape[0], len(scales)
    selected_matrix = SparseRows(
        texts.rows[entry_idx], columns, texts.values[entry_idx] * scales[columns], shape
    )
    feature_weights, chain_weights = fit_logistic(
        selected_matrix,
        _build_chain_features(texts, previous_probs),
        labels == 1,
        ~np.isnan(labels),
    )
    weights[is_selected] = feature_weights * scales
    return CategoryClassifier(weights, chain_weights)


def predict_out_of_fold(
    texts: SparseRows,
    previous_probs: list[np.ndarray],
    labels: np.ndarray,
    n_folds: int,
) -> np.ndarray:
    """Predict each row's probability with a model trained on the other folds."""
    fold_ids = np.arange(len(labels)) % n_folds
    probabilities = np.empty(len(labels))
    for fold in range(n_folds):
        classifier = _fit_category_classifier(
            texts, previous_probs, np.where(fold_ids == fold, np.nan, labels)
        )
        probabilities[fold_ids == fold] = classifier.predict(texts, previous_probs)[
            fold_ids == fold
        ]
    return probabilities


def _sample_training_data(
    docs: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    max_texts: int,
    max_entries: int,
) -> pa.Table:
    """Sample features and labels of distinct labelled texts, in pseudo-random text hash order."""
    label_cols = [f"label_{i}" for i in range(len(categories))]
    bool_labels_df = labels_df.select(
        "doc_id", *(quoted_col(name).cast("boolean") for name in categories)
    )
    max_label_aggs = [F.max(name).cast("double").alias(name) for name in label_cols]
    bool_labels_df = bool_labels_df.toDF("doc_id", *label_cols).dropna(
        "all", subset=label_cols
    )
    doc_labels_df = bool_labels_df.groupBy("doc_id").agg(*max_label_aggs)
    matched_labels_df = doc_labels_df.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels_df = matched_labels_df.orderBy(xxhash64("doc_id")).limit(max_texts)
    labelled_df = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    texts_df = (
        labelled_df.groupBy("text")
        .agg(*max_label_aggs)
        .withColumn("draw", xxhash64("text"))
    )
    features_df = with_computed_columns(
        texts_df,
        col("text"),
        _extract_feature_arrays,
        "features array<long>, values array<float>",
    )
    with materialized(features_df.drop("text")) as sample_df:
        sizes = (
            sample_df.select("draw", size("features"))
            .orderBy("draw")
            .limit(max_texts)
            .toArrow()
        )
        selected_hashes = sizes[0].to_numpy()[
            np.cumsum(sizes[1].to_numpy()) <= max_entries
        ]
        within_limit = (
            col("draw") <= int(selected_hashes[-1])
            if len(selected_hashes)
            else lit(False)
        )
        return sample_df.where(within_limit).toArrow().sort_by("draw")


def _unpack_sample(sample: pa.Table) -> tuple[SparseRows, np.ndarray, list[np.ndarray]]:
    """Return the sample's feature matrix, each column's feature hash and each category's labels."""
    encoded = pc.dictionary_encode(pc.list_flatten(sample["features"])).combine_chunks()
    sizes = pc.list_value_length(sample["features"]).to_numpy()
    matrix = SparseRows(
        np.repeat(np.arange(len(sample), dtype=np.int32), sizes),
        encoded.indices.to_numpy(),
        pc.list_flatten(sample["values"]).to_numpy(),
        (len(sample), len(encoded.dictionary)),
    )
    labels = sample.drop_columns(["draw", "features", "values"]).columns
    return (
        matrix,
        encoded.dictionary.to_numpy(),
        [column.to_numpy() for column in labels],
    )


def train_chain(
    docs: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    max_texts: int = 20_000,
    max_entries: int = 5_000_000,
    n_folds: int = 5,
) -> ClassifierChain:
    """Fit a classifier chain over ``categories``, in the given order.

    ``labels_df`` has ``doc_id`` and a 0/1 column per category. Training uses a deterministic
    pseudo-random sample of untruncated labelled texts: at most ``max_texts``, whose per-text counts
    of distinct words and stems sum to at most ``max_entries``.

    A null label excludes a text from that category only. Duplicate texts count once, as positive if
    any duplicate is positive. Labels with no matching document and null ids are ignored. A category
    with no positive example containing words (e.g. on empty input) always gets probability 0.
    """
    if n_folds < 2 or not categories:
        raise ValueError("a chain needs a category and at least two folds")
    matrix, features, targets = _unpack_sample(
        _sample_training_data(docs, labels_df, categories, max_texts, max_entries)
    )
    classifiers, previous_probs = {}, []
    for category, category_labels in zip(categories, targets, strict=True):
        classifiers[category] = _fit_category_classifier(
            matrix, previous_probs, category_labels
        )
        if len(classifiers) < len(categories):
            previous_probs.append(
                predict_out_of_fold(matrix, previous_probs, category_labels, n_folds)
            )
    is_used = np.any(
        [classifier.weights != 0 for classifier in classifiers.values()], axis=0
    )
    return ClassifierChain(
        pd.Index(features[is_used]),
        {
            name: classifier._replace(weights=classifier.weights[is_used])
            for name, classifier in classifiers.items()
        },
    )


def classify_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Score ``text``, adding a ``toxic`` flag and a ``<category>_score`` probability per category.

    A text is toxic if any category in ``reject`` (default: all) scores strictly above
    ``threshold``. Texts are scored in full; those that are null, empty or contain no words score 0.
    All rows are preserved, including duplicates, and empty input yields an empty result.
    """
    reject_idx = [list(chain.links).index(name) for name in reject or chain.links]

    def score_batch(batch: pa.Array) -> list[np.ndarray]:
        texts = to_string_list(batch)
        scores = np.array(chain.predict(texts)) * [
            any(map(str.isalnum, text)) for text in texts
        ]
        return [(scores[reject_idx] > threshold).any(axis=0), *scores]

    schema = ", ".join(
        ["toxic boolean", *(f"`{name}_score` double" for name in chain.links)]
    )
    return with_computed_columns(docs, sanitized_text(), score_batch, schema)
