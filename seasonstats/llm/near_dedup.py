"""Near-duplicate document detection using ProbMinHash (Ertl, 2020) over weighted word shingles."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from seasonstats.llm.arrays import mix64, segment_sums, generate_seeds
from seasonstats.llm.frames import document_key, measured_broadcasts, join_results
from seasonstats.llm.overlap import Banding, meets_threshold, shared_weights, tune_bands
from seasonstats.llm.repeats import Sketches, find_duplicate_units
from seasonstats.llm.text import Bags, Words
from seasonstats.workspace import keeps_only_result

LOW_32_MASK = np.uint64(0xFFFFFFFF)
HALF_BITS = np.uint64(32)

# A text's distinct shingles and their weights.
WeightedSet = tuple[np.ndarray, np.ndarray]


def weighted_shingles(words: Bags, width: int) -> tuple[Bags, np.ndarray]:
    """Return each text's distinct shingles, weighted 1 + ln(count) so repeats don't dominate."""
    shingles, counts = words.shingles(width).counted()
    return shingles, 1 + np.log(counts)


def prob_minhash(sets: Bags, weights: np.ndarray, length: int) -> np.ndarray:
    """Compute a ProbMinHash signature for each weighted set.

    Two signatures match in a slot with probability equal to the sets' probability Jaccard. Each
    element drives a Poisson process, seeded by its hash, with its weight as the rate. Each arrival
    is assigned a random slot, and each slot keeps the earliest element. An element is dropped once
    its arrival time exceeds those of all slots in its set, so a long text costs little more than
    one draw per shingle. Empty sets get zeros.
    """
    min_times = np.full((len(sets.sizes), length), np.inf)
    signatures = np.zeros(min_times.shape, np.uint64)
    elements = sets.values
    set_ids = sets.owners()
    last_times = np.zeros(len(weights))
    n_draws = 0
    while len(elements):
        random_bits = mix64(
            generate_seeds(1 + n_draws // 2, n_draws)[:, None] + elements
        )
        intervals = (
            -np.log(((random_bits >> HALF_BITS).view(np.int64) + 0.5) / 2**32) / weights
        )
        intervals[0] += last_times
        times = np.cumsum(intervals, axis=0)
        slots = (((random_bits & LOW_32_MASK) * np.uint64(length)) >> HALF_BITS).view(
            np.int64
        )
        slots = (slots + set_ids * length).ravel()
        np.minimum.at(min_times.ravel(), slots, times.ravel())
        min_idx = np.flatnonzero(min_times.ravel()[slots] == times.ravel())
        signatures.ravel()[slots[min_idx]] = elements[min_idx % len(elements)]

        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        weights = weights[active]
        last_times = times[-1][active]
        n_draws = n_draws + len(times)
    return signatures


def probability_jaccard(
    left: np.ndarray,
    left_weights: np.ndarray,
    right: np.ndarray,
    right_weights: np.ndarray,
) -> float:
    """Return the sum over common elements i of 1 / (sum over all j of max(x_j / x_i, y_j / y_i)).

    With elements sorted by x / y, the maximum is the y term before i and the x term after.
    """
    _, left_idx, right_idx = np.intersect1d(
        left, right, assume_unique=True, return_indices=True
    )
    order = np.argsort(left_weights[left_idx] / right_weights[right_idx])
    x = left_weights[left_idx][order]
    y = right_weights[right_idx][order]
    x_remaining = left_weights.sum() - np.cumsum(x)
    y_cumulative = right_weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_remaining / x + y_cumulative / y)))


def _sketch_documents(texts: list[str], width: int, banding: Banding) -> Sketches:
    all_words = Words(texts).hashed()
    words = all_words.where(all_words.sizes > 0)
    signatures = prob_minhash(
        *weighted_shingles(words, width), banding.bands * banding.rows
    )
    return Sketches(all_words.sizes > 0, words, banding.buckets(signatures))


class WeightedComparer(NamedTuple):
    """Matches texts whose weighted shingles have a probability Jaccard of ``threshold`` or more."""

    width: int
    threshold: float

    def prepare(self, texts: list[str]) -> list[WeightedSet]:
        sets, weights = weighted_shingles(Words(texts).hashed(), self.width)
        return list(zip(sets.split(), Bags(weights, sets.sizes).split()))

    def may_match(
        self, prepared: Sequence[WeightedSet], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        # If common shingles make up fractions a and b of the two texts' weights, the similarity is
        # at most ab / (a + b - ab). The bound is exact for equal weights.
        sets, weights = map(Bags.joined, zip(*prepared))
        totals = segment_sums(weights.values, weights.sizes)
        left_overlap, right_overlap = shared_weights(sets, weights.values, left, right)
        a = left_overlap / totals[left, None]
        b = right_overlap / totals[right]
        return (a > 0) & meets_threshold(a * b, self.threshold * (a + b - a * b))

    def matches(self, left: WeightedSet, right: WeightedSet) -> bool:
        return meets_threshold(probability_jaccard(*left, *right), self.threshold)


@keeps_only_result
def _classes(
    docs: DataFrame, threshold: float, width: int, banding: Banding
) -> DataFrame:
    sketcher = partial(_sketch_documents, width=width, banding=banding)
    comparer = WeightedComparer(width, threshold)
    duplicates = find_duplicate_units(docs, None, sketcher, banding.bands, comparer)
    return duplicates.select("key", "first.key.id", "is_first").distinct()


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    max_hashes: int = 256,
) -> DataFrame:
    """Group exact and near-duplicate documents into classes.

    Texts are tokenized into lowercase alphanumeric words. Two are linked if their signatures share
    a band and the exact probability Jaccard of their weighted shingles is at least ``threshold``.
    Bands are tuned so that a pair right at the threshold collides with probability ``recall``.
    More similar pairs are likelier to collide, and identical word sequences always do.

    Returns ``docs`` with ``class_id``, the lowest ``doc_id`` in the connected component, and
    ``kept``, which is true for exactly one document per class.

    A text of fewer than ``shingle_words`` words is one shingle; long texts are not truncated. A
    null, empty or wordless text forms its own class. Rows with the same id and text are returned
    once. Different texts with the same id are separate documents, in an arbitrary but deterministic
    order; null ids sort last. Empty input returns an empty DataFrame.
    """
    banding = tune_bands(threshold, recall, max_hashes)
    with measured_broadcasts(docs.sparkSession):
        classes = _classes(docs, threshold, shingle_words, banding)

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "class_id": coalesce(result["id"], "doc_id"),
            "kept": coalesce(result["is_first"], lit(True)),
        }

    return join_results(docs, document_key(), classes, build_columns, once=True)
