"""LSH banding of signatures, and exact pairwise overlaps between feature sets."""

import math
from typing import NamedTuple

import numpy as np

from seasonstats.llm.arrays import mix64, generate_seeds
from seasonstats.llm.text import Bags

# Incidence matrices are built for this many features at a time.
MATRIX_COLUMNS = 2048


class Banding(NamedTuple):
    """Splits a signature into ``bands`` of ``rows`` values; texts collide if any band matches."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a bucket."""
        slot_hashes = mix64(signatures + generate_seeds(self.bands * self.rows))
        return slot_hashes.reshape(-1, self.bands, self.rows).sum(axis=2)


def tune_bands(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Find the most selective banding within ``max_hashes`` that meets ``recall`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    required_hashes = math.ceil(math.log1p(-recall) / math.log1p(-threshold))
    raise ValueError(
        f"a recall of {recall} at {threshold} takes at least {required_hashes} hashes"
    )


def shared_weights(
    sets: Bags, weights: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each left-right pair of sets, return the total weight of common features on each side."""
    order = np.argsort(sets.values)
    adjacent_equal = sets.values[order[1:]] == sets.values[order[:-1]]
    equals_prev, equals_next = np.zeros((2, len(order)), bool)
    equals_prev[1:] = equals_next[:-1] = adjacent_equal
    shared_idx = order[equals_prev | equals_next]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1
    set_ids = sets.owners()[shared_idx]
    weights = weights[shared_idx]

    left_overlap, right_overlap = np.zeros((2, len(left), len(right)))
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + MATRIX_COLUMNS]))
        matrix = np.zeros((len(sets.sizes), min(MATRIX_COLUMNS, n_columns - start)))
        matrix[set_ids[chunk], columns[chunk] - start] = weights[chunk]
        left_overlap += matrix[left] @ np.sign(matrix[right]).T
        right_overlap += np.sign(matrix[left]) @ matrix[right].T
    return left_overlap, right_overlap


def meets_threshold(values, threshold):
    """Return ``values >= threshold``, with a tolerance for floating-point rounding."""
    return values >= threshold - 1e-9
