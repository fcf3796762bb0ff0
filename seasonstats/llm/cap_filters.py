"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction that accepts the unit vectors in a spherical cap: those whose inner product
with it exceeds a threshold, the height. Similar vectors tend to pass the same filters. A product
code splits the coordinates into blocks, each with a list of random subcodewords, and uses all their
concatenations as directions. There are too many filters to test individually, but those a vector
passes can be list-decoded from its inner products with the subcodewords alone.
"""

import math
from typing import NamedTuple

import numpy as np

MAX_SUBCODEWORDS = 1024
# Number of random pairs, each exactly at the similarity threshold, used to estimate recall.
TRIAL_PAIRS = 2000


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def cap_height(width: int, probability: float) -> float:
    """Return the inner product that a random unit vector exceeds with the given probability."""
    heights = np.linspace(1, -1, 200_001)[1:-1]
    tail_mass = np.cumsum((1 - heights**2) ** ((width - 3) / 2))
    return float(heights[np.searchsorted(tail_mass, probability * tail_mass[-1])])


class CapFilters(NamedTuple):
    """A set of ``n_codes`` product codes, which each task generates locally from ``seed``."""

    blocks: int
    block_width: int
    subcodewords: int
    height: float
    n_codes: int
    seed: int

    @property
    def width(self) -> int:
        return self.blocks * self.block_width

    def rotation(self) -> np.ndarray:
        """Return a rotation that spreads vectors evenly over blocks, for data-independent recall."""
        rng = np.random.default_rng([self.seed, 0])
        return np.linalg.qr(rng.standard_normal((self.width, self.width)))[0].astype(
            np.float32
        )

    def code(self, index: int) -> np.ndarray:
        """Return each block's subcodewords, scaled so that every concatenation has unit norm."""
        rng = np.random.default_rng([self.seed, 1, index])
        shape = self.blocks, self.subcodewords, self.block_width
        return normalize_rows(rng.standard_normal(shape, np.float32)) / math.sqrt(
            self.blocks
        )

    def list_decode(
        self, rotated: np.ndarray, code: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row index, filter ID) pairs where the row passes that filter of ``code``.

        A codeword prefix is pruned unless its best completion reaches the cap height, so every
        remaining prefix yields a result.
        """
        subvectors = rotated.reshape(len(rotated), self.blocks, self.block_width)
        products = [
            subvectors[:, block] @ code[block].T for block in range(self.blocks)
        ]
        max_products = np.array([block.max(axis=1) for block in products])
        min_sums = self.height - (
            max_products.sum(axis=0) - np.cumsum(max_products, axis=0)
        )
        rows = np.flatnonzero(max_products.sum(axis=0) >= self.height)
        filter_ids = np.zeros(len(rows), np.int64)
        sums = np.zeros(len(rows), np.float32)
        for block, min_sum in zip(products, min_sums):
            prefix_idx, word_idx = np.nonzero(
                block[rows] >= (min_sum[rows] - sums)[:, None]
            )
            rows = rows[prefix_idx]
            filter_ids = filter_ids[prefix_idx] * self.subcodewords + word_idx
            sums = sums[prefix_idx] + block[rows, word_idx]
        return rows, filter_ids


def design_filters(
    width: int, n_filters: int, threshold: float, recall: float, seed: int
) -> CapFilters:
    """Choose enough codes of ``n_filters`` filters to reach ``recall`` for pairs at ``threshold``.

    The cap height is set so that a vector passes one filter per code on average.
    """
    blocks = max(2, math.ceil(math.log(n_filters, MAX_SUBCODEWORDS)))
    block_width = math.ceil(width / blocks)
    subcodewords = math.ceil(n_filters ** (1 / blocks))
    code_size = subcodewords**blocks
    height = cap_height(blocks * block_width, 1 / code_size)
    filters = CapFilters(blocks, block_width, subcodewords, height, 0, seed)

    anchors, orthogonal = np.random.default_rng([seed, 2]).standard_normal(
        (2, TRIAL_PAIRS, filters.width)
    )
    anchors = normalize_rows(anchors)
    orthogonal = normalize_rows(
        orthogonal - anchors * np.sum(anchors * orthogonal, axis=1, keepdims=True)
    )
    pairs = np.float32(
        [anchors, threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal]
    )
    collided = np.zeros(TRIAL_PAIRS, bool)
    while collided.mean() < recall:
        decoded = (
            filters.list_decode(side, filters.code(filters.n_codes)) for side in pairs
        )
        collided[
            np.intersect1d(*(rows * code_size + ids for rows, ids in decoded))
            // code_size
        ] = True
        filters = filters._replace(n_codes=filters.n_codes + 1)
    return filters
