"""MinHash LSH over character n-grams, for finding texts within a small edit distance.

Each n-gram is hashed with its zone, a coarse relative position in the text. Edits barely shift that
position, whereas n-grams shared by unrelated texts usually fall in different zones.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from seasonstats.llm.arrays import mix64, mix32, fast_mod, generate_seeds
from seasonstats.llm.overlap import Banding, tune_bands
from seasonstats.llm.text import Bags

MAX_GRAM = 6
MAX_ZONES = 8
MAX_HASHES = 256
# Approximate fraction of n-grams that stay in their zone after random insertions and deletions.
IN_ZONE_PROBABILITY = 0.95
# Positions are 32-bit fixed-point values in units of zones, with this many fractional bits.
FRACTION_BITS = 28
# Once at most this many bins are empty, probe all their donor bins in one vectorized step.
SMALL_BIN_COUNT = 128
# Chained array operations process this many code points at a time to stay in the L1/L2 cache.
CACHED_CODES = 1 << 15

EMPTY_BIN = np.iinfo(np.uint32).max


@cache
def _densification_offsets(bins: int) -> np.ndarray:
    """Return one column per bin with its offsets to all bins, in a fixed pseudorandom order."""
    return generate_seeds(bins * bins).reshape(bins, bins).argsort(axis=0) - np.arange(
        bins
    )


def _minhash(features: Bags, bins: int) -> np.ndarray:
    """Compute a one-permutation MinHash signature of ``bins`` values for each non-empty bag.

    Each feature hash is assigned to one bin, which keeps its minimum. Empty bins are densified
    with the value of their first non-empty donor bin (Shrivastava, 2017).
    """
    bin_ids = features.values >> np.uint32(16)
    bin_ids *= np.uint32(bins)
    bin_ids >>= np.uint32(16)
    bin_ids = bin_ids.astype(np.int64)
    bin_ids += np.repeat(np.arange(len(features.sizes)) * bins, features.sizes)
    min_hashes = np.full(len(features.sizes) * bins, EMPTY_BIN, np.uint32)
    np.minimum.at(min_hashes, bin_ids, features.values)
    signatures = min_hashes.copy()
    empty = np.flatnonzero(min_hashes == EMPTY_BIN)
    columns = fast_mod(empty, bins)
    for offsets in _densification_offsets(bins):
        if len(empty) <= SMALL_BIN_COUNT:
            break
        signatures[empty] = donor_hashes = min_hashes.take(
            empty + offsets.take(columns)
        )
        still_empty = np.flatnonzero(donor_hashes == EMPTY_BIN)
        empty = empty.take(still_empty)
        columns = columns.take(still_empty)
    candidates = min_hashes.take(
        empty[:, None] + _densification_offsets(bins).T[columns]
    )
    signatures[empty] = candidates[
        np.arange(len(empty)), (candidates != EMPTY_BIN).argmax(axis=1)
    ]
    return signatures.reshape(-1, bins)


def _window_sums(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted sum of the window starting at each position along the first axis."""
    sums = np.empty_like(codes)
    for start in range(0, len(codes), CACHED_CODES):
        end = start + CACHED_CODES
        block_sums = np.multiply(codes[start:end], weights[0], out=sums[start:end])
        for offset, weight in enumerate(weights[1:], 1):
            shifted = codes[start + offset : end + offset]
            block_sums[: len(shifted)] += shifted * weight
    return sums


class GramBands(NamedTuple):
    """LSH banding over n-grams of ``gram`` characters, with each text split into ``zones``."""

    gram: int
    zones: int
    banding: Banding

    @classmethod
    def tuned(cls, similarity: float, recall: float) -> "GramBands":
        """Tune the bands to reach ``recall`` for pairs at exactly the given edit ``similarity``.

        Assumes randomly distributed edits. Word-level changes affect fewer n-grams because their
        edits are adjacent.
        """
        gram = max(
            (n for n in range(1, MAX_GRAM + 1) if similarity**n >= 0.5), default=1
        )
        # Cap the zone count so that an inserted prefix hurts recall no more than random edits do.
        zones = max(
            n for n in range(MAX_ZONES + 1) if n * (1 - similarity) <= similarity
        )
        match_rate = IN_ZONE_PROBABILITY * similarity**gram
        return cls(
            gram, zones, tune_bands(match_rate / (2 - match_rate), recall, MAX_HASHES)
        )

    def _zoned_grams(self, texts: Bags, seed: int) -> Bags:
        starts = texts.bounds[:-1]
        sizes = texts.sizes
        overlap = self.gram - 1
        weights = generate_seeds(self.gram, seed * self.gram).astype(
            np.uint32
        ) | np.uint32(1)
        grams = _window_sums(texts.values, weights)
        # Wrap around so characters at the ends appear in as many n-grams as those in the middle.
        wrap_indices = starts + np.arange(-overlap, overlap)[:, None] % sizes
        grams[wrap_indices[:overlap]] = _window_sums(
            texts.values[wrap_indices], weights
        )[:overlap]
        text_starts = np.repeat(starts.astype(np.uint32), sizes)
        zone_scales = np.repeat(
            ((self.zones << FRACTION_BITS) // sizes).astype(np.uint32), sizes
        )
        for start in range(0, len(grams), CACHED_CODES):
            end = min(start + CACHED_CODES, len(grams))
            positions = np.arange(start, end, dtype=np.uint32)
            positions -= text_starts[start:end]
            positions *= zone_scales[start:end]
            # Offset by the n-gram's hash so that each n-gram has its own zone boundaries.
            positions += grams[start:end] >> np.uint32(32 - FRACTION_BITS)
            positions >>= np.uint32(FRACTION_BITS)
            positions += grams[start:end]
            grams[start:end] = mix32(positions)
        return Bags(grams, sizes)

    def buckets(self, texts: Bags, bands: range) -> np.ndarray:
        """Return one bucket hash per band for each non-empty text, given as code points.

        Each range of ``bands`` is hashed independently of the others.
        """
        rows = self.banding.rows
        bins = self.banding.rows * len(bands)
        signatures = _minhash(self._zoned_grams(texts, bands.start), bins).astype(
            np.uint64
        )
        signatures *= generate_seeds(bins, rows * bands.start) | np.uint64(1)
        return mix64(signatures.reshape(-1, rows, len(bands)).sum(axis=1))
