"""Check thousands of short text pairs against their edit distance limits in one batch.

An alignment within the limit must lie in a band of diagonals. The bands of all pairs advance
together as one bit vector (Hyyrö, 2003), and each pair exits early once its result is known.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from seasonstats.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from seasonstats.llm.edit_distance import within_edits
from seasonstats.llm.text import code_points

# Bands are word-aligned. The last byte of each is zero padding that separates it from the next.
WORD = np.dtype("<u4")
WORD_BITS = 8 * WORD.itemsize
# Characters beyond this frequency rank share a class, which can only underestimate the distance.
NUM_CHAR_CLASSES = 64
# Number of characters processed between early-exit checks.
STRIDE = 32
# Number of characters compared at a time when finding common prefixes and suffixes.
WINDOW = 64
# Below this number of pairs, checking them individually is faster.
FEW_PAIRS = 4


def _words_to_bit_vector(words: np.ndarray) -> int:
    return int.from_bytes(words.tobytes(), "little")


def _bit_vector_to_words(vector: int, count: int) -> np.ndarray:
    return np.frombuffer(vector.to_bytes(count * WORD.itemsize, "little"), WORD)


def _advance_bands(
    matches: np.ndarray, vp: int, vn: int, target_mask: int, band_mask: int
) -> tuple[int, int, int]:
    """Advance the bands one step per row of ``matches``.

    Returns the updated ``vp`` and ``vn`` and the zero-cost step count of each target diagonal.
    In Hyyrö's notation, ``vp`` and ``vn`` mark positive and negative vertical deltas, ``hp``
    positive horizontal deltas and ``d0`` zero diagonal deltas.
    """
    zero_cost_steps = 0
    for step, match_mask in enumerate(map(_words_to_bit_vector, matches)):
        match_mask >>= step % 8
        d0 = (match_mask | ((match_mask & vp) + vp) ^ vp | vn) & band_mask
        hp = vn | (d0 | vp) ^ band_mask
        d0_shifted = d0 >> 1
        vp = (d0 & vp | (d0_shifted | hp) ^ band_mask) & band_mask
        vn = d0_shifted & hp
        zero_cost_steps += d0 & target_mask
    return vp, vn, zero_cost_steps


class PackedTexts:
    """Concatenated texts, with a bitmap of the positions of each character class."""

    def __init__(self, texts: Sequence[str]):
        self._texts = texts
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        # Bands read past both ends of their text. The values read there don't affect the result.
        padding = int(self.lengths.max(initial=0)) + 2 * (WORD_BITS + STRIDE)
        self._starts = sizes_to_offsets(self.lengths)[:-1] + padding
        codes = code_points("".join(texts))
        ranks = np.argsort(np.argsort(-np.bincount(codes)))
        flagged_classes = (
            (ranks % NUM_CHAR_CLASSES + NUM_CHAR_CLASSES * (ranks >= NUM_CHAR_CLASSES))
            .astype(np.uint8)
            .take(codes)
        )
        self._has_rare = segment_sums(flagged_classes >= NUM_CHAR_CLASSES, self.lengths)
        self._classes = np.pad(flagged_classes & NUM_CHAR_CLASSES - 1, padding)
        # An extra wildcard class matches everywhere, so steps past the end of a text cost nothing.
        bitmaps = np.empty(
            (NUM_CHAR_CLASSES + 1, -(-len(self._classes) // 8)), np.uint8
        )
        bitmaps[[0, NUM_CHAR_CLASSES]], class_bit = 0xFF, 1
        # Each bit of the class ID splits the bitmaps already built from the lower bits.
        while class_bit < NUM_CHAR_CLASSES:
            has_bit = np.packbits(self._classes & class_bit, bitorder="little")
            np.bitwise_and(
                bitmaps[:class_bit], has_bit, out=bitmaps[class_bit : 2 * class_bit]
            )
            bitmaps[:class_bit] &= ~has_bit
            class_bit *= 2
        self._class_bytes = np.int64(bitmaps.shape[1])
        self._words = np.ndarray(
            bitmaps.size - WORD.itemsize + 1, WORD, bitmaps, strides=(1,)
        )

    def within_edits(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """For each pair of text indices, return whether the edit distance is within its limit."""
        swapped = self.lengths[left] > self.lengths[right]
        shorter, longer = np.where(swapped, [right, left], [left, right])
        limits = np.minimum(limits, self.lengths[longer])
        within_limit = self.lengths[longer] - self.lengths[shorter] <= limits
        needs_exact_check = self._has_rare[left] | self._has_rare[right]
        if len(idx := np.flatnonzero(within_limit)) < FEW_PAIRS:
            needs_exact_check[idx] = True
        else:
            within_limit[idx] = (
                self._least_edits(shorter[idx], longer[idx], limits[idx]) <= limits[idx]
            )
        for i in np.flatnonzero(within_limit & needs_exact_check):
            left_text = self._texts[left[i]]
            right_text = self._texts[right[i]]
            within_limit[i] = within_edits(left_text, right_text, int(limits[i]))
        return within_limit

    def _common(
        self, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the match length per offset pair in direction ``step``, up to ``max_lengths``."""
        windows = sliding_window_view(self._classes[::step], WINDOW)
        if step < 0:
            left, right = (
                len(self._classes) - 1 - offsets for offsets in (left, right)
            )
        match_lengths = np.zeros_like(max_lengths)
        active = np.flatnonzero(max_lengths)
        while len(active):
            matched = match_lengths[active]
            mismatches = (
                windows[left[active] + matched] != windows[right[active] + matched]
            )
            has_mismatch = mismatches.any(axis=1)
            match_lengths[active] = matched + np.where(
                has_mismatch, mismatches.argmax(axis=1), WINDOW
            )
            active = active[
                ~has_mismatch & (match_lengths[active] < max_lengths[active])
            ]
        return np.minimum(match_lengths, max_lengths)

    def _least_edits(
        self, shorter: np.ndarray, longer: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Count each pair's edits, stopping once they exceed its limit or can no longer do so."""
        lengths = self.lengths[shorter]
        edits = self.lengths[longer] - lengths
        starts = self._starts[shorter]
        longer_starts = self._starts[longer]
        # Trim the common prefix and suffix: they add no edits and make up much of a near-duplicate.
        prefix = self._common(starts, longer_starts, lengths, 1)
        starts = starts + prefix
        longer_starts = longer_starts + prefix
        lengths = lengths - prefix
        last_positions = starts + lengths - 1, longer_starts + lengths + edits - 1
        lengths -= self._common(*last_positions, lengths, -1)

        # Bands start on byte boundaries so that a single shift advances them all by one character.
        slack = (limits - edits) // 2
        first_bytes = (longer_starts - slack) // 8
        start_bits = longer_starts - 8 * first_bytes
        # The target diagonal ends where both texts end. Edit distance never decreases along it.
        target_bits = start_bits + edits
        widths = (target_bits + slack + 8) // WORD_BITS + 1
        active = np.flatnonzero(edits + lengths > limits)
        position = 0
        pair_idx = active[sizes_to_segment_ids(widths[active])]
        word_idx = concat_ranges(np.zeros_like(active), widths[active])
        offsets = first_bytes[pair_idx] + word_idx * WORD.itemsize

        def low_mask(n_bits: np.ndarray) -> np.ndarray:
            return (
                (1 << np.clip(n_bits[pair_idx] - word_idx * WORD_BITS, 0, WORD_BITS))
                - 1
            ).astype(WORD)

        vn = low_mask(start_bits)
        band_mask = low_mask(widths * WORD_BITS - 8)
        bands = np.stack(
            [
                band_mask ^ vn,
                vn,
                low_mask(target_bits + 1) ^ low_mask(target_bits),
                band_mask,
            ]
        )
        while len(active):
            steps = np.arange(position, position + STRIDE)[:, None]
            sizes = widths[active]
            classes = self._classes.take(starts[active] + steps)
            classes[steps >= lengths[active]] = NUM_CHAR_CLASSES
            bitmap_offsets = (classes * self._class_bytes + steps // 8).take(
                sizes_to_segment_ids(sizes), axis=1
            )
            advanced = _advance_bands(
                self._words[bitmap_offsets + offsets], *map(_words_to_bit_vector, bands)
            )
            bands[0], bands[1], zero_cost_steps = (
                _bit_vector_to_words(vector, len(offsets)) for vector in advanced
            )
            byte, bit = np.divmod(
                sizes_to_offsets(sizes)[:-1] * WORD_BITS + target_bits[active], 8
            )
            low, high = zero_cost_steps.view(np.uint8)[np.stack([byte, byte + 1])]
            edits[active] += STRIDE - (low >> bit | high << 8 - bit)
            position += STRIDE
            edit_budget = limits[active] - edits[active]
            still_active = (edit_budget >= 0) & (
                lengths[active] - position > edit_budget
            )
            active = active[still_active]
            active_words = np.repeat(still_active, sizes)
            bands, offsets = bands.compress(active_words, axis=1), offsets[active_words]
        return edits
