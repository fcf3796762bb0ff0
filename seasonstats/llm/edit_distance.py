"""Compute character-level edit distances and check them against a threshold."""

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np

from seasonstats.llm.arrays import sizes_to_offsets
from seasonstats.llm.text import code_points

# Long texts are first aligned on anchors of this length, within MAX_DRIFT of the expected offset.
ANCHOR_LENGTH = 24
MAX_DRIFT = 200
# A pair is rejected early if one text is missing too many of the other's chunks of this length.
CHUNK_LENGTH = 3
# Number of characters processed between checks against the distance limit.
SEGMENT_LENGTH = 128


def _strip_common_affixes(one: str, other: str) -> list[str]:
    """Strip the common prefix and suffix and return both texts, shorter first."""
    for _ in range(2):
        prefix_length = len(commonprefix([one, other])) if one[:1] == other[:1] else 0
        one = one[prefix_length:][::-1]
        other = other[prefix_length:][::-1]
    return sorted((one, other), key=len)


def _to_bit_vector(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _build_char_masks(text: str) -> dict[str, int]:
    """Map each character in ``text`` to a bitmask of its positions."""
    if len(text) > 8 * SEGMENT_LENGTH:
        codes = code_points(text)
        return {char: _to_bit_vector(codes == ord(char)) for char in set(text)}
    char_masks: dict[str, int] = {}
    for position, char in enumerate(text):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    return char_masks


def edit_distance(one: str, other: str, limit: int | None = None) -> int:
    """Compute the Levenshtein distance using the bit-vector algorithm of Myers (1999).

    With a ``limit``, only the diagonal band reachable within that many edits is computed, and
    ``limit + 1`` is returned as soon as the distance is known to exceed the limit.
    """
    shorter, longer = _strip_common_affixes(one, other)
    limit = len(longer) if limit is None else limit
    char_masks = _build_char_masks(longer)
    distance = len(longer) - len(shorter)
    vert_pos = vert_neg = low = high = low_score = 0

    def sum_deltas(rows: int) -> int:
        return (vert_pos & (1 << rows) - 1).bit_count() - (
            vert_neg & (1 << rows) - 1
        ).bit_count()

    for start in range(0, len(shorter), SEGMENT_LENGTH):
        if distance > limit:
            break
        segment, shift = (
            shorter[start : start + SEGMENT_LENGTH],
            max(start - limit, 0) - low,
        )
        low_score, low = low_score + sum_deltas(shift) + len(segment), low + shift
        overlap = high - low
        high = min(start + SEGMENT_LENGTH + limit, len(longer))
        mask = (1 << high - low) - 1
        vert_pos, vert_neg = (
            vert_pos >> shift | mask >> overlap << overlap,
            vert_neg >> shift,
        )
        band_masks = {
            char: char_masks.get(char, 0) >> low & mask for char in set(segment)
        }
        for char in segment:
            equal = band_masks[char] | vert_neg
            diag_zero = (((equal & vert_pos) + vert_pos) ^ vert_pos) | equal
            horiz_pos = (vert_neg | (diag_zero | vert_pos) ^ mask) << 1 | 1
            vert_pos = (
                (diag_zero & vert_pos) << 1 | (diag_zero | horiz_pos) ^ mask
            ) & mask
            vert_neg = diag_zero & horiz_pos & mask
        # Scores never decrease along the diagonal through the final cell, so this is a lower bound.
        distance = low_score + sum_deltas(
            start + len(segment) + len(longer) - len(shorter) - low
        )
    return min(distance, limit + 1)


def edit_distances(one: str, others: Sequence[str]) -> np.ndarray:
    """Compute ``edit_distance`` from ``one`` to each of ``others``.

    All of ``others`` are packed into a single bit vector, with a separator bit between texts.
    """
    codes = code_points(" ".join([*others, ""]))
    offsets = sizes_to_offsets(np.array([len(other) + 1 for other in others]))
    is_text = np.ones(len(codes), bool)
    is_text[offsets[1:] - 1] = False

    def count_bits_per_text(bits: int) -> np.ndarray:
        packed = np.frombuffer(bits.to_bytes(len(codes) // 8 + 1, "little"), np.uint8)
        return np.add.reduceat(
            np.unpackbits(packed, bitorder="little"), offsets[:-1], dtype=int
        )

    mask = _to_bit_vector(is_text)
    start_bits = _to_bit_vector(np.roll(~is_text, 1))
    char_masks = {char: _to_bit_vector(codes == ord(char)) & mask for char in set(one)}
    vert_pos, vert_neg = mask, 0
    for char in one:
        equal = char_masks[char] | vert_neg
        diag_zero = (((equal & vert_pos) + vert_pos) ^ vert_pos) | equal
        horiz_pos = (vert_neg | (diag_zero | vert_pos) ^ mask) << 1 | start_bits
        vert_pos = ((diag_zero & vert_pos) << 1 | (diag_zero | horiz_pos) ^ mask) & mask
        vert_neg = diag_zero & horiz_pos & mask
    return len(one) + count_bits_per_text(vert_pos) - count_bits_per_text(vert_neg)


def _find_unmatched_segments(one: str, other: str) -> list[tuple[str, str]]:
    """Align two texts on shared anchors and return the unmatched segment pairs in order."""
    gaps, cursor, other_cursor = [], 0, 0
    for start in range(0, len(one) - ANCHOR_LENGTH + 1, ANCHOR_LENGTH):
        expected = other_cursor + start - cursor
        search_range = (
            max(other_cursor, expected - MAX_DRIFT),
            expected + MAX_DRIFT + ANCHOR_LENGTH,
        )
        match_start = other.find(one[start : start + ANCHOR_LENGTH], *search_range)
        if match_start >= 0:
            if start > cursor or match_start > other_cursor:
                gaps.append((one[cursor:start], other[other_cursor:match_start]))
            cursor = start + ANCHOR_LENGTH
            other_cursor = match_start + ANCHOR_LENGTH
    return [*gaps, (one[cursor:], other[other_cursor:])]


def _too_many_missing_chunks(one: str, other: str, limit: int) -> bool:
    """Return whether more chunks are missing or displaced than ``limit`` edits can account for."""
    n_missing = 0
    for start in range(0, len(one) - CHUNK_LENGTH + 1, CHUNK_LENGTH):
        search_start = start - limit if start > limit else 0
        end = start + CHUNK_LENGTH
        n_missing += other.find(one[start:end], search_start, end + limit) < 0
        if n_missing > limit:
            return True
    return False


def within_edits(one: str, other: str, limit: int) -> bool:
    """Return whether the edit distance is at most ``limit``. The result is exact.

    Cheap lower and upper bounds decide most pairs. Any alignment gives an upper bound, so
    near-duplicates are accepted in linear time.
    """
    if abs(len(one) - len(other)) > limit:
        return False
    gaps = [_strip_common_affixes(*gap) for gap in _find_unmatched_segments(one, other)]
    upper_bound = sum(len(longer) for _, longer in gaps)
    # Missing chunks can only occur in the gaps, so skip the check unless the gaps are large enough.
    if upper_bound > CHUNK_LENGTH * limit and _too_many_missing_chunks(
        one, other, limit
    ):
        return False
    for shorter, longer in gaps:
        if upper_bound > limit:
            upper_bound -= len(longer) - edit_distance(shorter, longer, limit)
    return upper_bound <= limit or (
        len(gaps) > 1 and edit_distance(one, other, limit) <= limit
    )
