"""Vectorized word tokenization and shingling for batches of texts, using flat arrays."""

import unicodedata
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np

from seasonstats.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_counts,
)

SPACE = ord(" ")
NEWLINE = ord("\n")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(codes: np.ndarray) -> str:
    return str(codes, "utf-32-le")


class Alphabet:
    """Defines which characters are word characters and how they are normalized.

    ``normalize_char`` maps a character to its normalized form, or to a space for word separators.

    Each task deserializes a new copy of the alphabet and its function. The lookup table is
    therefore cached on the instance and freed with the task; a worker-level cache would grow with
    every task.
    """

    def __init__(self, normalize_char: Callable[[str], str]):
        self._rule = normalize_char
        # Indexed by code point; 0 marks a cache miss. The last entry covers all higher code points.
        self._stand_ins = np.zeros(1, np.uint32)

    def __reduce__(self) -> tuple:
        return type(self), (self._rule,)

    def fold(self, codes: np.ndarray) -> np.ndarray:
        normalized = self._stand_ins.take(codes, mode="clip")
        if normalized.min(initial=SPACE):
            return normalized
        uncached = np.flatnonzero(np.bincount(codes[normalized == 0]))
        table = np.pad(
            self._stand_ins, (0, max(uncached[-1] + 2 - len(self._stand_ins), 0))
        )
        table[uncached] = [ord(self._rule(chr(code))) for code in uncached.tolist()]
        self._stand_ins = table
        return table.take(codes)


def _lower_letter(char: str) -> str:
    return char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "


LETTERS = Alphabet(_lower_letter)
LETTERS_AND_DIGITS = Alphabet(
    lambda char: char if char.isnumeric() else _lower_letter(char)
)
LETTERS_AND_ZEROS = Alphabet(
    lambda char: "0" if char.isdigit() else _lower_letter(char)
)


class Bags:
    """A ragged array of hashed features, with one sequence per text stored contiguously."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values = values
        self.sizes = sizes
        self.bounds = sizes_to_offsets(sizes)

    @classmethod
    def joined(cls, arrays: Sequence[np.ndarray]) -> "Bags":
        return cls(np.concatenate(arrays), np.array([len(values) for values in arrays]))

    def split(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def where(self, mask: np.ndarray) -> "Bags":
        if mask.all():
            return self
        return Bags(self.values[np.repeat(mask, self.sizes)], self.sizes[mask])

    def shingles(self, width: int) -> "Bags":
        """Hash every run of ``width`` features. A shorter non-empty sequence yields one shingle."""
        widths = np.minimum(self.sizes, width)
        counts = self.sizes - widths + (self.sizes > 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        return Bags(
            SpanHasher(self.values)(starts, starts + np.repeat(widths, counts)), counts
        )

    def counted(self) -> tuple["Bags", np.ndarray]:
        """Return each text's distinct features in ascending order, and their counts in that text."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        sizes = np.diff(np.searchsorted(run_starts, self.bounds))
        return Bags(values[run_starts[:-1]], sizes), np.diff(run_starts)

    def owners(self) -> np.ndarray:
        return sizes_to_segment_ids(self.sizes)


class Words:
    """The words of a batch of texts, stored as spans of ``codes`` with a space on both sides."""

    def __init__(self, texts: Sequence[str], alphabet: Alphabet = LETTERS_AND_DIGITS):
        self.codes = alphabet.fold(code_points(" ".join(["", *texts, ""])))
        self._inside = self.codes != SPACE
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.counts = np.diff(
            np.searchsorted(self.starts, sizes_to_offsets(lengths + 1))
        )

    def hashed(self) -> Bags:
        return Bags(SpanHasher(self.codes)(self.starts, self.ends), self.counts)

    def normal_forms(self) -> list[str]:
        """Return each text as its normalized words joined by single spaces."""
        joined = from_code_points(self.codes[1:][self._inside[1:] | self._inside[:-1]])
        offsets = sizes_to_offsets(self.ends - self.starts + 1)[
            sizes_to_offsets(self.counts)
        ]
        return [
            joined[start : max(start, end - 1)]
            for start, end in pairwise(offsets.tolist())
        ]


def normalize_lines(texts: Sequence[str], alphabet: Alphabet) -> Bags:
    """Return each line's normalized code points, with a space before each word and at the end."""
    raw_codes = code_points("\n".join(["", *texts, ""]).replace("\n", "\n "))[1:-1]
    codes = alphabet.fold(raw_codes)
    line_ends = np.flatnonzero(raw_codes == NEWLINE)
    keep_mask = codes != SPACE
    keep_mask[:-1] = keep_mask[:-1] | keep_mask[1:]
    keep_mask[line_ends] = True
    return Bags(
        codes[keep_mask], segment_counts(keep_mask, np.append(0, line_ends + 1)[:-1])
    )
