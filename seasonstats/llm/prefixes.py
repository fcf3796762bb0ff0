"""A pre-token trie, with Aho-Corasick matching of the vocabulary pieces ending at each node."""

from collections.abc import Callable, Iterator, Mapping
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seasonstats.llm.arrays import sizes_to_offsets, concat_ranges
from seasonstats.llm.frames import to_string_list
from seasonstats.llm.text import code_points, from_code_points

# Bytes of text to batch into each trie.
TRIE_BYTES = 1 << 21

Match = TypeVar("Match")


class Trie(NamedTuple):
    """A trie in depth-first order: a node's parent is the nearest preceding node one level up."""

    chars: str
    depths: list[int]
    terminals: np.ndarray
    levels: int


def build_trie(words: pa.Array) -> Trie:
    """Build a trie from distinct, non-empty words.

    Words are inserted in sorted order. Each adds nodes only for the characters after its common
    prefix with the previous word.
    """
    order = pc.sort_indices(words).to_numpy()
    sorted_words = words.take(order)
    lengths = pc.utf8_length(sorted_words).to_numpy()
    codes = code_points("".join(to_string_list(sorted_words)))
    depths = concat_ranges(np.ones_like(lengths), lengths)
    prev_lengths = np.repeat(np.concatenate([[0], lengths])[:-1], lengths)
    prev_codes = codes[np.arange(len(codes)) - prev_lengths]
    mismatch_counts = sizes_to_offsets((depths > prev_lengths) | (codes != prev_codes))
    bounds = sizes_to_offsets(lengths)
    is_new = mismatch_counts[1:] > np.repeat(mismatch_counts[bounds[:-1]], lengths)
    terminals = np.empty(len(words), np.int64)
    terminals[order] = sizes_to_offsets(is_new)[bounds[1:]] - 1
    levels = int(lengths.max(initial=0)) + 1
    return Trie(
        from_code_points(codes[is_new]), depths[is_new].tolist(), terminals, levels
    )


class _State(NamedTuple):
    """The longest path suffix that is a prefix of some piece, and the pieces ending there."""

    suffix: str
    matches: list
    onward: dict[str, "_State"]


class AhoCorasickAutomaton(Generic[Match]):
    """An Aho-Corasick automaton over vocabulary pieces, with lazily built states.

    ``matches`` maps each piece to its output value. ``unknown`` supplies the value for a character
    with no matching piece.
    """

    def __init__(self, matches: Mapping[str, Match], unknown: Callable[[str], Match]):
        self._matches, self._unknown = matches, unknown
        self._starts = {
            piece[: end + 1] for piece in matches for end in range(len(piece))
        }
        self._states = {"": _State("", [], {})}

    def _step(self, state: _State, char: str) -> _State:
        suffix = state.suffix + char
        while len(suffix) > 1 and suffix not in self._starts:
            suffix = suffix[1:]
        if suffix not in self._states:
            candidates = (suffix[start:] for start in range(len(suffix)))
            matches = [
                self._matches[piece] for piece in candidates if piece in self._matches
            ]
            self._states[suffix] = _State(suffix, matches or [self._unknown(char)], {})
        state.onward[char] = self._states[suffix]
        return state.onward[char]

    def walk(self, trie: Trie) -> Iterator[tuple[int, list[Match]]]:
        """Yield each node's depth and the matches ending there, longest first."""
        path = [self._states[""]] * trie.levels
        for char, depth in zip(trie.chars, trie.depths):
            parent = path[depth - 1]
            state = path[depth] = parent.onward.get(char) or self._step(parent, char)
            yield depth, state.matches
