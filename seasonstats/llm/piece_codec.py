"""SentencePiece BPE encoding and decoding using a prefix table.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is the BPE encoding
of its own concatenation. Each prefix of a text therefore has exactly one possible last piece: of
the pieces ending there, the one compatible with the last piece of the preceding prefix. A single
Aho-Corasick pass over the distinct pre-token prefixes fills the table, and the ids are recovered
by backtracking.
"""

import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    when,
)

from seasonstats.llm.arrays import sizes_to_offsets
from seasonstats.llm.frames import iter_slices, sanitized_text, with_computed_columns
from seasonstats.llm.prefixes import TRIE_BYTES, AhoCorasickAutomaton, Trie, build_trie
from seasonstats.llm.vocabulary import (
    BYTE,
    CONTROL,
    MERGES,
    UNKNOWN,
    WORD_BOUNDARY_MARKER,
    Vocabulary,
    pre_tokenize,
    get_offsets_and_bytes,
)

# Each task clears its pair compatibility cache once it exceeds this many entries.
PAIR_CACHE_SIZE = 1_000_000

INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
REPLACEMENT_CHAR = "�"


class MergeState(NamedTuple):
    """The first and last symbols of a partially merged piece, and the score of its next merge."""

    first: str
    last: str
    next_score: float


def merge_history(piece: str, scores: dict[str, float]) -> list[MergeState]:
    """Merge the characters of ``piece``, highest-scoring pair first, and return every state."""
    symbols, states = list(piece), []
    while True:
        pair_scores = [
            scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
        ]
        best_score = max(pair_scores, default=-math.inf)
        states.append(MergeState(symbols[0], symbols[-1], best_score))
        if best_score == -math.inf:
            return states
        index = pair_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class PieceEncoder:
    """Encodes texts as token ids using the model's BPE merges."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.model_type != MERGES:
            raise ValueError("encoding by a prefix table needs a merge-type model")
        self._vocabulary = vocabulary
        self._byte_ids = vocabulary.byte_ids()
        self._no_piece = no_piece = len(vocabulary.pieces)
        ids = vocabulary.text_pieces()
        self._scores = {piece: vocabulary.scores[id_] for piece, id_ in ids.items()}
        self._automaton = AhoCorasickAutomaton(
            {piece: (len(piece), id_) for piece, id_ in ids.items()},
            lambda _: (1, no_piece),
        )
        self._histories: dict[int, list[MergeState]] = {}
        self._verdicts: dict[int, bool] = {}

    def _history(self, id_: int) -> list[MergeState]:
        if id_ not in self._histories:
            self._histories[id_] = merge_history(
                self._vocabulary.pieces[id_], self._scores
            )
        return self._histories[id_]

    def _compatible(self, left_id: int, right_id: int) -> bool:
        """Return whether both pieces are fully merged before any merge crosses their boundary."""
        right_states = self._history(right_id)
        if right_states[-1].first != self._vocabulary.pieces[right_id]:
            return False
        if left_id == self._no_piece:
            return True
        left_states = iter(self._history(left_id))
        right_states = iter(right_states)
        (_, tail, left_score), (head, _, right_score) = next(left_states), next(
            right_states
        )
        while True:
            # Ties are broken in favor of the leftmost merge.
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                head, _, right_score = next(right_states)
            elif left_score > -math.inf:
                _, tail, left_score = next(left_states)
            else:
                return True

    def _prefix_table(self, trie: Trie) -> tuple[list[int], list[int]]:
        """Return each node's last piece and a backpointer to the node before that piece, or -1."""
        no_piece = self._no_piece
        pair_cache = self._verdicts
        path_pieces = [no_piece] * trie.levels
        path_nodes = [-1] * trie.levels
        last_pieces, backpointers = [], []
        for node, (depth, matches) in enumerate(self._automaton.walk(trie)):
            for length, piece in matches:
                # One match is always compatible, so the shortest needs no check.
                if length == 1:
                    break
                prev_piece = path_pieces[depth - length]
                is_compatible = pair_cache.get(
                    pair_key := prev_piece * no_piece + piece
                )
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._compatible(
                        prev_piece, piece
                    )
                if is_compatible:
                    break
            path_pieces[depth], path_nodes[depth] = piece, node
            last_pieces.append(piece)
            backpointers.append(path_nodes[depth - length])
        if len(pair_cache) > PAIR_CACHE_SIZE:
            pair_cache.clear()
        return last_pieces, backpointers

    def _encode_distinct(self, pre_tokens: pa.Array) -> pa.ListArray:
        trie = build_trie(pre_tokens)
        last_pieces, backpointers = self._prefix_table(trie)
        reversed_ids, bounds = [], [0]
        for node in trie.terminals[::-1].tolist():
            while node >= 0:
                if (piece := last_pieces[node]) != self._no_piece:
                    reversed_ids.append(piece)
                else:
                    reversed_ids += [
                        self._byte_ids[b] for b in trie.chars[node].encode()[::-1]
                    ]
                node = backpointers[node]
            bounds.append(len(reversed_ids))
        offsets = len(reversed_ids) - np.array(bounds[::-1])
        return pa.ListArray.from_arrays(
            offsets, pa.array(reversed_ids[::-1], pa.int32())
        )

    def encode(
        self, texts: pa.Array, prefix: list[int], suffix: list[int]
    ) -> pa.ListArray:
        """Return the token ids of each text, wrapped in the ``prefix`` and ``suffix`` ids."""
        distinct, codes, bounds = pre_tokenize(texts, self._vocabulary)
        encoded = self._encode_distinct(distinct).take(codes)
        offsets = encoded.offsets.to_numpy()[bounds]
        idx = np.repeat(
            np.stack([offsets[:-1], offsets[1:]], 1), [len(prefix), len(suffix)], axis=1
        )
        ids = np.insert(
            encoded.values.to_numpy(), idx.ravel(), (prefix + suffix) * len(texts)
        )
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets)) * len(prefix + suffix), ids
        )


class PieceDecoder:
    """Decodes token ids to text. Accepts any sequence of model ids, not just encoder output."""

    def __init__(self, vocabulary: Vocabulary):
        special = {CONTROL: "", UNKNOWN: vocabulary.unknown_surface, BYTE: ""}
        surfaces = [
            special.get(kind, piece.replace(WORD_BOUNDARY_MARKER, " ")).encode()
            for piece, kind in zip(vocabulary.pieces, vocabulary.kinds)
        ]
        byte_ids = vocabulary.byte_ids()
        for value, id_ in enumerate(byte_ids):
            surfaces[id_] = bytes([value])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._never_valid = byte_ids[0xFF]
        self._is_control = np.array(vocabulary.kinds) == CONTROL
        self._is_continuation = np.isin(np.arange(len(surfaces)), byte_ids[0x80:0xC0])
        self._has_dummy_prefix = np.array(
            [
                vocabulary.dummy_prefix and piece[0] == WORD_BOUNDARY_MARKER
                for piece in vocabulary.pieces
            ]
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().to_numpy(zero_copy_only=False)
        if not np.all((ids >= 0) & (ids < len(self._surfaces))):
            raise ValueError("an id is null or not in the vocabulary")
        # A control id emits no text, but the bytes around it must not combine into one character.
        is_invalid = self._is_continuation[ids] & np.roll(self._is_control[ids], 1)
        offsets, data = get_offsets_and_bytes(
            self._surfaces.take(np.where(is_invalid, self._never_valid, ids))
        )
        bounds = offsets[sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())]
        first_nonempty = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        return [
            (
                _decode_utf8(data[start + self._has_dummy_prefix[ids[first]] : end])
                if start < end
                else ""
            )
            for start, end, first in zip(bounds, bounds[1:], first_nonempty)
        ]


def _decode_utf8(data: np.ndarray) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return INVALID_BYTE_PATTERN.sub(
            REPLACEMENT_CHAR, str(data, "utf-8", "surrogateescape")
        )


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    add_bos: bool = False,
    add_eos: bool = True,
    decode_again: bool = False,
) -> DataFrame:
    """Encode ``text`` into a new ``ids`` column, matching the SentencePiece library.

    ``decode_again`` also adds the output of ``decode_pieces``, computed in the same Python worker.

    Null text is treated as empty and gets only the requested BOS and EOS ids. Runtime is linear in
    text length, with or without spaces. Tied merges are applied left to right. All rows are
    returned, including duplicates. Empty input produces empty output.
    """
    prefix = [vocabulary.bos_id] * add_bos
    suffix = [vocabulary.eos_id] * add_eos
    if None in prefix + suffix:
        raise ValueError("the model lacks the start or end id that was asked for")
    encoder = PieceEncoder(vocabulary)
    decoder = PieceDecoder(vocabulary)

    def encode_batch(texts: pa.Array) -> list:
        ids = encoder.encode(texts, prefix, suffix)
        if not decode_again:
            return [ids]
        return [
            ids,
            [text for chunk in iter_slices(ids) for text in decoder.decode(ids[chunk])],
        ]

    schema = "ids array<int>, decoded string" if decode_again else "ids array<int>"
    return with_computed_columns(
        docs, sanitized_text(), encode_batch, schema, TRIE_BYTES
    )


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a new ``decoded`` column, matching the SentencePiece library.

    Null or empty arrays decode to an empty string, and invalid UTF-8 to replacement characters.
    Null elements are skipped; an out-of-vocabulary id raises an error. All rows are returned.
    """
    decoder = PieceDecoder(vocabulary)
    # array_contains returns null only when the value is not found and a null is present.
    has_nulls = array_contains("ids", -1).isNull()
    ids = when(has_nulls, coalesce(array_compact("ids"), array())).otherwise(col("ids"))
    return with_computed_columns(
        df, ids, lambda batch: [decoder.decode(batch)], "decoded string"
    )
