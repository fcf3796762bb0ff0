"""Count tokens under a unigram model using dynamic programming over a trie of pre-tokens.

The best segmentation of a prefix doesn't depend on what follows it. The distinct pre-tokens in a
chunk of text are inserted into a trie, so each node's forward score is computed once for all
pre-tokens with that prefix. A text's count is the sum of the counts stored at its pre-tokens'
terminal nodes.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seasonstats.llm.arrays import segment_sums
from seasonstats.llm.frames import sanitized_text, with_computed_columns
from seasonstats.llm.prefixes import TRIE_BYTES, AhoCorasickAutomaton, Trie, build_trie
from seasonstats.llm.vocabulary import UNIGRAM, Vocabulary, pre_tokenize

# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


def unigram_scores(vocabulary: Vocabulary) -> dict[str, float]:
    """Return the log probability of each piece.

    A unigram model stores these directly. A merge-based (BPE) model only ranks its pieces by id,
    so probabilities are estimated from the ranks using Zipf's law.
    """
    pieces = vocabulary.text_pieces()
    if vocabulary.model_type == UNIGRAM:
        return {
            piece: vocabulary.scores[piece_id] for piece, piece_id in pieces.items()
        }
    harmonic_sum = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(pieces, 1)
    }


class UnigramCounter:
    """Counts the tokens in the most probable (Viterbi) segmentation."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        scores = unigram_scores(vocabulary)
        unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        # Each match is a (character count, score, token count) tuple.
        self._automaton = AhoCorasickAutomaton(
            {piece: (len(piece), score, 1) for piece, score in scores.items()},
            lambda char: (1, unknown_score, len(char.encode())),
        )

    def _forward(self, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and score of the best segmentation ending at each node."""
        scores = [0.0] * trie.levels
        counts = [0] * trie.levels
        node_counts = []
        node_scores = []
        neg_inf = -math.inf
        for depth, matches in self._automaton.walk(trie):
            best_score, best_count = neg_inf, 0
            for length, score, n_tokens in matches:
                if (path_score := scores[depth - length] + score) > best_score:
                    best_score = path_score
                    best_count = counts[depth - length] + n_tokens
            scores[depth], counts[depth] = best_score, best_count
            node_counts.append(best_count)
            node_scores.append(best_score)
        return np.array(node_counts, np.int64), np.array(node_scores)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        distinct_pre_tokens, pre_token_ids, offsets = pre_tokenize(
            texts, self._vocabulary
        )
        trie = build_trie(distinct_pre_tokens)
        sizes = np.diff(offsets)
        totals = (
            segment_sums(node_values[trie.terminals][pre_token_ids], sizes)
            for node_values in self._forward(trie)
        )
        return [sizes, *totals]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_pre_tokens``, and the ``n_tokens`` and ``log_prob`` of the best segmentation.

    For a unigram model, ``n_tokens`` is the number of token ids, excluding BOS and EOS. For a
    merge-based model it is a close estimate; use ``piece_codec.encode_pieces`` for the actual ids.

    Null or empty texts get 0 in all three columns. An out-of-vocabulary character counts as one
    token per byte. Ties are broken in favour of the longer final piece. Runtime is linear in text
    length. All rows are preserved, including duplicates, and empty input yields an empty result.
    """
    schema = "n_pre_tokens long, n_tokens long, log_prob double"
    return with_computed_columns(
        docs, sanitized_text(), UnigramCounter(vocabulary), schema, TRIE_BYTES
    )
