"""Fuzzy line deduplication using SimHash blocks, n-gram bands and edit similarity verification."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from seasonstats.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    segment_counts,
    generate_seeds,
)
from seasonstats.llm.banded_edits import PackedTexts
from seasonstats.llm.collisions import shared_buckets
from seasonstats.llm.edit_distance import edit_distances, within_edits
from seasonstats.llm.frames import document_key, measured_broadcasts, join_results
from seasonstats.llm.gram_bands import GramBands
from seasonstats.llm.linking import Verifier
from seasonstats.llm.overlap import shared_weights
from seasonstats.llm.repeats import Sketches, compute_digests, find_duplicate_units
from seasonstats.llm.text import (
    LETTERS_AND_ZEROS,
    Bags,
    Words,
    code_points,
    normalize_lines,
)
from seasonstats.workspace import keeps_only_result

# Fraction of words sampled for each SimHash block. If a line's sample is too small, all are used.
VOTING_SHARE = 0.4
MIN_VOTERS = 4
# Length of the character n-grams used to prefilter candidate pairs when there are many.
GRAM_SIZE = 4
PAIRS_PER_LINE = 4
# Lines of up to this many characters are verified in bulk.
BULK_LENGTH = 4096

LOWEST_BITS = np.uint64(0x0101010101010101)
BYTE_MAX = 255


def _majority_bits(hashes: np.ndarray, sizes: np.ndarray, n_planes: int) -> np.ndarray:
    """Return the bits set in more than half of the 64-bit hashes of each non-empty segment.

    Only the lowest ``n_planes`` bits of each byte are counted; each bit plane gives one output byte.
    """
    # Each bit plane is summed in packed one-byte counters, so chunk the segments to avoid overflow.
    n_chunks = -(-sizes // BYTE_MAX)
    relative_starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * BYTE_MAX
    starts = np.repeat(sizes_to_offsets(sizes)[:-1], n_chunks) + relative_starts
    sums = np.empty((len(starts), n_planes), np.uint64)
    for plane in range(n_planes):
        sums[:, plane] = np.add.reduceat(
            (hashes >> np.uint64(plane)) & LOWEST_BITS, starts
        )
    counts = sums.view(np.uint8)
    offsets = sizes_to_offsets(n_chunks)
    majority = np.zeros((len(sizes), 64), bool)
    majority[:, : 8 * n_planes] = (
        counts[offsets[:-1]] > (sizes // 2).astype(np.uint8)[:, None]
    )
    for i in np.flatnonzero(n_chunks > 1):
        majority[i, : 8 * n_planes] = (
            2 * counts[offsets[i] : offsets[i + 1]].sum(axis=0) > sizes[i]
        )
    return np.packbits(majority, bitorder="little").view(np.uint64)


def simhash(words: Bags, blocks: int, block_bits: int) -> np.ndarray:
    """Compute the SimHash of each non-empty set of words, as a row of ``blocks`` integers.

    The hyperplanes are sparse: each word contributes to only some blocks. Replacing a word thus
    leaves about a third of the blocks unchanged, whereas dense hyperplanes would change nearly
    every block of a short line.
    """
    signatures = np.empty((len(words.sizes), blocks), np.uint64)
    for block, seed in enumerate(generate_seeds(blocks) | np.uint64(1)):
        is_sampled = words.values * seed < np.uint64(VOTING_SHARE * 2**64)
        sample_sizes = segment_counts(is_sampled, words.bounds[:-1])
        too_few = sample_sizes < MIN_VOTERS
        hashes = mix64(
            words.values.compress(is_sampled | np.repeat(too_few, words.sizes)) + seed
        )
        sample_sizes = np.where(too_few, words.sizes, sample_sizes)
        signatures[:, block] = _majority_bits(hashes, sample_sizes, block_bits // 8)
    return signatures


def sketch_lines(texts: list[str], blocks: int, block_bits: int) -> Sketches:
    """Normalize each line containing a letter and compute its first ``blocks`` SimHash buckets."""
    normalized = normalize_lines(texts, LETTERS_AND_ZEROS)
    has_letter = np.maximum.reduceat(normalized.values, normalized.bounds[:-1]) > ord(
        "0"
    )
    normalized = normalized.where(has_letter)
    is_space = normalized.values == ord(" ")
    n_words = segment_counts(is_space, normalized.bounds[:-1]) - 1
    if not blocks:
        return Sketches(
            has_letter, normalized, np.empty((len(n_words), 0), np.uint64), n_words
        )
    spaces = np.flatnonzero(is_space)
    starts, ends = spaces[:-1] + 1, spaces[1:]
    words = Bags(SpanHasher(normalized.values)(starts, ends)[starts < ends], n_words)
    buckets = simhash(words.counted()[0], blocks, block_bits) + generate_seeds(blocks)
    return Sketches(has_letter, normalized, mix64(buckets), n_words)


def band_lines(
    scheme: GramBands, block_bits: int, texts: list[str], bands: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the digest, normalized length and LSH buckets of each line containing a letter.

    Indices in ``bands`` past the last band of ``scheme`` refer to SimHash blocks.
    """
    n_bands = scheme.banding.bands
    _, normalized, blocks, _ = sketch_lines(
        texts, max(bands.stop - n_bands, 0), block_bits
    )
    buckets = blocks[:, max(bands.start - n_bands, 0) :]
    if ngram_bands := range(bands.start, min(bands.stop, n_bands)):
        buckets = np.hstack([scheme.buckets(normalized, ngram_bands), buckets])
    return compute_digests(normalized)[0].view(np.uint64), normalized.sizes - 2, buckets


class EditSimilarityComparer(NamedTuple):
    """Matches normalized lines with an edit similarity of at least ``threshold``."""

    threshold: float

    def _edits(self, length: int) -> int:
        return int((1 - self.threshold) * length + 1e-9)

    def prepare(self, lines: list[str]) -> list[str]:
        return Words(lines, LETTERS_AND_ZEROS).normal_forms()

    def may_match(
        self, lines: Sequence[str], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        lengths, max_edits = np.array(
            [(len(line), self._edits(len(line))) for line in lines]
        ).T
        max_edits = np.maximum.outer(max_edits[left], max_edits[right])
        similar_length = (
            np.abs(np.subtract.outer(lengths[left], lengths[right])) <= max_edits
        )
        if similar_length.sum() <= PAIRS_PER_LINE * len(lines):
            return similar_length
        # An edit changes at most GRAM_SIZE of a line's n-grams; the rest occur in the other line.
        ngrams = Bags(code_points("".join(lines)), lengths).shingles(GRAM_SIZE)
        left_overlap, right_overlap = shared_weights(*ngrams.counted(), left, right)
        n_unmatched = np.maximum(
            ngrams.sizes[left, None] - left_overlap, ngrams.sizes[right] - right_overlap
        )
        return similar_length & (n_unmatched <= GRAM_SIZE * max_edits)

    def sift(self, query: str, candidates: Sequence[str]) -> np.ndarray:
        max_edits = [
            self._edits(max(len(query), len(candidate))) for candidate in candidates
        ]
        return edit_distances(query, candidates) <= max_edits

    def is_long(self, lines: Sequence[str]) -> np.ndarray:
        return np.fromiter(map(len, lines), np.int64, len(lines)) > BULK_LENGTH

    def verifier(self, lines: Sequence[str]) -> Verifier:
        packed = PackedTexts(lines)
        max_edits = np.array([self._edits(len(line)) for line in lines])

        def verify(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return packed.within_edits(
                left, right, np.maximum(max_edits[left], max_edits[right])
            )

        return verify

    def matches(self, left: str, right: str) -> bool:
        return within_edits(left, right, self._edits(max(len(left), len(right))))


@keeps_only_result
def _find_duplicate_lines(
    docs: DataFrame, similarity: float, blocks: int, block_bits: int, recall: float
) -> DataFrame:
    scheme = GramBands.tuned(similarity, recall)
    bucketer = partial(band_lines, scheme, block_bits)
    find_collisions = partial(
        shared_buckets, docs, bucketer, scheme.banding.bands + blocks, similarity
    )
    # The shared buckets already cover the SimHash blocks, so the sketches need no extra buckets.
    sketcher = partial(sketch_lines, blocks=0, block_bits=block_bits)
    comparer = EditSimilarityComparer(similarity)
    duplicates = find_duplicate_units(
        docs, "\n", sketcher, 0, comparer, find_collisions, with_extents=False
    )
    return (
        duplicates.where("NOT is_first")
        .groupBy("key")
        .agg(collect_set("position").alias("at"))
    )


def _remove_lines(positions: Column) -> Column:
    """Return ``text`` without the lines at ``positions``, or unchanged if ``positions`` is null."""

    def join_remaining(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    # Bind the lines to a lambda variable so the text is split once rather than once per line.
    filtered_text = transform(array(split("text", "\n")), join_remaining)[0]
    return when(positions.isNull(), col("text")).otherwise(filtered_text)


def dedup_lines(
    docs: DataFrame,
    similarity: float = 0.9,
    blocks: int = 6,
    block_bits: int = 32,
    recall: float = 0.9,
) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping one line per group.

    Lines are normalized to lowercase words, with every digit replaced by 0. A candidate pair is
    linked if its edit similarity after normalization, 1 - edit distance / longer length, is at
    least ``similarity``. Each connected component keeps its first line from the document with the
    lowest ``doc_id``.

    Lines are candidates if they share a MinHash band of their character n-grams. Bands are tuned
    from ``similarity``: a pair right at the threshold, with randomly scattered single edits,
    collides with a probability of about ``recall``. More similar pairs and those with changed words
    nearly always collide; evenly spaced edits have lower recall. Lines are also candidates if their
    word SimHashes match in one of the ``blocks`` of ``block_bits`` bits, which is guaranteed when
    their Hamming distance is less than the number of blocks.

    Returns ``docs`` with the deduplicated ``text`` and ``n_removed``, the number of lines removed.

    Lines without letters, including blank lines, are always kept. Null or empty text is unchanged,
    a text with every line removed becomes empty, and lines are never truncated for comparison.
    Rows with the same id and text are returned once. Different texts with the same id are separate
    documents, in an arbitrary but deterministic order; null ids sort last. Empty input returns an
    empty DataFrame.
    """
    if not (0 < similarity <= 1 and blocks > 0 and block_bits in range(8, 65, 8)):
        raise ValueError(
            "similarity must be in (0, 1], with blocks of 8, 16 and so on to 64 bits"
        )
    with measured_broadcasts(docs.sparkSession):
        removals = _find_duplicate_lines(docs, similarity, blocks, block_bits, recall)

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "text": _remove_lines(result["at"]),
            "n_removed": coalesce(array_size(result["at"]), lit(0)).cast("long"),
        }

    return join_results(docs, document_key(), removals, build_columns, once=True)
