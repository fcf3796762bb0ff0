from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seasonstats.llm.arrays import slice_by_size
from seasonstats.llm.edit_distance import edit_distance, within_edits
from seasonstats.llm.overlap import shared_weights, tune_bands
from seasonstats.llm.text import (
    LETTERS_AND_DIGITS,
    Bags,
    Words,
    from_code_points,
    normalize_lines,
)
from tests.llm.support import (
    TextGenerator,
    measure_retained_bytes,
    levenshtein,
    shingles_of,
    words_of,
)

TEXTS = st.lists(st.text("aAbÉé語1 .\n_\0", max_size=30), max_size=6)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(TEXTS)
def test_words_are_lowercase_alphanumeric_tokens(texts):
    assert Words(texts).normal_forms() == [" ".join(words_of(text)) for text in texts]


@deterministic_settings
@given(TEXTS)
def test_shingle_hashes_match_iff_shingles_are_equal(texts):
    hashed = Words(texts).hashed().shingles(3)
    shingles = [shingle for text in texts for shingle in shingles_of(text, 3)]
    pairs = set(zip(shingles, hashed.values.tolist(), strict=True))
    assert len(pairs) == len(set(shingles)) == len(set(hashed.values.tolist()))
    sets, counts = hashed.counted()
    for shingle_counts, text in zip(
        Bags(counts, sets.sizes).split(), texts, strict=True
    ):
        assert sorted(shingle_counts) == sorted(Counter(shingles_of(text, 3)).values())


@deterministic_settings
@given(st.text("abé", max_size=80), st.text("abé", max_size=80))
def test_edit_distance_matches_reference(left, right):
    assert edit_distance(left, right) == levenshtein(left, right)


@pytest.mark.parametrize("seed", range(12))
def test_within_edits_is_exact_with_ambiguous_anchors(seed):
    text_gen = TextGenerator(seed, "ab")
    repeated = text_gen.words(6)
    original = " ".join(
        [repeated, text_gen.words(8), repeated, repeated, text_gen.words(8)]
    )
    edited = text_gen.altered(original, 3)[seed * 3 :]
    distance = levenshtein(original, edited)
    assert within_edits(original, edited, distance) and not within_edits(
        original, edited, distance - 1
    )


def test_shared_weights_sums_common_features_across_matrix_blocks():
    rng = np.random.default_rng(0)
    sets = [
        dict(zip(rng.choice(6000, size, False), rng.random(size)))
        for size in (5000, 0, 4000, 9)
    ]
    bags = Bags(
        np.array([key for features in sets for key in features]),
        np.array(list(map(len, sets))),
    )
    weights = np.array([weight for features in sets for weight in features.values()])
    left_sums, right_sums = shared_weights(
        bags, weights, np.array([0, 1]), np.array([2, 3])
    )
    for row, left in enumerate(sets[:2]):
        for column, right in enumerate(sets[2:]):
            common = left.keys() & right.keys()
            assert left_sums[row, column] == pytest.approx(
                sum(left[key] for key in common)
            )
            assert right_sums[row, column] == pytest.approx(
                sum(right[key] for key in common)
            )


def test_tune_bands_picks_most_selective_banding_for_target_recall():
    assert tune_bands(0.8, 0.99, 64) == (12, 5)
    assert tune_bands(0.8, 0.999, 256) == (30, 7)
    with pytest.raises(ValueError, match="at least 3 hashes"):
        tune_bands(0.8, 0.99, 2)


def test_slice_by_size_covers_all_rows_without_splitting_them():
    assert list(slice_by_size(np.array([0, 4, 50, 3, 3]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert list(slice_by_size(np.array([], int), 10)) == []


@deterministic_settings
@given(TEXTS)
def test_normalize_lines_joins_and_pads_words_with_spaces(texts):
    lines = [line for text in texts for line in text.split("\n")]
    normalized = map(
        from_code_points, normalize_lines(texts, LETTERS_AND_DIGITS).split()
    )
    assert list(normalized) == [" ".join(["", *words_of(line), ""]) for line in lines]


@pytest.mark.parametrize("seed", range(12))
def test_edit_distance_is_exact_within_limit_and_capped_above_it(seed):
    # The texts and their corruptions are synthetic test data.
    text_gen = TextGenerator(seed, "abé")
    original = text_gen.words(20 + 15 * seed)
    edited = text_gen.altered(original, 9)[seed % 4 * 11 :] + text_gen.words(
        seed % 3 * 4
    )
    distance = levenshtein(original, edited)
    for limit in (0, distance // 2, distance - 1, distance, distance + 1, 2 * distance):
        assert edit_distance(original, edited, limit) == min(distance, limit + 1)


def test_alphabets_serialized_with_tasks_do_not_leak_memory():
    assert (
        measure_retained_bytes(lambda: Words(["Some words", "𝐀 한글"]).hashed())
        < 1 << 20
    )
