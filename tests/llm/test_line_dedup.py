import re

import numpy as np
import pytest

from seasonstats.llm import linking
from seasonstats.llm.arrays import mix64, generate_seeds
from seasonstats.llm.edit_distance import edit_distances
from seasonstats.llm.frames import document_key, join_results
from seasonstats.llm.gram_bands import GramBands
from seasonstats.llm.line_dedup import (
    MIN_VOTERS,
    VOTING_SHARE,
    EditSimilarityComparer,
    band_lines,
    dedup_lines,
    simhash,
    sketch_lines,
)
from seasonstats.llm.text import Words
from seasonstats.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_clashing_columns_survive,
    measure_retained_bytes,
    documents,
    min_component_ids,
    levenshtein,
    table,
    words_of,
)
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.plans import final_plan
from tests.support.sessions import LARGE_DATA_SETTINGS, configured


def test_simhash_bits_match_majority_vote():
    text_gen = TextGenerator(0)
    word_sets, _ = (
        Words([text_gen.words(count) for count in (1, 3, 8, 40, 2000)])
        .hashed()
        .counted()
    )
    for words, signature in zip(
        word_sets.split(), simhash(word_sets, 3, 64), strict=True
    ):
        for block, seed in enumerate(generate_seeds(3) | np.uint64(1)):
            sampled = words[words * seed / 2**64 < VOTING_SHARE]
            hashes = mix64(
                (sampled if len(sampled) >= MIN_VOTERS else words) + seed
            ).tolist()
            majority = [
                2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
                for bit in range(64)
            ]
            assert signature[block] == sum(
                majority[bit] << bit % 8 * 8 + bit // 8 for bit in range(64)
            )


def test_simhash_buckets_collide_for_most_one_word_edits_but_not_unrelated_lines():
    text_gen = TextGenerator(1)
    lines = [text_gen.words(25) for _ in range(500)]
    original, altered = (
        sketch_lines(batch, 6, 32).buckets
        for batch in (lines, list(map(text_gen.altered, lines)))
    )
    assert (original == altered).any(axis=1).mean() > 0.85
    assert len(np.unique(original)) == original.size


def test_batched_edit_distances_match_reference():
    text_gen = TextGenerator(5, "abé")
    lines = [text_gen.words(count % 9) for count in range(30)]
    for line in lines:
        assert list(edit_distances(line, lines)) == [
            levenshtein(line, other) for other in lines
        ]


def test_dedup_lines_matches_brute_force(spark):
    text_gen = TextGenerator(2)
    pool = [text_gen.words(count) for count in (2, 6, 9, 12, 12, 15, 20)]
    for _ in range(60):
        pool.append(text_gen.altered(text_gen.random.choice(pool)))
    texts = [
        [*text_gen.random.choices(pool, k=3), text_gen.words(7)] for _ in range(50)
    ]
    lines = [line for text in texts for line in text]
    normalized = [re.sub(r"\d", "0", " ".join(words_of(line))) for line in lines]

    def is_similar(i: int, j: int) -> bool:
        a, b = normalized[i], normalized[j]
        return 10 * levenshtein(a, b) <= max(len(a), len(b))

    component_ids = min_component_ids(len(lines), is_similar)
    assert sum(lines[min_id] != line for min_id, line in zip(component_ids, lines)) > 30
    expected = [
        [lines[i] for i in range(4 * doc_id, 4 * doc_id + 4) if component_ids[i] == i]
        for doc_id in range(50)
    ]
    result = dedup_lines(documents(spark, enumerate(map("\n".join, texts))))
    assert_same_rows(
        result.select("doc_id", "text", "n_removed").collect(),
        [
            (doc_id, "\n".join(doc_lines), 4 - len(doc_lines))
            for doc_id, doc_lines in enumerate(expected)
        ],
    )


@pytest.mark.parametrize("percent", [10, 20])
def test_removes_near_duplicates_at_threshold_for_each_edit_type(spark, percent):
    text_gen = TextGenerator(4)

    # The lines and their corruptions are synthetic test data.
    def add_typos(line: str, edits: int) -> str:
        chars = list(line)
        positions = [i for i in range(1, len(line)) if " " not in line[i - 1 : i + 1]]
        for i in text_gen.random.sample(positions, edits):
            chars[i] = text_gen.random.choice(["", "é", chars[i] + "é"])
        return "".join(chars)

    def replace_words(line: str, edits: int) -> str:
        return text_gen.altered(line, edits // 9)

    def add_prefix(line: str, edits: int) -> str:
        return text_gen.words(edits)[:edits] + line

    edit_fns = (add_typos, replace_words, add_prefix)
    rows = []
    for doc_id, edit_fn in enumerate(edit_fns, 1):
        lines = [text_gen.words(count) for count in (3, 6, 15, 40, 100) * 60]
        near_duplicates = [edit_fn(line, len(line) * percent // 100) for line in lines]
        rows += [(-doc_id, "\n".join(lines)), (doc_id, "\n".join(near_duplicates))]
    result = dedup_lines(documents(spark, rows), similarity=1 - percent / 100)
    removed = dict(result.select("doc_id", "n_removed").collect())
    assert removed[-1] == removed[-2] == removed[-3] == 0
    assert removed[1] >= 270 and removed[2] == 300 and removed[3] >= 270


def test_handles_edge_case_rows(spark):
    text_gen = TextGenerator(3)
    long_line = text_gen.words(100_000)
    cases = [
        (
            (1, "Page 1 of 20.\n\n}\nOwn words\npage 7 OF 31"),
            ("Page 1 of 20.\n\n}\nOwn words", 1),
        ),
        ((2, "\n}\nPAGE 2 of 99!\n"), ("\n}\n", 1)),
        ((2, "under the same id"), ("under the same id", 0)),
        ((None, "own words"), ("", 1)),
        ((3, long_line), (long_line, 0)),
        ((4, text_gen.altered(long_line, 20) + "\nend"), ("end", 1)),
        *(((doc_id, text), (text, 0)) for doc_id in (5, 6) for text in EDGE_CASE_TEXTS),
    ]
    input_rows = [row for row, _ in cases]
    result = collect_dicts(dedup_lines(documents(spark, input_rows + input_rows[:2])))
    assert_clashing_columns_survive(result)
    assert_same_rows(
        [(row["doc_id"], row["text"], row["n_removed"]) for row in result],
        [(doc_id, *expected) for (doc_id, _), expected in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_join_results_shuffles_each_side_once(spark):
    docs = documents(spark, [(1, "some words")])
    results_df = materialize(docs.select(document_key().alias("key"), "doc_id"))
    with configured(spark, LARGE_DATA_SETTINGS):
        joined_df = join_results(
            docs, document_key(), results_df, lambda result: {"it": result}, True
        )
        assert final_plan(joined_df).count("Exchange hashpartitioning") == 2


def test_lines_sharing_a_passage_are_verified_in_batches(spark):
    class BatchOnlyComparer(EditSimilarityComparer):
        def sift(self, line, candidates):
            raise AssertionError("short lines were verified line by line")

        matches = sift

    text_gen = TextGenerator(6)
    passage = text_gen.words(50)
    lines = [f"{passage} {text_gen.words(20)}" for _ in range(150)]
    rows = [
        (n, 70, [0], line)
        for n, line in enumerate([*lines, *map(text_gen.altered, lines)])
    ]
    items = table(
        spark, rows, "item long, n_words int, buckets array<long>, text string"
    )
    labels_df = linking.group_similar(
        items, lambda df: df.join(items, "item"), BatchOnlyComparer(0.9)
    )
    labels = dict(labels_df.collect())
    assert len(set(labels.values())) == 150
    assert all(labels[n] == labels[n + 150] for n in range(150))


def test_only_colliding_lines_produce_bucket_rows(spark, monkeypatch):
    counts = []
    original_join = linking._in_shared_buckets

    def join_spy(items):
        counts.append(items.where("size(buckets) > 0").count())
        return original_join(items)

    monkeypatch.setattr(linking, "_in_shared_buckets", join_spy)
    text_gen = TextGenerator(7)
    lines = [text_gen.words(30) for _ in range(200)]
    result = dedup_lines(
        documents(spark, enumerate([*lines, text_gen.altered(lines[0])]))
    )
    assert counts == [2]
    assert [row.doc_id for row in result.where("n_removed > 0").collect()] == [200]


def test_band_lines_includes_all_simhash_blocks_for_any_band_split():
    lines = [TextGenerator(8).words(count) for count in (1, 9, 40)]
    scheme = GramBands.tuned(0.9, 0.9)
    n_bands = scheme.banding.bands
    for split in (1, n_bands, n_bands + 2):
        band_ranges = range(split), range(split, n_bands + 6)
        parts = [band_lines(scheme, 32, lines, bands)[2] for bands in band_ranges]
        assert np.array_equal(
            np.hstack(parts)[:, n_bands:], sketch_lines(lines, 6, 32).buckets
        )


def test_line_hashing_tasks_do_not_leak_memory():
    scheme = GramBands.tuned(0.9, 0.9)
    bands = range(scheme.banding.bands + 6)
    assert (
        measure_retained_bytes(lambda: band_lines(scheme, 32, ["some words"], bands))
        < 1 << 20
    )


def test_unique_non_colliding_lines_are_filtered_before_linking(spark, monkeypatch):
    counts = []
    original_join = linking._in_shared_buckets

    def join_spy(items):
        counts.append(items.count())
        return original_join(items)

    monkeypatch.setattr(linking, "_in_shared_buckets", join_spy)
    text_gen = TextGenerator(9)
    lines = [text_gen.words(30) for _ in range(200)]
    result = dedup_lines(
        documents(spark, enumerate([*lines, text_gen.altered(lines[0]), lines[1]]))
    )
    assert counts == [3]
    assert {row.doc_id for row in result.where("n_removed > 0").collect()} == {200, 201}


def test_invalid_utf8_bytes_are_word_separators(spark):
    text_gen = TextGenerator(10)
    line = text_gen.words(30)
    # The corruptions are synthetic test data.
    corrupted = text_gen.altered(line).encode().replace(b" ", b"\xff\xe2\x82")
    rows = [(1, line.encode()), (2, b"own words\xe2\n" + corrupted)]
    docs = table(spark, rows, "doc_id long, raw binary").selectExpr(
        "doc_id", "string(raw) AS text"
    )
    assert dict(dedup_lines(docs).select("doc_id", "n_removed").collect()) == {
        1: 0,
        2: 1,
    }
