import re
import string

import duckdb
import pytest
from pyspark.sql.functions import lit

from seasonstats.llm.decontamination import find_contamination
from seasonstats.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_clashing_columns_survive,
    documents,
    table,
)
from tests.support.compare import assert_same_rows, collect_dicts, sql_file_path
from tests.support.sessions import LARGE_DATA_SETTINGS, configured

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id long, text string"
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = re.findall(WORD_PATTERN, (text or "").translate(TO_LOWER))
    hit_indices = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(WORD_PATTERN, (item_text or "").translate(TO_LOWER))
        n = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + n])
            for i in range(len(item_words) - n + 1)
            if item_words
        }
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                hit_indices.update(range(i, i + n))
                matched_ids.add(item_id)
    contaminated = bool(hit_indices) and 20 * len(hit_indices) >= len(words)
    return (
        len(words),
        len(hit_indices),
        sorted(hit_indices),
        sorted(matched_ids - {None}),
        contaminated,
    )


def assert_finds_every_occurrence(
    spark, docs: list[tuple], items: list[tuple], **options
) -> None:
    stale_df = documents(spark, docs).withColumns(
        {"n_words": lit("x"), "N_HIT": lit("x")}
    )
    result = collect_dicts(
        find_contamination(stale_df, table(spark, items, ITEM_SCHEMA), **options)
    )
    assert_clashing_columns_survive(result)
    for row in result:
        row["hit"] = [
            i
            for span in row["hit_spans"]
            for i in range(span["first_word"], span["last_word"] + 1)
        ]
    columns = "doc_id", "n_words", "n_hit", "hit", "item_ids", "contaminated"
    assert_same_rows(
        [[row[column] for column in columns] for row in result],
        [(doc_id, *brute_force_contamination(text, items)) for doc_id, text in docs],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_finds_items_of_every_length_in_repetitive_text(spark, broadcast_bytes):
    rng = TextGenerator(0).random

    def generate_text(num_words: int) -> str:
        return " ".join(rng.choices(["a", "B", "é", "É"], [12, 6, 1, 1], k=num_words))

    items = [(size, generate_text(size - 1) + " c") for size in range(1, 18)] + [
        (100, "a " * 30)
    ]
    docs = [
        (
            n,
            f"{generate_text(n % 25)},{rng.choice(items)[1]}\n{generate_text(n % 7 * 9)}",
        )
        for n in range(200)
    ]
    with configured(spark, LARGE_DATA_SETTINGS):
        assert_finds_every_occurrence(
            spark, docs, items, broadcast_bytes=broadcast_bytes
        )


def test_edge_case_rows(spark):
    generator = TextGenerator(1)
    question = generator.words(13)
    null_id_text = generator.words(30)
    items = [
        (10, question),
        (10, question),
        (9, question.upper()),
        (None, null_id_text),
        (1, None),
        (2, "?"),
    ]
    docs = [
        (1, f"{question} {generator.words(247)}"),
        (1, f"{question} {generator.words(248)}"),
        (None, null_id_text),
        (None, null_id_text),
        (2, f"{generator.words(100_000)} {question}"),
        (3, question.rsplit(" ", 1)[0]),
        *enumerate(EDGE_CASE_TEXTS, 4),
    ]
    assert_finds_every_occurrence(spark, docs, items)


def test_empty_tables(spark):
    assert_finds_every_occurrence(spark, [(1, "some words")], [])
    assert_finds_every_occurrence(spark, [], [(1, "some words")])


def test_query_matches_reference_sql(spark, sample_root):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_root}/{name}.parquet").create_view(name)
        expected = connection.sql(
            sql_file_path(benchmark_overlap).read_text()
        ).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, sample_root).collect(), expected)
