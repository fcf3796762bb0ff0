import math
import re
from collections import Counter, defaultdict
from statistics import mean

import pyarrow as pa
import pytest

from seasonstats.llm.frames import read_table
from seasonstats.llm.language import (
    _count_words,
    identify_language,
    train_language_model,
)
from seasonstats.llm.queries import predicted_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_clashing_columns_survive,
    measure_retained_bytes,
    documents,
    table,
)
from tests.support.compare import collect_dicts

LABELLED_SCHEMA = "lang string, text string"
FLOOR = 0.002


def extract_features(word: str, order: int) -> list[str]:
    return (
        [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]
        if order
        else [word]
    )


def reference_language_prediction(
    training_rows: list[tuple], text: str
) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for lang, training_text in training_rows:
        for order in range(6):
            counts[lang, order].update(
                f
                for word in training_text.split()
                for f in extract_features(word, order)
            )
    languages = sorted({lang for lang, _ in training_rows})

    def get_frequency(lang: str, order: int, feature: str) -> float:
        return max(counts[lang, order][feature] / counts[lang, order].total(), FLOOR)

    def score_word(word: str, lang: str) -> float:
        for order in (0, 5, 4, 3, 2, 1):
            known_features = [
                f
                for f in extract_features(word, order)
                if any(get_frequency(x, order, f) > FLOOR for x in languages)
            ]
            if known_features:
                return mean(
                    math.log(get_frequency(lang, order, f)) for f in known_features
                )
        return math.log(FLOOR)

    words = re.findall(r"[^\W\d_]+", text.lower())
    scores = {
        lang: math.exp(mean(score_word(word, lang) for word in words))
        for lang in languages
    }
    return max(scores, key=scores.get), max(scores.values()) / sum(scores.values())


def test_scores_back_off_from_words_to_shorter_ngrams(spark):
    generators = {
        "x": TextGenerator(0, "abc"),
        "y": TextGenerator(1, "bcdé"),
        "z": TextGenerator(2, "aéfgh"),
    }
    training_rows = [
        (lang, generator.words(61))
        for lang, generator in generators.items()
        for _ in range(3)
    ]
    texts = [
        TextGenerator(seed, "abcdÉfghq").words(4)
        + ", "
        + training_rows[seed % 9][1][:30]
        for seed in range(18)
    ]
    model = train_language_model(table(spark, training_rows, LABELLED_SCHEMA), FLOOR)
    for row in identify_language(documents(spark, enumerate(texts)), model).collect():
        lang, score = reference_language_prediction(training_rows, row.text)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score))


def test_held_out_accuracy(spark, sample_root):
    docs_df = read_table(spark, sample_root, "documents")
    held_out = (
        predicted_languages(spark, sample_root)
        .join(docs_df, "doc_id")
        .where("held_out")
        .collect()
    )
    assert 0.15 < len(held_out) / docs_df.count() < 0.25
    assert mean(row.lang_pred == row.lang for row in held_out) > 0.97


def test_edge_case_rows(spark):
    training_rows = [
        ("small", "aaa"),
        ("big", "bbb"),
        ("big", "bbb"),
        (None, "ccc ccc ccc"),
        ("none", None),
    ]
    model = train_language_model(table(spark, training_rows, LABELLED_SCHEMA))
    texts = [
        *EDGE_CASE_TEXTS,
        "語",
        "語",
        "bbb " * 100_000 + "aaa " * 150_000,
        "a" * 200_000,
    ]
    result = collect_dicts(
        identify_language(documents(spark, [(None, text) for text in texts]), model)
    )
    assert_clashing_columns_survive(result)
    assert [row["lang_pred"] for row in result] == ["und"] * 5 + [
        "big",
        "big",
        "small",
        "small",
    ]
    assert [row["score"] for row in result[:7]] == [0] * 5 + [0.5, 0.5]
    with pytest.raises(ValueError, match="raise min_frequency"):
        train_language_model(
            table(spark, training_rows, LABELLED_SCHEMA), max_entries=20
        )


def test_empty_tables(spark):
    model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_language(documents(spark, [(1, "word")]), model).first().lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_word_count_tasks_do_not_leak_memory():
    batch = pa.record_batch([["en"], ["some words"]], ["lang", "text"])
    assert measure_retained_bytes(lambda: list(_count_words([batch]))) < 1 << 20
