import pytest

from seasonstats.llm.frames import select_keyed_texts
from seasonstats.llm.passage_dedup import JaccardComparer, remove_spans, dedup_passages
from seasonstats.llm.spliced_passages import find_duplicate_windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_clashing_columns_survive,
    measure_retained_bytes,
    documents,
    words_of,
)
from tests.support.compare import assert_same_rows, collect_dicts


@pytest.mark.parametrize(
    "text, spans, rest",
    [
        ("aa\nbb\ncc", [(3, 5)], "aa\ncc"),
        ("aa\nbb\ncc", [(0, 2), (6, 8)], "bb"),
        ("aa\nbb\ncc", [(3, 5), (6, 8)], "aa"),
        ("aa bb. cc", [(3, 5)], "aa cc"),
        ("aa bb.\ncc", [(3, 4), (3, 5)], "aa \ncc"),
        ("aa", [(0, 2)], ""),
    ],
)
def test_remove_spans_leaves_no_stray_punctuation_or_empty_paragraphs(
    text, spans, rest
):
    assert remove_spans(text, spans, "\n")["text"] == rest


def test_removes_only_words_in_windows_seen_in_earlier_documents(spark):
    text_gen, texts = TextGenerator(0), []
    for _ in range(60):
        words = text_gen.words(150).split(" ")
        if texts:
            source = words_of(text_gen.random.choice(texts))
            start = text_gen.random.randrange(80)
            words[70:70] = source[
                start : start + text_gen.random.choice([20, 49, 50, 51, 70])
            ]
        texts.append(
            "".join(
                word + text_gen.random.choice([" "] * 30 + [". ", "\n"])
                for word in words
            )
        )
    result = dedup_passages(documents(spark, enumerate(texts)), threshold=1.0)

    seen, expected = set(), []
    for words in map(words_of, texts):
        windows = {i: tuple(words[i : i + 50]) for i in range(len(words) - 49)}
        removed_indices = {
            i + offset for i in windows if windows[i] in seen for offset in range(50)
        }
        expected.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
        seen.update(windows.values())
    rows = sorted(collect_dicts(result), key=lambda row: row["doc_id"])
    assert [words_of(row["text"]) for row in rows] == expected
    assert 20 < sum(row["removed_chars"] > 0 for row in rows) < 50
    for row, text in zip(rows, texts):
        total_span_length = sum(
            span["end"] - span["start"] for span in row["removed_spans"]
        )
        assert row["removed_chars"] == total_span_length == len(text) - len(row["text"])


def test_handles_near_duplicate_paragraphs_and_edge_case_rows(spark):
    text_gen = TextGenerator(1)
    prefix, suffix, long_paragraph, repeated = (
        text_gen.words(count) for count in (40, 40, 50_000, 60)
    )
    short_paragraphs = [text_gen.words(20) for _ in range(3)]
    original = "\n".join([f"{prefix} one {suffix}", *short_paragraphs])
    partial_match = f"{prefix} {text_gen.words(40)}"
    cases = [
        ((1, original), original),
        ((2, f"before\n{prefix} two {suffix}\nafter"), "before\nafter"),
        ((3, "\n".join(["opening", *reversed(short_paragraphs)])), "opening"),
        ((4, f"{short_paragraphs[0]}\nalone"), f"{short_paragraphs[0]}\nalone"),
        ((4, partial_match), partial_match),
        ((None, original.upper()), ""),
        ((5, long_paragraph), long_paragraph),
        ((6, text_gen.altered(long_paragraph, 300)), ""),
        ((7, f"{repeated}\n{repeated}"), f"{repeated}\n{repeated}"),
        *(((doc_id, text), text) for doc_id in (8, 9) for text in EDGE_CASE_TEXTS),
    ]
    input_rows = [row for row, _ in cases]
    result = collect_dicts(
        dedup_passages(documents(spark, input_rows + input_rows[:2]))
    )
    assert_clashing_columns_survive(result)
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in result],
        [(row[0], expected) for row, expected in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_passages(documents(spark, [])).collect() == []


def test_overlapping_duplicate_windows_merge_into_one_span(spark):
    text_gen = TextGenerator(2)
    passage_a = text_gen.words(300)
    passage_b = text_gen.words(80)
    combined = f"{passage_b} between {passage_a}"
    texts = select_keyed_texts(
        documents(
            spark, [(None, passage_a), (7, combined), (-1, f"{passage_a} {passage_b}")]
        )
    )
    empty_spans_df = texts.selectExpr(
        "key", "array(named_struct('start', 0, 'end', 0)) AS spans"
    )
    assert_same_rows(
        find_duplicate_windows(texts, empty_spans_df, 50)
        .select("key.id", "start", "end")
        .collect(),
        [
            (None, 0, len(passage_a)),
            (7, 0, len(passage_b)),
            (7, len(combined) - len(passage_a), len(combined)),
        ],
    )


def test_paragraph_comparison_tasks_do_not_leak_memory():
    assert (
        measure_retained_bytes(lambda: JaccardComparer(5, 0.8).prepare(["some words"]))
        < 1 << 20
    )
