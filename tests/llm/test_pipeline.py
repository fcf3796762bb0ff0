import pytest
from pyspark.sql.functions import length, lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from seasonstats.llm.frames import BROADCAST_THRESHOLD_SETTING, read_table
from seasonstats.llm.vocabulary import default_model_path
from seasonstats.workspace import materialize
from tests.llm.support import (
    TextGenerator,
    assert_clashing_columns_survive,
    documents,
    table,
    capture_bucket_join_plans,
)
from tests.support.compare import collect_dicts
from tests.support.plans import final_plan
from tests.support.sessions import configured

RESULT_COLUMNS = (
    "toxic",
    "n_removed",
    "kept",
    "class_id",
    "contaminated",
    "n_words",
    "decoded",
)


def write_root(spark, folder, docs, labels, benchmark) -> str:
    extra_columns = {
        "n_chars": length("text").cast("long"),
        **{name: lit(name) for name in RESULT_COLUMNS},
    }
    tables = {
        "documents": documents(spark, docs).withColumns(extra_columns),
        "labels": table(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": table(spark, benchmark, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    text_gen = TextGenerator(0)
    # A synthetic nonsense word is used as a placeholder for abusive language.
    docs = {n: text_gen.words(30) + " blorgish" * (n < 20) for n in range(100)}
    labels = [(n, n % 2, int(n < 20)) for n in range(1, 100)]
    story = text_gen.words(100)
    question = text_gen.words(20)
    docs |= {
        100: story,
        101: story,
        102: f"{story}\nits own line",
        103: "\n".join([story[:300].rsplit(" ", 1)[0], story[300:]]),
        104: f"{question} {text_gen.words(50)}",
        105: None,
        106: "",
        None: text_gen.words(50_000),
    }
    root = write_root(
        spark, tmp_path, [*docs.items(), (99, docs[99])], labels, [(1, question)]
    )

    current_df, dropped_ids = read_table(spark, root, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == read_table(spark, root, "documents").dtypes
        previous_df, current_df = current_df, materialize(
            stage(spark, current_df, root)
        )
        ids_before, ids_after = (
            {row.doc_id for row in df.select("doc_id").collect()}
            for df in (previous_df, current_df)
        )
        dropped_ids[name] = ids_before - ids_after
    assert list(dropped_ids.values()) == [set(range(20)), {101}, {103}, {104}, set()]

    rows = collect_dicts(current_df)
    tokenizer = SentencePieceProcessor(model_file=default_model_path())
    assert len(rows) == len(docs) - 23
    assert_clashing_columns_survive(rows)
    docs[102] = "its own line"
    for row in rows:
        text = docs[row["doc_id"]]
        assert row["ids"] == tokenizer.encode(text or "", add_eos=True)
        assert row["is_lossless"] and row["n_tokens"] == len(row["ids"])
        assert row["n_chars"] == (None if text is None else len(text))
        assert all(row[name] == name for name in RESULT_COLUMNS)


def test_near_duplicate_with_edits_in_every_long_line_is_fully_removed(spark, tmp_path):
    text_gen, docs = TextGenerator(1), []
    # The documents and their near-duplicates are synthetic test data.
    for doc_id in range(20):
        title, lines = text_gen.words(5), [text_gen.words(80) for _ in range(4)]
        edited = [
            text_gen.altered(line, n_edits) for n_edits, line in enumerate(lines, 2)
        ]
        docs += [
            (doc_id, "\n".join([title, *lines])),
            (100 + doc_id, "\n".join([title, *edited])),
        ]
    result = corpus_pipeline.run(spark, write_root(spark, tmp_path, docs, [], []))
    assert sorted(row.doc_id for row in result.collect()) == list(range(20))


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_run_handles_empty_input_and_null_text(spark, tmp_path, docs):
    result = corpus_pipeline.run(spark, write_root(spark, tmp_path, docs, [], []))
    assert [row.ids for row in result.collect()] == [[2]] * len(docs)


def test_near_dedup_stage_does_not_broadcast_bucket_table(spark, monkeypatch):
    text_gen = TextGenerator(2)
    plans = capture_bucket_join_plans(monkeypatch)
    texts = [text_gen.words(200) for _ in range(400)]
    docs = documents(spark, enumerate([*texts, *map(text_gen.altered, texts)]))
    with configured(spark, {BROADCAST_THRESHOLD_SETTING: "200k"}):
        deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert "Join" in plans[0] and "Broadcast" not in plans[0]
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(400))


@pytest.mark.parametrize("stage", ["line_dedup", "near_dedup"])
def test_dedup_stages_do_not_broadcast_duplicate_rows(spark, stage):
    docs = documents(spark, enumerate([TextGenerator(3).words(20)] * 500))
    deduped_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert "Broadcast" not in final_plan(deduped_df)
    assert [row.doc_id for row in deduped_df.collect()] == [0]
