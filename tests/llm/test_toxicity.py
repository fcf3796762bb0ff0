from statistics import mean

import numpy as np
import pytest

from seasonstats.llm.frames import read_table
from seasonstats.llm.logistic import SparseRows, fit_logistic, sigmoid
from seasonstats.llm.toxicity import classify_toxicity, predict_out_of_fold, train_chain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_clashing_columns_survive,
    documents,
    table,
)
from tests.support.compare import collect_dicts

CATEGORIES = ["insult", "threat", "abuse"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, abuse int"
# Synthetic nonsense words used as placeholders for insults and threats.
INSULT, THREAT = "blorgish", "zarking"


@pytest.fixture(scope="module")
def training(spark):
    text_gen, docs, labels = TextGenerator(0), [], []
    for doc_id in range(400):
        is_insult = doc_id % 5 == 0
        is_threat = doc_id % 7 == 0
        docs.append(
            (
                doc_id,
                " ".join(
                    [text_gen.words(20), *[INSULT] * is_insult, *[THREAT] * is_threat]
                ),
            )
        )
        labels.append(
            (
                doc_id,
                int(is_insult),
                None if doc_id % 3 == 0 else int(is_threat),
                int(is_insult or is_threat),
            )
        )
    docs += [docs[0], (None, INSULT), (400, None)]
    labels += [labels[0], (None, 1, 1, 1), (400, 0, 0, 0), (999, 1, 1, 1)]
    return documents(spark, docs), table(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def chain(training):
    return train_chain(*training, CATEGORIES)


def test_fit_logistic_minimizes_regularized_loss():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(80, 5))
    targets = rng.random(80) < 0.3
    sparse = SparseRows(*np.nonzero(matrix[:, :4]), matrix[:, :4].ravel(), (80, 4))
    weights = np.concatenate(fit_logistic(sparse, matrix[:, 4:], targets, np.ones(80)))
    assert (sigmoid(matrix @ weights) - targets) @ matrix + weights == pytest.approx(
        0, abs=0.05
    )


def test_out_of_fold_predictions_do_not_leak_labels():
    labels = (np.arange(200) % 2).astype(float)
    fold_specific_features = SparseRows(
        np.arange(200), np.arange(200) % 10, np.ones(200), (200, 10)
    )
    assert predict_out_of_fold(fold_specific_features, [], labels, 5) == pytest.approx(
        0.5, abs=0.01
    )
    assert predict_out_of_fold(fold_specific_features, [], labels, 3) == pytest.approx(
        labels, abs=0.1
    )


def test_chain_learns_each_category_and_uses_earlier_predictions(spark, chain):
    filler = TextGenerator(1).words(20)
    docs = documents(
        spark, enumerate([filler, f"{filler} {INSULT}", f"{THREAT.upper()}! {filler}"])
    )
    rows = classify_toxicity(docs, chain, reject=["threat"]).collect()
    assert [
        [round(row[f"{category}_score"]) for category in CATEGORIES] for row in rows
    ] == [[0, 0, 0], [1, 0, 1], [0, 1, 1]]
    assert [row.toxic for row in rows] == [False, False, True]
    assert (chain.links["abuse"].carried[1:] > 0).all()


def test_held_out_accuracy(spark, large_root):
    docs, labels = (
        read_table(spark, large_root, name) for name in ("documents", "labels")
    )
    chain = train_chain(docs, labels.where("doc_id % 4 != 0"), ["toxic"])
    held_out_labels = labels.where("doc_id % 4 = 0").withColumnRenamed("toxic", "truth")
    rows = (
        classify_toxicity(docs.join(held_out_labels, "doc_id"), chain)
        .drop("text")
        .collect()
    )
    # Some corrupted texts are labeled toxic even though they no longer contain any abusive words.
    assert mean(row.toxic for row in rows if row.truth and row.quality) > 0.95
    assert mean(row.toxic for row in rows if row.truth) > 0.9
    assert mean(row.toxic for row in rows if not row.truth) < 0.01


def test_handles_edge_case_rows(spark, chain):
    filler = TextGenerator(2).words(100_000)
    texts = [*EDGE_CASE_TEXTS, INSULT, INSULT, filler, filler + f" {THREAT}" * 2000]
    result = collect_dicts(
        classify_toxicity(documents(spark, [(None, text) for text in texts]), chain)
    )
    assert_clashing_columns_survive(result)
    assert [row["toxic"] for row in result] == [False] * 5 + [True, True, False, True]
    assert (
        not classify_toxicity(documents(spark, [(1, "")]), chain, threshold=0)
        .first()
        .toxic
    )


def test_predicts_non_toxic_without_training_data(spark, training):
    docs = documents(spark, [(1, INSULT)])
    untrained_chain = train_chain(
        documents(spark, []), table(spark, [], LABEL_SCHEMA), CATEGORIES
    )
    assert classify_toxicity(docs, untrained_chain).first().abuse_score == 0
    assert classify_toxicity(documents(spark, []), untrained_chain).collect() == []
    assert len(train_chain(*training, CATEGORIES, max_entries=5).features) == 0
