import math
from collections import Counter

import numpy as np
import pytest

from seasonstats.llm.arrays import mix64, generate_seeds
from seasonstats.llm.frames import (
    BROADCAST_THRESHOLD_SETTING,
    AQE_BROADCAST_THRESHOLD_SETTING,
)
from seasonstats.llm.near_dedup import (
    near_duplicate_classes,
    prob_minhash,
    probability_jaccard,
)
from seasonstats.llm.text import Bags
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_clashing_columns_survive,
    documents,
    min_component_ids,
    shingles_of,
    capture_bucket_join_plans,
)
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.sessions import configured


def reference_probability_jaccard(x: dict, y: dict) -> float:
    all_keys = x.keys() | y.keys()
    return sum(
        1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in all_keys)
        for i in x.keys() & y.keys()
    )


@pytest.mark.parametrize("size", [3, 30, 300])
def test_signature_collision_rate_matches_probability_jaccard(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(2**64, size=size + size // 3, dtype=np.uint64)
    weights = rng.lognormal(size=(2, size))
    left, right = elements[:size], elements[-size:]
    expected = reference_probability_jaccard(
        dict(zip(left, weights[0])), dict(zip(right, weights[1]))
    )
    assert probability_jaccard(left, weights[0], right, weights[1]) == pytest.approx(
        expected
    )
    sets = Bags(np.concatenate([left, right]), np.array([size, size]))
    assert np.mean(
        np.equal(*prob_minhash(sets, weights.ravel(), 8000))
    ) == pytest.approx(expected, abs=0.02)


def test_early_stopping_does_not_change_signature():
    elements = generate_seeds(40)
    weights = np.linspace(1, 4, 40)
    hashes = mix64(generate_seeds(400)[:, None] + elements)
    arrival_times = np.cumsum(
        -np.log((hashes // 2**32 + 0.5) / 2**32) / weights, axis=0
    )
    slots = hashes % 2**32 * 16 // 2**32
    min_indices = [
        np.where(slots == slot, arrival_times, np.inf).min(axis=0).argmin()
        for slot in range(16)
    ]
    assert (
        prob_minhash(Bags(elements, np.array([0, 40])), weights, 16)[1]
        == elements[min_indices]
    ).all()


def test_near_duplicate_classes_match_brute_force(spark):
    text_gen = TextGenerator(0)
    texts = [text_gen.words(count) for count in (3, 20, 45, 60, 60, 90, 120)]
    texts.append(" ".join([text_gen.words(10)] * 4 + [text_gen.words(60)]))
    for _ in range(90):
        texts.append(
            text_gen.altered(
                text_gen.random.choice(texts), text_gen.random.randint(0, 2)
            )
        )
    text_gen.random.shuffle(texts)
    weights = [
        {s: 1 + math.log(n) for s, n in Counter(shingles_of(text)).items()}
        for text in texts
    ]
    component_ids = min_component_ids(
        len(texts),
        lambda a, b: reference_probability_jaccard(weights[a], weights[b]) > 0.8 - 1e-9,
    )
    assert 10 < len(set(component_ids)) < len(set(texts)) - 10
    assert_same_rows(
        near_duplicate_classes(documents(spark, enumerate(texts)))
        .select("doc_id", "class_id", "kept")
        .collect(),
        [
            (doc_id, class_id, doc_id == class_id)
            for doc_id, class_id in enumerate(component_ids)
        ],
    )


def test_handles_edge_case_rows(spark):
    text_gen = TextGenerator(1)
    long_text = text_gen.words(100_000)
    four_shingles = text_gen.words(8)
    cases = [
        ((None, "Two words"), (1, False)),
        ((1, "two, WORDS"), (1, True)),
        ((1, "under the same id"), (1, True)),
        ((2, long_text), (2, True)),
        ((3, text_gen.altered(long_text, 500)), (2, False)),
        ((4, long_text[: len(long_text) // 2] + text_gen.words(50_000)), (4, True)),
        ((5, four_shingles), (5, True)),
        ((6, four_shingles + " tie"), (5, False)),
        *(
            ((doc_id, text), (doc_id, True))
            for doc_id in (7, 8)
            for text in EDGE_CASE_TEXTS[:4]
        ),
    ]
    input_rows = [row for row, _ in cases]
    result = collect_dicts(
        near_duplicate_classes(documents(spark, input_rows + input_rows[:3]))
    )
    assert_clashing_columns_survive(result)
    assert_same_rows(
        [(row["doc_id"], row["class_id"], row["kept"]) for row in result],
        [(doc_id, *expected) for (doc_id, _), expected in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_uses_shuffle_join_when_unpacked_buckets_exceed_broadcast_threshold(
    spark, monkeypatch
):
    text_gen = TextGenerator(7)
    plans = capture_bucket_join_plans(monkeypatch)
    texts = [text_gen.words(200) for _ in range(400)]
    docs = documents(spark, enumerate([*texts, *map(text_gen.altered, texts)]))
    with configured(spark, {BROADCAST_THRESHOLD_SETTING: "200k"}):
        classes = near_duplicate_classes(docs)
        assert spark.conf.get(BROADCAST_THRESHOLD_SETTING) == "200k"
        assert spark.conf.get(AQE_BROADCAST_THRESHOLD_SETTING, None) is None
    assert "Join" in plans[0] and "Broadcast" not in plans[0]
    assert dict(classes.select("doc_id", "class_id").collect()) == {
        n: n % 400 for n in range(800)
    }
