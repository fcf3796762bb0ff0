import itertools
import math

import numpy as np
import pytest

from seasonstats.llm import vector_dedup
from seasonstats.llm.cap_filters import CapFilters, normalize_rows
from seasonstats.llm.vector_dedup import link_similar_vectors
from tests.llm.support import (
    assert_clashing_columns_survive,
    min_component_ids,
    table,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts

RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"


def collect_linked_vectors(spark, rows, **options) -> list[tuple]:
    vectors = with_clashing_columns(
        table(spark, rows, "vec_id long, embedding array<double>")
    )
    result = collect_dicts(link_similar_vectors(vectors, **options))
    assert_clashing_columns_survive(result)
    return [tuple(row[name] for name in RESULT_COLUMNS) for row in result]


@pytest.mark.parametrize("blocks", [2, 3])
def test_list_decode_matches_brute_force(blocks):
    filters = CapFilters(blocks, 4, 7, 0.5, 1, 0)
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(50, filters.width)))
    code = filters.code(0)
    directions = np.array(
        [np.concatenate(codewords) for codewords in itertools.product(*code)]
    )
    expected = np.argwhere(vectors @ directions.T >= filters.height)
    assert len(expected) > 50
    assert (
        np.column_stack(filters.list_decode(vectors, code)).tolist()
        == expected.tolist()
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(1000, 48, 2)))[0]
    cosines = np.repeat([0.900001, 0.899999], 500)[:, None]
    neighbors = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    rows = sorted(
        collect_linked_vectors(
            spark, enumerate([*bases[..., 0].tolist(), *(7 * neighbors).tolist()])
        )
    )
    assert np.mean([n_links for _, n_links, *_ in rows[:500]]) >= 0.97
    assert not any(n_links for _, n_links, *_ in rows[500:1000])


def test_dense_clusters_chains_and_duplicates_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(3, 20))
    cluster_specs = [
        (0, 0.02, 150),
        (0, 0.3, 60),
        (1, 0.15, 60),
        (2, 0, 30),
        (2, 5, 60),
    ]
    vectors = [
        centroids[i] + stddev * rng.normal(size=(n, 20))
        for i, stddev, n in cluster_specs
    ]
    angles = np.arange(12)[:, None] * 0.25
    vectors = rng.permutation(
        np.concatenate(
            [*vectors, np.cos(angles) * centroids[1] + np.sin(angles) * centroids[2]]
        )
    )
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    component_ids = min_component_ids(len(vectors), lambda a, b: is_similar[a, b])
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", 25)
    assert_same_rows(
        collect_linked_vectors(spark, enumerate(vectors.tolist()), recall=0.9999),
        [
            (n, is_similar[n].sum() - 1, component_ids[n], component_ids[n] == n)
            for n in range(len(vectors))
        ],
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    cases = [
        ((None, [1.0, 0.0]), (2, 1, False)),
        ((1, [1e300, 1e298]), (2, 1, True)),
        ((2, [1e-300, 0.0]), (2, 1, False)),
        ((2, [-1.0, 0.0]), (0, 2, True)),
        ((3, [1.0, 0.0, 0.0]), (0, 3, True)),
        ((4, [1.0] * 300), (1, 4, True)),
        ((5, [2.0] * 300), (1, 4, False)),
        *(
            ((vec_id, vector), (0, vec_id, True))
            for vec_id in (6, 7)
            for vector in invalid_vectors
        ),
    ]
    input_rows = [row for row, _ in cases]
    assert_same_rows(
        collect_linked_vectors(spark, input_rows + input_rows[:2]),
        [(row[0], *expected) for row, expected in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_linked_vectors(spark, []) == []
