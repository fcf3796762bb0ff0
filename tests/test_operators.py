import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from seasonstats.operators.clustering import with_clusters
from seasonstats.operators.components import connected_components
from seasonstats.operators.groups import with_group_aggregates, with_cumulative_counts
from seasonstats.operators.neighbours import nearest_neighbours
from seasonstats.operators.ordered import with_previous
from seasonstats.operators.pagerank import page_rank
from seasonstats.operators.regression import least_squares
from tests.support import brute_force
from tests.support.compare import assert_same_rows, rows_of
from tests.support.sessions import LARGE_DATA_SETTINGS, configured


@pytest.fixture
def grouped(spark):
    """Return a DataFrame with a null group key in half its rows, plus tied and null values."""
    return spark.range(500).selectExpr(
        "if(id % 2 = 0, NULL, id % 7) AS team",
        "id",
        "nullif(id * id % 23, 4) / 10 AS value",
    )


def test_group_aggregates_match_window_function(grouped):
    expected = grouped.withColumn(
        "total", F.sum("value").over(Window.partitionBy("team"))
    )
    actual = with_group_aggregates(grouped, ["team"], F.sum("value").alias("total"))
    assert_same_rows(rows_of(actual), rows_of(expected))


def test_cumulative_counts_match_window_function(grouped):
    team_window = Window.partitionBy("team")
    expected = grouped.select(
        "*",
        count("value").over(team_window.orderBy("value")),
        count("value").over(team_window),
    )
    assert_same_rows(
        rows_of(with_cumulative_counts(grouped, ["team"], "value")), rows_of(expected)
    )


def test_with_previous_matches_lag_across_range_slices(spark, grouped):
    expected = grouped.select(
        "*", lag("value").over(Window.partitionBy("team").orderBy("id"))
    )
    with configured(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "200"}
    ):
        actual = rows_of(with_previous(grouped, ["team"], "id", col("value")))
    assert_same_rows(actual, rows_of(expected))


@pytest.mark.parametrize("block_links", [1, 50, 10_000])
def test_connected_components_with_chains_hubs_and_self_loops(spark, block_links):
    chain = [(2024, node, node + 1) for node in range(-60, 60)]
    hub = [(None, 2**62, node) for node in range(40)]
    edges = [
        *chain,
        *hub,
        *hub,
        (2025, 5, 5),
        (2025, 6, 7),
        (2025, 7, 6),
        (2024, 100, 101),
    ]
    random.Random(0).shuffle(edges)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(block_links)}
    ):
        df = spark.createDataFrame(edges, "season int, a bigint, b bigint")
        assignments = rows_of(connected_components(df, ["season"], block_links))
    expected = brute_force.components(
        ((season, a), (season, b)) for season, a, b in edges
    )
    components = {
        (season, component_id): set() for season, _, component_id in assignments
    }
    for season, node, component_id in assignments:
        components[season, component_id].add((season, node))
    assert set(map(frozenset, components.values())) == expected
    assert len(assignments) == sum(map(len, expected))


def test_page_rank_with_dangling_nodes_self_loops_and_parallel_edges(spark):
    edges = [
        (1, 2, 3),
        (1, 2, 1),
        (1, 3, 1),
        (2, 2, 5),
        (2, 1, 1),
        (3, 4, 0),
        (5, 1, 2),
        (6, 7, 0),
    ]
    scores = page_rank(
        spark.createDataFrame(edges, "source long, target long, weight int"), 7
    )
    assert_same_rows(rows_of(scores), brute_force.page_rank(edges, 7).items())


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(1).normal(size=(400, 3)) ** 3,
        np.random.default_rng(2).integers(0, 3, size=(400, 3)).astype(float),
        np.vstack([np.zeros((300, 3)), np.random.default_rng(3).normal(size=(60, 3))]),
        np.eye(3).repeat([1, 2, 2], axis=0),
    ],
    ids=["outliers", "ties", "one crowd", "too few"],
)
def test_nearest_neighbours_are_exact(spark, points):
    keys = [divmod(index, 3) for index in range(len(points))]
    df = spark.createDataFrame(
        [(*key, *point) for key, point in zip(keys, points.tolist())],
        "owner bigint, item int, x double, y double, z double",
    )
    neighbours_df = nearest_neighbours(df, ["x", "y", "z"], k=5, cell_size=40)
    assert_same_rows(
        rows_of(neighbours_df), brute_force.nearest_neighbours(keys, points, k=5)
    )


def test_cluster_quality_and_independence_from_partitioning(spark):
    noise = np.random.default_rng(4).normal(size=(600, 2))
    points = noise + np.repeat(
        [[0, 0], [4, 0], [0, 5], [30, 30]], [400, 150, 45, 5], axis=0
    )
    df = spark.createDataFrame(points.tolist(), "x double, y double")
    baseline, repartitioned = (
        sorted(rows_of(with_clusters(df.repartition(n), ["x", "y"], 4))) for n in (1, 7)
    )
    assert baseline == repartitioned
    brute_force.assert_good_clustering(
        np.array(baseline)[:, :2], np.array([row[2] for row in baseline]), 4
    )


@pytest.mark.parametrize(
    ("positions", "groups"),
    [([1.0] * 5, 1), ([0.0, 0.0, 2.0], 2), ([0.0, 1e-6, 2e-6, 50.0], 4)],
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, positions, groups):
    df = spark.createDataFrame([(x,) for x in positions], "x double")
    assignments = set(rows_of(with_clusters(df, ["x"], 4)))
    assert sorted(cluster for _, cluster in assignments) == list(range(groups))


def test_clustering_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled after 1 passes"):
        with_clusters(
            spark.range(50).selectExpr("double(id) AS x"), ["x"], 4, max_passes=1
        )


def test_least_squares_fits_each_group_and_returns_null_if_singular(spark):
    plane = [
        ("plane", x, y, 2 * x - 0.5 * y, 1)
        for x, y in [(1.0, 0.0), (2.0, 3.0), (0.1, 7.0)]
    ]
    weighted = [
        ("weighted", x, 1 - x, z, n)
        for x in (0.0, 1.0)
        for z, n in [(x, 3), (4 + x, 1)]
    ]
    collinear = [("collinear", x, x / 3, 1.0, 1) for x in (1.0, 2.0, 7.0)]
    rows = [*plane, *weighted, *collinear, ("zero", 0.0, 0.0, 1.0, 1)]
    df = spark.createDataFrame(rows, "name string, x double, y double, z double, n int")
    coefficients = dict(
        rows_of(least_squares(df, ["name"], ["x", "y"], "z", weight="n"))
    )
    expected = {"plane": pytest.approx([2, -0.5]), "weighted": pytest.approx([2, 1])}
    assert coefficients == expected | {"collinear": None, "zero": None}
