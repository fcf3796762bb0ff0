"""Deterministic k-means for low-dimensional points.

MLlib's initialization depends on how the rows are partitioned, and each additional seed costs a
full fit. This module aggregates the points onto a fixed-size grid and tries many initializations
on that summary. The best one seeds Lloyd's algorithm over all points, which then converges within
a few passes.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    width_bucket,
)

GRID_CELLS = 4096
NUM_INITIALIZATIONS = 24
MAX_ITERATIONS = 1000

# The clustering has converged once at most this fraction of the points would be reassigned.
CONVERGENCE_TOLERANCE = 0.001

# Round means so they don't depend on Spark's floating-point summation order. Squared distances
# below SAME_POINT_TOLERANCE are artifacts of that rounding and are treated as zero.
MEAN_DECIMALS = 12
SAME_POINT_TOLERANCE = 1e-20


def _grid_summary(points: DataFrame, axes: Sequence[str]) -> np.ndarray:
    """Return one row per non-empty grid cell: its mean coordinates followed by its point count."""
    num_bins = round(GRID_CELLS ** (1 / len(axes)))
    bounds = points.agg(*(array(F.min(axis), F.max(axis)) for axis in axes)).first()
    bin_cols = [
        least(width_bucket(axis, lit(low), lit(high), lit(num_bins)), lit(num_bins))
        for axis, (low, high) in zip(axes, bounds)
    ]
    summary = array(*(F.round(avg(axis), MEAN_DECIMALS) for axis in axes), count("*"))
    cells = points.groupBy(*bin_cols).agg(summary.alias("summary")).collect()
    return np.array(sorted(row.summary for row in cells))


def _fit_weighted_kmeans(
    summary: np.ndarray, k: int, seed: int
) -> tuple[float, list[list[float]]]:
    """Fit weighted k-means to the summary with k-means++ seeding; return the cost and centroids."""
    means, weights = summary[:, :-1], summary[:, -1]
    rng = np.random.default_rng(seed)

    def squared_distances() -> np.ndarray:
        return ((means[:, None] - centroids) ** 2).sum(axis=2)

    centroids = means[[rng.choice(len(means), p=weights / weights.sum())]]
    while (
        len(centroids) < k
        and (costs := weights * squared_distances().min(axis=1)).any()
    ):
        centroids = np.vstack(
            [centroids, means[rng.choice(len(means), p=costs / costs.sum())]]
        )
    for _ in range(MAX_ITERATIONS):
        labels = squared_distances().argmin(axis=1)
        member_weights = (np.unique(labels)[:, None] == labels) * weights
        previous, centroids = centroids, member_weights @ means / member_weights.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(previous, centroids):
            break
    return round(weights @ squared_distances().min(axis=1), 6), sorted(
        centroids.tolist()
    )


def _nearest_centroid(
    axes: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and ``cluster`` index."""
    candidates = [
        struct(
            sum((col(axis) - coord) ** 2 for axis, coord in zip(axes, centroid)).alias(
                "distance"
            ),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def _collect_cluster_stats(
    points: DataFrame, axes: Sequence[str], nearest: Column, previous_cluster: Column
) -> list[Row]:
    """Collect statistics for each non-empty cluster in a single pass over the points."""
    assigned = points.select(
        *axes, previous_cluster.alias("was"), nearest.alias("nearest")
    )
    cluster_stats = assigned.groupBy("nearest.cluster").agg(
        count("*").alias("size"),
        count_if(col("was") != col("nearest.cluster")).alias("arrivals"),
        array(*(F.round(avg(axis), MEAN_DECIMALS) for axis in axes)).alias("mean"),
        F.max(struct("nearest.distance", array(*axes))).alias("farthest"),
    )
    return sorted(cluster_stats.collect())


def _has_converged(cluster_stats: list[Row]) -> bool:
    """Check that reassignments are within tolerance and no cluster has only new members."""
    reassigned, sizes = np.array(
        [(stats.arrivals, stats.size) for stats in cluster_stats]
    ).T
    return (
        reassigned.sum() <= CONVERGENCE_TOLERANCE * sizes.sum()
        and (reassigned < sizes).all()
    )


def with_clusters(
    points: DataFrame, axes: Sequence[str], k: int, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Add a zero-based ``cluster`` column assigning each point to one of ``k`` non-empty clusters.

    With fewer than ``k`` distinct points, each gets its own cluster. ``points`` is read once per
    pass, so it should be materialized. Raises RuntimeError if not converged after ``max_passes``.
    """
    summary = _grid_summary(points, axes)
    if not len(summary):
        return points.withColumn("cluster", lit(0))
    _, centroids = min(
        _fit_weighted_kmeans(summary, k, seed) for seed in range(NUM_INITIALIZATIONS)
    )
    cluster = lit(-1)
    for _ in range(max_passes):
        nearest = _nearest_centroid(axes, centroids)
        cluster_stats = _collect_cluster_stats(points, axes, nearest, cluster)
        centroids = [stats.mean for stats in cluster_stats]
        distance, farthest_point = max(stats.farthest for stats in cluster_stats)
        if len(cluster_stats) < k and distance > SAME_POINT_TOLERANCE:
            centroids.append(farthest_point)
        elif _has_converged(cluster_stats):
            return points.withColumn("cluster", cluster)
        cluster = nearest["cluster"]
    raise RuntimeError(f"the clusters have not settled after {max_passes} passes")
