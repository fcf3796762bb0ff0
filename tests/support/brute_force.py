"""Brute-force reference implementations of the distributed algorithms."""

from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

import numpy as np


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    groups: set[frozenset] = set()
    for edge in set(edges):
        overlapping = {group for group in groups if not group.isdisjoint(edge)}
        groups = groups - overlapping | {frozenset(edge).union(*overlapping)}
    return groups


def page_rank(
    edges: Sequence[tuple[int, int, int]], iterations: int
) -> dict[int, float]:
    scores = {node: 1.0 for source, target, _ in edges for node in (source, target)}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(scores) for node in scores}
        for source, target, weight in edges:
            contributions[target] += (
                weight and scores[source] * weight / out_weights[source]
            )
        scores = {node: 0.15 + 0.85 * total for node, total in contributions.items()}
    return scores


def nearest_neighbours(
    keys: Sequence[tuple[int, int]], points: np.ndarray, k: int
) -> list[tuple]:
    """Find each point's ``k`` nearest neighbours with a different owner by comparing all pairs.

    Returns ``(owner, item, rank, other_owner, other_item, distance)`` tuples.
    """
    neighbours = []
    for key, point in zip(keys, points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1)).tolist()
        candidates = sorted(
            pair for pair in zip(distances, keys) if pair[1][0] != key[0]
        )
        neighbours += [
            (*key, rank, *other, dist)
            for rank, (dist, other) in enumerate(candidates[:k], 1)
        ]
    return neighbours


def standardize(points: np.ndarray) -> np.ndarray:
    stddevs = points.std(axis=0)
    return np.divide(points, stddevs, out=np.zeros_like(points), where=stddevs > 0)


def squared_distances_to_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    means = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - means) ** 2).sum(axis=2)


def best_clustering_cost(points: np.ndarray, k: int, restarts: int = 50) -> float:
    """Return the lowest within-cluster sum of squares over random restarts of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        distances = ((points[:, None] - rng.choice(points, k)) ** 2).sum(axis=2)
        for _ in range(30):
            distances = squared_distances_to_means(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def assert_good_clustering(points: np.ndarray, labels: np.ndarray, k: int) -> None:
    assert set(labels) == set(range(k))
    distances = squared_distances_to_means(points, labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    cost = distances[np.arange(len(points)), labels].sum()
    assert cost <= 1.05 * best_clustering_cost(points, k)
