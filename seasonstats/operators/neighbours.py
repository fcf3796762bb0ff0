"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

Points are first partitioned into cells of bounded size. Each point's own cell gives an upper bound
on the distance to its neighbours. The point is then replicated to the few cells within that search
radius, and each cell returns only its closest matches.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    dense_rank,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)

from seasonstats.operators.cells import Cells, partition_into_cells
from seasonstats.operators.joins import join_lookup
from seasonstats.workspace import materialize

POINT_KEY = ["owner", "item"]
MATCH_SCHEMA = (
    "owner bigint, item int, other_owner bigint, other_item int, distance double"
)

# Prevents floating-point error from excluding a neighbour exactly on the search radius.
SEARCH_RADIUS_MARGIN = 1 + 1e-9

# Number of query points per block when computing the distance matrix for a cell.
POINTS_PER_BLOCK = 128


def _find_candidate_matches(cells: Cells, k: int) -> DataFrame:
    """Return a small superset of each point's ``k`` nearest neighbours."""
    axes = list(cells.axes)

    # The helpers are nested so they are pickled by value and executors don't need this package.
    def compute_distances(queries: pd.DataFrame, cell: pd.DataFrame) -> np.ndarray:
        diffs = (
            np.subtract.outer(queries[axis].to_numpy(), cell[axis].to_numpy())
            for axis in axes
        )
        squared = sum(diff**2 for diff in diffs)
        squared[
            np.equal.outer(queries["owner"].to_numpy(), cell["owner"].to_numpy())
        ] = np.inf
        return np.sqrt(squared)

    def shrink_radius(radius: pd.Series, distances: np.ndarray) -> np.ndarray:
        if distances.shape[1] < k:
            return radius.to_numpy()
        return np.minimum(
            radius.to_numpy(), np.partition(distances, k - 1, axis=1)[:, k - 1]
        )

    def with_radius(cell: pd.DataFrame) -> pd.DataFrame:
        return cell.assign(
            reach=shrink_radius(cell["reach"], compute_distances(cell, cell))
            * SEARCH_RADIUS_MARGIN
        )

    def search_block(queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        distances = compute_distances(queries, cell)
        in_radius = distances <= shrink_radius(queries["reach"], distances)[:, None]
        query_idx, match_idx = np.nonzero(in_radius & np.isfinite(distances))
        matches = {name: queries[name].to_numpy()[query_idx] for name in POINT_KEY}
        matches |= {
            f"other_{name}": cell[name].to_numpy()[match_idx] for name in POINT_KEY
        }
        return pd.DataFrame(matches | {"distance": distances[query_idx, match_idx]})

    def search_cell(queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        offsets = range(0, max(len(queries), 1), POINTS_PER_BLOCK)
        return pd.concat(
            [search_block(queries[i : i + POINTS_PER_BLOCK], cell) for i in offsets]
        )

    points = cells.points.withColumnRenamed("crowd_within", "reach")
    queries = cells.within_reach(
        points.groupBy("cell").applyInPandas(with_radius, points.schema)
    )
    cogrouped = queries.groupBy("cell").cogroup(points.groupBy("cell"))
    return cogrouped.applyInPandas(search_cell, MATCH_SCHEMA)


def _find_zero_distance_matches(
    pruned_points: DataFrame, candidates: DataFrame, axes: Sequence[str], k: int
) -> DataFrame:
    """Match each pruned point to the first ``k`` candidates with identical coordinates."""
    neighbour_key = struct(*(col(name).alias(f"other_{name}") for name in POINT_KEY))
    first_k = candidates.groupBy(*axes).agg(
        F.slice(sort_array(collect_list(neighbour_key)), 1, k).alias("firsts")
    )
    dense_positions = first_k.where(array_size("firsts") == k)
    return join_lookup(pruned_points, dense_positions, axes, "inner").select(
        *POINT_KEY, inline("firsts"), lit(0.0).alias("distance")
    )


def nearest_neighbours(
    points: DataFrame, axes: Sequence[str], k: int, cell_size: int = 1024
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours with a different owner, by Euclidean distance.

    Points are keyed by ``owner`` (bigint) and ``item`` (int), and each owner must have far fewer
    than ``cell_size`` points. The result adds ``place``, ``other_owner``, ``other_item`` and
    ``distance``; ties are broken by owner and item. ``points`` is read twice.
    """
    # Among owners with identical coordinates, only the first k + 1 can be anyone's neighbours. The
    # rest are pruned and matched at distance zero, so duplicate points don't skew the cells.
    owner_rank = dense_rank().over(Window.partitionBy(*axes).orderBy("owner"))
    ranked_points = points.select(*POINT_KEY, *axes, owner_rank.alias("owners"))
    candidates = materialize(ranked_points.where(col("owners") <= k + 1).drop("owners"))
    pruned_points = points.join(candidates, POINT_KEY, "left_anti")
    cell_matches = _find_candidate_matches(
        partition_into_cells(candidates, axes, cell_size), k
    )
    matches = cell_matches.unionByName(
        _find_zero_distance_matches(pruned_points, candidates, axes, k)
    )
    rank_window = Window.partitionBy(*POINT_KEY).orderBy(
        "distance", "other_owner", "other_item"
    )
    ranked_matches = matches.withColumn("place", row_number().over(rank_window))
    return ranked_matches.where(col("place") <= k).select(
        *POINT_KEY, "place", "other_owner", "other_item", "distance"
    )
