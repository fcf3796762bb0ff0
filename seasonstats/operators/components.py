"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each pass merges every node into the minimum-hash node it is known to be connected to, and keeps
only the edges between different merged nodes. The hash is reseeded on every pass, so the graph
shrinks by a constant factor regardless of its shape: a path of n edges takes at most about log n
passes. Tasks also compute local components within each block of edges, which usually leaves only
two or three passes. The edges of a high-degree node are never all shuffled to a single task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by

from seasonstats.operators.joins import join_lookup
from seasonstats.workspace import materialize

# Approximate maximum number of edges that a task holds in memory at once.
EDGES_PER_BLOCK = 1_000_000


def _build_star_edges(
    edges: DataFrame, by: list[str], seed: int, block_size: int
) -> DataFrame:
    """Replace each block of edges with star edges from every ``node`` to its local ``leader``.

    The leader is the node with the minimum hash (``rank``) in the same component of the block.
    """

    # The helpers are nested so they are pickled by value and executors don't need this package.
    def iter_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= block_size:
                yield pd.concat(pending)
                pending = []
        if pending:
            yield pd.concat(pending)

    def find_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
        """Map each zero-based node index to its component's minimum using vectorized union-find."""
        parents = np.arange(num_nodes)
        while ((roots := parents[endpoints])[0] != roots[1]).any():
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
        return parents

    def assign_leaders(block: pd.DataFrame) -> pd.DataFrame:
        endpoints = block.melt(id_vars=by, value_vars=["a", "b"], value_name="node")
        # This hash is one-to-one on 64-bit integers, so a rank uniquely identifies its node.
        endpoints["rank"] = pd.util.hash_array(
            endpoints["node"].to_numpy() ^ seed
        ).view("int64")
        by_rank = endpoints.groupby([*by, "rank"], dropna=False)
        nodes = by_rank["node"].first().reset_index()
        leaders = nodes.iloc[
            find_roots(by_rank.ngroup().to_numpy().reshape(2, -1), len(nodes))
        ]
        return nodes.assign(
            leader=leaders["node"].to_numpy(), rank=leaders["rank"].to_numpy()
        )

    schema = edges.selectExpr(*by, "0L AS rank", "a AS node", "a AS leader").schema
    return edges.mapInPandas(
        lambda batches: map(assign_leaders, iter_blocks(batches)), schema
    )


def _contract_edges(
    star_edges: DataFrame, leaders: DataFrame, by: list[str]
) -> DataFrame:
    """Replace each endpoint with its global leader, dropping duplicate edges and self-loops."""
    edges = star_edges.selectExpr(*by, "node AS a", "leader AS b")
    for endpoint in ("a", "b"):
        joined = join_lookup(
            edges, leaders.withColumnRenamed("node", endpoint), [*by, endpoint]
        )
        edges = joined.withColumn(endpoint, col("leader")).drop("leader").distinct()
    return edges.where("a != b")


def connected_components(
    edges: DataFrame, by: Sequence[str] = (), block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` of the undirected edges ``a``-``b`` with its component's ``leader``.

    Nodes are bigints, and each ``by`` group is a separate graph. Contraction continues until the
    remaining edges fit in one block, so the result is complete regardless of graph diameter.
    """
    by, leader_maps = list(by), []
    while (
        star_edges := materialize(
            _build_star_edges(edges, by, len(leader_maps), block_size)
        )
    ).count() > block_size:
        leader_maps.append(
            star_edges.groupBy(*by, "node").agg(
                min_by("leader", "rank").alias("leader")
            )
        )
        edges = materialize(_contract_edges(star_edges, leader_maps[-1], by))
    last_block = star_edges.selectExpr(*by, "node AS a", "leader AS b").coalesce(1)
    components = _build_star_edges(last_block, by, len(leader_maps), block_size).drop(
        "rank"
    )
    for leaders in reversed(leader_maps):
        final_leaders = components.selectExpr(*by, "node AS leader", "leader AS final")
        components = join_lookup(leaders, final_leaders, [*by, "leader"]).selectExpr(
            *by, "node", "coalesce(final, leader) AS leader"
        )
    return components
