"""PageRank implemented with joins and aggregations.

A node's edges are never collected in a single task: sums use map-side partial aggregation, and the
edges of high-degree nodes are salted once, before the first iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from seasonstats.operators.frames import union_by_name
from seasonstats.operators.groups import explode_salts, with_salt
from seasonstats.workspace import iterate, materialize


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute a ``score`` per ``node`` from edges with a ``source``, ``target`` and ``weight``.

    Scores start at 1 and their mean stays 1. Dangling nodes (no outgoing weight) distribute their
    score evenly across all nodes.
    """
    weights = materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    out_edges = weights.where("weight > 0").withColumnRenamed("source", "node")
    salted = with_salt(out_edges, ["node"], "target", F.sum("weight").alias("given"))
    share_expr = f"{damping}D * weight / given AS share"
    transitions = materialize(
        salted.selectExpr("node", "salt", "salts", "target", share_expr)
    )
    endpoints = weights.selectExpr("explode(array(source, target)) AS node")
    nodes = union_by_name([transitions.select("node", "salts"), endpoints]).groupBy(
        "node"
    )
    nodes = materialize(nodes.agg(expr("max(salts) AS salts"), expr("0D AS received")))

    def with_scores(state: DataFrame) -> DataFrame:
        # Rank lost to damping or dangling nodes is redistributed evenly across all nodes.
        (mean_received,) = state.agg(avg("received")).first()
        return state.withColumn("score", col("received") + (1 - (mean_received or 0.0)))

    def propagate_scores(state: DataFrame) -> DataFrame:
        scored_edges = transitions.drop("salts").join(
            explode_salts(with_scores(state)), ["node", "salt"]
        )
        contributions = union_by_name(
            [
                nodes,
                scored_edges.selectExpr("target AS node", "share * score AS received"),
            ]
        )
        return contributions.groupBy("node").agg(
            F.max("salts").alias("salts"), F.sum("received").alias("received")
        )

    final_state = materialize(
        iterate(nodes, propagate_scores, iterations, save_every=1)
    )
    return with_scores(final_state).select("node", "score")
