"""Selection of the best root-to-leaf paths in reply trees, using pointer-doubling self-joins.

The first phase walks each message up to its root, accumulating depth and total score so that each
leaf's path is summarized in one row. Paths are then ranked, and only the selected ones are expanded
into turns by reusing the same ancestor pointers. Each phase takes about log n passes for depth n,
and message text is left out of those passes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    lit,
    nanvl,
    struct,
)

from seasonstats.llm.salting import join_salted, add_salt
from seasonstats.operators.frames import union_by_name
from seasonstats.workspace import materialize


def _join_message_lookup(
    df: DataFrame, salt_by: str, lookup: DataFrame, on: str, how: str
) -> DataFrame:
    """Join on a message id within each tree, salted because many rows may reference one message."""
    return join_salted(add_salt(df, salt_by), lookup, "tree_id", on, how=how)


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    content = struct(score.alias("score"), "parent_id", "role", "text")
    grouped = messages.where("message_id IS NOT NULL").groupBy("tree_id", "message_id")
    return grouped.agg(F.max(content).alias("best")).select(
        "tree_id", "message_id", "best.*"
    )


def _init_path_segments(messages: DataFrame) -> DataFrame:
    """Create one path segment per message, with its turn count, score and parent (``above``)."""
    parents = messages.selectExpr(
        "tree_id", "message_id AS parent_id", "message_id AS above"
    )
    edges = messages.select("tree_id", "message_id", "parent_id", "score")
    return _join_message_lookup(
        edges, "message_id", parents, "parent_id", "left"
    ).selectExpr("tree_id", "message_id", "above", "1L AS n_turns", "score AS total")


def _double_path_segments(unfinished: DataFrame, segments: DataFrame) -> DataFrame:
    """Extend each segment that has not reached a root with its ancestor's segment."""
    ancestors = segments.selectExpr(
        "tree_id", "message_id AS above", "struct(above, n_turns, total) AS upper"
    )
    return _join_message_lookup(
        unfinished, "message_id", ancestors, "above", "inner"
    ).selectExpr(
        "tree_id",
        "message_id",
        "upper.above",
        "n_turns + upper.n_turns AS n_turns",
        "total + upper.total AS total",
    )


def _build_ancestor_paths(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return ancestor pointers at distances 1, 2, 4, ... and each message's root path summary.

    Each pass writes only the messages that had not yet reached a root.
    """
    levels, finished, counts = [], [], [0]
    segments = _init_path_segments(messages)
    while True:
        segments = materialize(segments)
        finished.append(segments.where("above IS NULL"))
        unfinished = segments.where("above IS NOT NULL")
        # If no message reached a root in this pass, the rest are in or descend from a cycle.
        if (count := unfinished.count()) in counts:
            return levels, union_by_name(finished)
        levels.append(unfinished.select("tree_id", "message_id", "above"))
        counts.append(count)
        segments = _double_path_segments(
            unfinished, union_by_name([*finished, unfinished])
        )


def _rank_paths(
    messages: DataFrame, root_paths: DataFrame, per_tree: int | None
) -> DataFrame:
    parents = messages.selectExpr(
        "struct(tree_id, parent_id AS message_id) AS node"
    ).distinct()
    nodes = root_paths.withColumn("node", struct("tree_id", "message_id"))
    leaf_paths = nodes.join(parents, "node", "left_anti").selectExpr(
        "tree_id", "message_id AS leaf_id", "n_turns", "total / n_turns AS path_score"
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc("path_score"), desc("n_turns"), "leaf_id"
    )
    ranked = leaf_paths.withColumn("branch", F.row_number().over(rank_window))
    # Spark applies this limit before the shuffle, so no task receives all paths of a huge tree.
    return ranked if per_tree is None else ranked.where(col("branch") <= per_tree)


def select_best_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return the turns of each tree's top ``per_tree`` root-to-leaf paths, or all paths if None.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Paths are ranked by mean message score, with ties broken by longer
    path and then lower leaf id. Returns ``tree_id``, ``branch`` (the one-based rank),
    ``leaf_id``, ``path_score``, ``turn`` (zero-based), ``message_id``, ``role`` and ``text``.

    A message whose parent is null or missing is a root. Messages with a null id, and those in or
    descending from a cycle, are excluded. Null and NaN scores are treated as 0, and null is a valid
    tree id. Rows with the same ids are deduplicated, keeping the highest score. Empty input
    produces empty output.
    """
    messages = materialize(_deduplicate_messages(messages))
    levels, root_paths = _build_ancestor_paths(messages)
    path_cols = ["tree_id", "branch", "leaf_id", "path_score"]
    leaves = _rank_paths(messages, root_paths, per_tree)
    turns = [
        materialize(
            leaves.selectExpr(
                *path_cols, "n_turns - 1 AS turn", "leaf_id AS message_id"
            )
        )
    ]
    for level, pointers in reversed(list(enumerate(levels))):
        descendants = union_by_name(turns).where(f"turn >= {2**level}")
        joined = _join_message_lookup(
            descendants, "leaf_id", pointers, "message_id", "inner"
        )
        ancestors = joined.selectExpr(
            *path_cols, f"turn - {2**level} AS turn", "above AS message_id"
        )
        turns.append(materialize(ancestors))
    enriched = _join_message_lookup(
        union_by_name(turns), "leaf_id", messages, "message_id", "inner"
    )
    return enriched.select(*path_cols, "turn", "message_id", "role", "text")


def as_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply trees.

    Every row, including duplicates, becomes a message whose parent is the previous one. Null turns
    sort last, and rows with the same turn are ordered by role and text.
    """
    sort_cols = [asc_nulls_last(name) for name in ("turn", "role", "text")]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(sort_cols))
    messages = conversations.select(
        "conv_id", row_number.alias("message_id"), "role", "text"
    )
    tree_cols = {"parent_id": expr("nullif(message_id - 1, 0)"), "score": lit(0.0)}
    return messages.withColumnRenamed("conv_id", "tree_id").withColumns(tree_cols)
