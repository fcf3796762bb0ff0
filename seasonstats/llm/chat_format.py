"""Format conversations as ChatML training text, with the spans used to compute the loss.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. In message text, every ``<|`` is
escaped by inserting a backslash between the two characters, even if backslashes are already there.
This prevents special token injection, and removing one backslash reverses it. Roles are URL-encoded.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from seasonstats.llm.frames import sanitized_text
from seasonstats.llm.reply_trees import select_best_branches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text = substring_index(substr(turn, length(role) + 2), TURN_END, 1)
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def format_reply_trees(
    messages: DataFrame, branches_per_tree: int | None = 1, loss_role: str = "assistant"
) -> DataFrame:
    """Format each tree's best branches as conversations; see ``reply_trees.select_best_branches``.

    Returns ``tree_id``, ``branch``, ``leaf_id``, ``path_score``, the ``formatted`` text and its
    ``loss_spans``: the ``start`` and ``end`` of each escaped ``loss_role`` message, in order, as
    zero-based, end-exclusive code point offsets.

    Null roles and texts become empty strings. Nothing is truncated, so each conversation must fit
    in a single row, though a whole tree need not.
    """
    role = url_encode(coalesce("role", lit("")))
    branch_columns = ["tree_id", "branch", "leaf_id", "path_score"]
    turns = select_best_branches(messages, branches_per_tree).select(
        *branch_columns,
        "turn",
        concat(lit(TURN_START), role, lit("\n")).alias("header"),
        escape(sanitized_text()).alias("body"),
        (col("role") == loss_role).alias("has_loss"),
    )
    turn_text = concat("header", "body", lit(TURN_END))
    window = Window.partitionBy("tree_id", "branch").orderBy("turn")
    with_offsets = turns.withColumn(
        "end", F.sum(length(turn_text)).over(window) - len(TURN_END)
    )
    sorted_turns = sort_array(collect_list(struct("turn", turn_text.alias("written"))))
    span = struct((col("end") - length("body")).alias("start"), "end")
    return with_offsets.groupBy(*branch_columns).agg(
        array_join(sorted_turns["written"], "").alias("formatted"),
        sort_array(collect_list(when(col("has_loss"), span))).alias("loss_spans"),
    )
