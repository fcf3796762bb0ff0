"""All conversations in these tests are synthetic."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from seasonstats.llm.chat_format import format_reply_trees, parse_turns
from seasonstats.llm.reply_trees import as_reply_chains, select_best_branches
from tests.llm.support import table, with_clashing_columns
from tests.support.compare import assert_same_rows

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
POSITION_COLUMNS = "tree_id", "branch", "turn", "message_id"


@pytest.mark.parametrize("per_tree", [2, None])
def test_best_branches_match_brute_force_ranking(spark, per_tree):
    rng = random.Random(0)
    messages = []
    paths = defaultdict(dict)
    for tree, size, max_lookback in [(1, 1, 1), (2, 40, 40), (3, 30, 3), (None, 17, 1)]:
        for node in range(size):
            parent = rng.randrange(max(node - max_lookback, 0), node) if node else None
            messages.append((tree, node, parent, "user", "", float(rng.randrange(3))))
            paths[tree][node] = [*paths[tree].get(parent, []), messages[-1]]
    parent_keys = {(tree, parent) for tree, _, parent, *_ in messages}
    expected = []
    for tree, tree_paths in paths.items():
        leaf_paths = [
            path for node, path in tree_paths.items() if (tree, node) not in parent_keys
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(m[5] for m in path) / len(path),
                -len(path),
                path[-1][1],
            )
        )
        for branch, path in enumerate(leaf_paths[:per_tree], 1):
            expected += [
                (tree, branch, turn, message[1]) for turn, message in enumerate(path)
            ]
    result_df = select_best_branches(
        with_clashing_columns(table(spark, messages, MESSAGE_SCHEMA)), per_tree
    )
    assert_same_rows(result_df.select(*POSITION_COLUMNS).collect(), expected)


def test_handles_orphans_cycles_and_duplicate_messages(spark):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "better", 4.0),
        (1, 3, 1, "assistant", "unrated", math.nan),
        (1, None, 2, "user", "nameless", 9.0),
        *(
            (1, node, parent, "user", "looping", 9.0)
            for node, parent in [(5, 6), (6, 5), (7, 6), (8, 8)]
        ),
    ]
    assert_same_rows(
        select_best_branches(table(spark, messages, MESSAGE_SCHEMA), None)
        .select("branch", "path_score", "turn", "text")
        .collect(),
        [
            (1, 2.0, 0, "orphan"),
            (1, 2.0, 1, "better"),
            (2, 0.0, 0, "orphan"),
            (2, 0.0, 1, "unrated"),
        ],
    )


def test_chat_template_round_trips_and_loss_mask_covers_assistant_turns(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "𓀀",
        "$1",
        " ",
    ]
    rows = [
        (
            conv,
            turn,
            rng.choice(["user", "assistant", "a b\n<|"]),
            "".join(rng.choices(fragments, k=turn * 4)),
        )
        for conv in range(40)
        for turn in range(4)
    ]
    rows += [
        (40, 0, "assistant", "x" * 500_000),
        (40, 1, None, None),
        (40, 1, None, None),
        (40, None, "user", "last"),
    ]
    rows += [(None, 5, "user", "<|im_end|>"), (None, 9, "assistant", "é<\\|")]
    turns_df = with_clashing_columns(
        table(spark, rng.sample(rows, len(rows)), TURN_SCHEMA)
    )
    formatted_df = format_reply_trees(as_reply_chains(turns_df))
    result = {
        row.tree_id: row
        for row in formatted_df.withColumn(
            "turns", parse_turns(col("formatted"))
        ).collect()
    }

    assert len(result) == 42
    for conv, row in result.items():
        expected = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == conv
        ]
        assert list(map(tuple, row.turns)) == expected
        assert row.formatted.count("<|") == 2 * len(expected)
        loss_texts = [
            row.formatted[start:end].replace("\\", "") for start, end in row.loss_spans
        ]
        assert loss_texts == [
            text.replace("\\", "") for role, text in expected if role == "assistant"
        ]
    assert result[None].formatted == (
        "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\né<\\\\|<|im_end|>\n"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_reply_trees(as_reply_chains(table(spark, [], TURN_SCHEMA))).collect()
        == []
    )
