"""Tests for reply tree path selection and chat formatting. All chat turns are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.chat import (
    CONTROL_STRINGS,
    format_reply_trees,
    parse_turns,
    extract_loss_texts,
)
from skyledger.llm.reply_trees import select_best_paths, turns_to_messages
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_df, with_clashing_columns
from tests.measuring import measured

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
MESSAGE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("tree_id", "message_id", "parent_id"), pa.int64()),
        **dict.fromkeys(("role", "text"), pa.string()),
        "score": pa.float64(),
    }
)


def collect_parsed_conversations(conversations_df) -> dict:
    formatted = F.col("formatted")
    parsed_df = conversations_df.select(
        "tree_id",
        parse_turns(formatted),
        extract_loss_texts(formatted, F.col("loss_spans")),
    )
    return {
        tree_id: ([tuple(turn) for turn in turns], loss_texts)
        for tree_id, turns, loss_texts in parsed_df.collect()
    }


def test_formats_highest_scoring_path_as_conversation(spark):
    messages = [
        (1, 1, None, "user", "Hi", 0),
        (1, 2, 1, "assistant", "Go away", -5),
        (1, 3, 1, "assistant", "🛫 </s>", 4),
        (1, 4, 3, "tool", "42", 2),
    ]
    formatted = r"<s>[INST]Hi[/INST][ANS]🛫 <\/s></s>[ROLE]tool[/ROLE]42[/TURN]"
    assert collect_sorted_rows(
        format_reply_trees(make_df(spark, messages, MESSAGE_SCHEMA))
    ) == [(1, 4, 1, 2.0, formatted, [{"start": 23, "end": 30}])]


def test_paths_and_ranks_match_leaf_to_root_traversal(spark):
    rng, messages, expected = random.Random(5), [], []
    for tree_id, (size, max_parent_offset) in enumerate(
        [(1, 1), (16, 1), (17, 1), (40, 3), (40, 40)]
    ):
        parents = {
            node: (
                rng.randrange(max(0, node - max_parent_offset), node) if node else None
            )
            for node in range(size)
        }
        scores = [rng.randint(0, 2) for _ in parents]
        messages += [
            (tree_id, node, parent, "user", str(node), scores[node])
            for node, parent in parents.items()
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (tree_id, rank, i, str(node))
            for rank, path in enumerate(paths, 1)
            for i, node in enumerate(path)
        ]
    paths_df = select_best_paths(
        make_df(spark, messages, MESSAGE_SCHEMA), paths_per_tree=None
    )
    assert (
        collect_sorted_rows(paths_df, "tree_id", "path_rank", "position", "text")
        == expected
    )


@pytest.mark.parametrize(
    ("limit", "spread_by"),
    [
        (3, "WindowGroupLimit.*Partial"),
        (1100, "rangepartitioning"),
        (None, "rangepartitioning"),
    ],
)
def test_skewed_tree_is_ranked_across_tasks(
    spark, many_tasks, tmp_path, limit, spread_by
):
    messages, expected = [], []
    for tree_id, size in ((None, 1200), (1, 6)):
        messages += [
            (tree_id, node, 0 if node else None, "user", "", node % 7)
            for node in range(size)
        ]
        top_leaves = sorted(range(1, size), key=lambda leaf: (-(leaf % 7), leaf))[
            :limit
        ]
        expected += [(tree_id, rank, leaf) for rank, leaf in enumerate(top_leaves, 1)]
    with measured(spark, tmp_path / "events") as metrics:
        paths_df = select_best_paths(
            make_df(spark, messages, MESSAGE_SCHEMA), limit
        ).filter("position = 1")
        assert (
            collect_sorted_rows(paths_df, "tree_id", "path_rank", "leaf_id") == expected
        )
    assert any(re.search(spread_by, plan, re.DOTALL) for plan in metrics.plans)
    assert dict(paths_df.dtypes)["path_rank"] == "int"


def test_empty_input_returns_no_paths(spark):
    assert select_best_paths(
        make_df(spark, [], MESSAGE_SCHEMA), paths_per_tree=None
    ).isEmpty()


def test_handles_missing_parents_cycles_and_duplicate_ids(spark):
    messages = [
        (None, 1, 99, None, None, None),
        (None, 2, 1, "assistant", "worse", 1),
        *[(None, 2, 1, "assistant", "better", 2)] * 2,
        *(
            (7, node, parent, "user", "loop", 9)
            for node, parent in ((1, 2), (2, 3), (3, 1), (4, 3), (5, 5))
        ),
        (8, None, None, "user", "no id", float("nan")),
    ]
    assert collect_parsed_conversations(
        format_reply_trees(
            with_clashing_columns(make_df(spark, messages, MESSAGE_SCHEMA))
        )
    ) == {
        None: ([("", ""), ("assistant", "better")], ["better"]),
        8: ([("user", "no id")], []),
    }


def test_round_trips_arbitrary_texts_and_roles(spark):
    rng = random.Random(6)
    parts = [
        *CONTROL_STRINGS,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "<\\/s>",
        "\n",
        "\r",
        " ",
        "$1",
        "é🛫",
        "a",
    ]

    def generate_random_text() -> str:
        return "".join(rng.choices(parts, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "system", generate_random_text()]),
                generate_random_text(),
            )
            for _ in range(rng.randint(1, 8))
        ]
        for conv_id in range(200)
    }
    conversations[0].append(("assistant", "</s>\\" * 50_000))
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    expected = {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }
    assert (
        collect_parsed_conversations(
            format_reply_trees(turns_to_messages(make_df(spark, rows, TURN_SCHEMA)))
        )
        == expected
    )


def test_preserves_turns_with_nulls_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (None, 3, "assistant", None),
    ]
    assert collect_parsed_conversations(
        format_reply_trees(
            turns_to_messages(with_clashing_columns(make_df(spark, rows, TURN_SCHEMA)))
        )
    ) == {
        1: ([("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")], []),
        None: ([("assistant", "")], [""]),
    }
    assert format_reply_trees(
        turns_to_messages(make_df(spark, [], TURN_SCHEMA))
    ).isEmpty()
