"""Tests for quote parsing, quote attribution and reply ordering. All messages are synthetic."""

from random import Random

import pyarrow as pa

from epitide.llm.ordering import depth_first_order
from epitide.llm.quotations import build_conversations, parse_message, thread_messages
from tests.llm.corpora import prose, table
from tests.results import Rows

THREAD = [
    "Shall we meet on Monday? The room is free\nall day.",
    "Ada wrote:\n> Shall we meet\n> on MONDAY?\n\nMonday suits me.",
    "> The room is free all day.\nIt is booked after noon.",
    "> > Shall we meet on Monday?\n> Monday suits me.\nMe too.\n> Said by nobody here.\nBye.",
    "See you there.",
]


def create_messages_df(spark, rows):
    string_type, long_type = pa.string(), pa.int64()
    return table(
        spark,
        rows,
        conv_id=long_type,
        turn=long_type,
        role=string_type,
        text=string_type,
    )


def test_parse_message_strips_only_quotes_and_attribution_lines():
    assert parse_message(THREAD[1]).text == "Monday suits me."
    nested = parse_message(THREAD[3])
    assert nested.text == "Me too.\n\nBye."
    assert [level for _, level, _, _ in nested.quoted] == [2, 1, 1]
    for text in ("", "\n  a > b\r\n\n", "```\n>>> 1 + 1\n```", "She wrote:\nnothing"):
        assert parse_message(text).text == text and not parse_message(text).quoted
    assert parse_message("Bo wrote:\r\n\r\n> Hi.\r\nHello.\r\n").text == "Hello."
    assert parse_message(">>> only a quote").text == ""


def test_replies_are_threaded_under_quoted_messages(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD)]
    rows.append((2, 0, "user", "> Monday suits me.\n> Said later.\nWhy?"))
    rows.append((2, 1, "user", "Said later."))
    actual = Rows(thread_messages(create_messages_df(spark, rows)))
    thread = actual.where(conv_id=1)
    assert thread.curve("turn", by="position") == [0, 1, 3, 4, 2]
    assert thread.curve("depth", by="position") == [0, 1, 2, 3, 1]
    assert thread.one(turn=3)["links"] == [
        {"level": 1, "turn": 1},
        {"level": 2, "turn": 0},
    ]
    assert thread.curve("n_quotes", by="turn") == [0, 1, 1, 3, 0]
    assert actual.where(conv_id=2, links=[]).curve("text", by="position") == [
        "Why?",
        "Said later.",
    ]


def test_preserves_edge_case_rows_and_splits_long_conversations(spark):
    long_text = prose(1, 30_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        *[(1, 1, "user", "twice")] * 2,
    ]
    rows += [
        (None, 0, "user", long_text),
        (None, 1, "user", "> " + long_text.replace("\n", "\n> ")),
    ]
    actual = Rows(build_conversations(create_messages_df(spark, rows), part_messages=3))
    texts = {
        (r["conv_id"], r["part"]): [m["text"] for m in r["messages"]] for r in actual
    }
    assert texts == {
        (1, 0): ["", "twice", "twice"],
        (1, 1): ["last"],
        (None, 0): [long_text, ""],
    }
    assert actual.one(conv_id=None)["n_linked_quotes"] == 1
    assert build_conversations(create_messages_df(spark, [])).isEmpty()


def test_depth_first_order_matches_recursive_dfs_across_arrow_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    rng, parents = Random(3), {}
    for node in range(600):
        root = 0 if node < 500 else node // 10 * 10
        candidates = [root, node - 1, rng.randint(root, max(node - 1, root))]
        parents[node] = None if node == root else rng.choice(candidates)

    def dfs(node: int, depth: int = 0) -> list[tuple[int, int]]:
        children = (child for child, parent in parents.items() if parent == node)
        return [
            (node, depth),
            *(entry for child in children for entry in dfs(child, depth + 1)),
        ]

    traversals = (dfs(node) for node, parent in parents.items() if parent is None)
    expected = [
        (node, i, depth)
        for order in traversals
        for i, (node, depth) in enumerate(order)
    ]
    tree_df = spark.createDataFrame(list(parents.items()), "node long, parent long")
    assert Rows(depth_first_order(tree_df)).pick("node", "position", "depth") == sorted(
        expected
    )
