"""Tests for chat threading. All messages are synthetic test data."""

import random
import textwrap

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    sort_rows,
    with_conflicting_columns,
)
from tickgrid.llm.chat_threads import format_chats, parse_message, thread_messages
from tickgrid.llm.tables import CONVERSATIONS_SCHEMA

THREAD = [
    (1, 0, "user", "Which oil do I need? The car is old."),
    (
        1,
        10,
        "assistant",
        "Kim wrote:\n> WHICH oil\n> do I need?\n\nTake the thick one.",
    ),
    (1, 20, "user", "> The car is old.\nHow old?"),
    (
        1,
        30,
        "user",
        "Lee wrote:\n> Kim wrote:\n> > Which oil do I need?\n>\n> Take the thick one.\nThanks.",
    ),
    (1, 40, "assistant", "Glad to help."),
    (1, 50, None, "> A message that was deleted. Thanks.\n>> How old?\nTwelve years."),
    (1, 60, "user", "> Written only later.\nA quote from the future."),
    (1, 70, "user", "Written only later."),
    (2, 0, "user", "> How old?\nAnother conversation."),
]


@pytest.fixture(scope="module", params=[1000, 3], ids=["in one task", "spread"])
def messages_per_task(request):
    return request.param


@pytest.fixture(scope="module")
def threaded(spark, messages_per_task):
    return thread_messages(
        table(spark, THREAD, CONVERSATIONS_SCHEMA), messages_per_task=messages_per_task
    )


def test_parses_quote_levels_and_strips_quotes_and_attributions():
    body, passages = parse_message(
        "Hi.\nKim wrote:\n\n> One. Two\n> more.\n > >> Deep.\n\n  A > B, as Kim wrote:"
    )
    assert body == "Hi.\n  A > B, as Kim wrote:"
    assert [(level, size) for level, _, size in passages] == [
        (0, 3),
        (1, 4),
        (1, 9),
        (3, 5),
        (0, 20),
    ]
    assert passages[2][1] == parse_message("TWO   more.")[1][0][1]


def test_matches_quoted_line_without_terminal_punctuation():
    _, [(_, quoted_hash, _)] = parse_message("> milk")
    assert quoted_hash in {
        passage_hash for _, passage_hash, _ in parse_message("eggs\nmilk\nbread")[1]
    }


def test_links_replies_to_quoted_message_or_previous_turn(threaded):
    columns = ["position", "turn", "reply_to", "quote_level", "depth", "text"]
    assert list(
        map(tuple, threaded.orderBy("conv_id", "position").select(columns).collect())
    ) == [
        (0, 0, None, None, 0, "Which oil do I need? The car is old."),
        (1, 10, 0, 1, 1, "Take the thick one."),
        (2, 30, 10, 1, 2, "Thanks."),
        (3, 40, 30, None, 3, "Glad to help."),
        (4, 20, 0, 1, 1, "How old?"),
        (5, 50, 20, 2, 2, "Twelve years."),
        (6, 60, 50, None, 3, "A quote from the future."),
        (7, 70, 60, None, 4, "Written only later."),
        (0, 0, None, None, 0, "Another conversation."),
    ]


def test_splits_long_chats_into_parts(threaded):
    chats = (
        format_chats(threaded, max_messages=2, template="%s: %s\n")
        .orderBy("conv_id", "part")
        .collect()
    )
    turns = [[message.turn for message in chat.messages] for chat in chats]
    assert turns == [[0, 10], [30, 40], [20, 50], [60, 70], [0]]
    assert chats[2].chat == "user: How old?\nunknown: Twelve years.\n"


def test_large_tree_order_matches_depth_first_traversal(spark, messages_per_task):
    rng, n_messages = random.Random(4), 500
    parents = {
        turn: rng.choice([0, turn - 1, turn - 1, rng.randrange(turn)])
        for turn in range(1, n_messages)
    }
    texts = [generate_text(turn, 24) for turn in range(n_messages)]
    quotes = {
        turn: textwrap.indent(textwrap.fill(texts[parent], 30), "> ")
        for turn, parent in parents.items()
    }
    rows = [
        (7, turn, "user", f"{texts[turn]}\n{quotes.get(turn, '')}")
        for turn in range(n_messages)
    ]

    expected, stack = [], [(0, 0)]
    while stack:
        turn, depth = stack.pop()
        expected.append((len(expected), turn, parents.get(turn), depth, texts[turn]))
        stack += [
            (reply, depth + 1) for reply in reversed(parents) if parents[reply] == turn
        ]
    threaded_df = thread_messages(
        table(spark, rows, CONVERSATIONS_SCHEMA), messages_per_task=messages_per_task
    )
    assert (
        sorted(
            map(
                tuple,
                threaded_df.select(
                    "position", "turn", "reply_to", "depth", "text"
                ).collect(),
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (10 + n, 0, "user", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, ">" * 100_000, "%s %d"])
    ]
    rows += [
        (1, 0, "user", long_text),
        (1, 1, "user", "Twice."),
        (1, 1, "user", "Twice."),
    ]
    rows += [
        (2, 0, "user", "Aaaa."),
        (2, 1, "user", "Bbbb."),
        (2, 2, "user", "One."),
        (2, 2, "user", "Other."),
    ]
    rows += [
        (2, 3, "user", "> Aaaa. Bbbb.\nA tie."),
        (None, 0, "user", "> Aaaa.\nLost."),
        (2, None, None, None),
    ]
    threaded_df = thread_messages(
        with_conflicting_columns(
            table(spark, rows, CONVERSATIONS_SCHEMA),
            "reply_to",
            "depth",
            "body",
            "parsed",
        )
    )
    actual = threaded_df.collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(row[:3] for row in rows)
    position_and_parent = {
        row.text: (row.position, row.reply_to)
        for row in actual
        if row.conv_id in (1, 2, None)
    }
    assert position_and_parent == {
        long_text: (0, None),
        "Twice.": (1, 0),
        "Aaaa.": (0, None),
        "Bbbb.": (1, 0),
        "One.": (2, 1),
        "Other.": (2, 1),
        "A tie.": (3, 1),
        "Lost.": (None, None),
        "": (None, None),
    }

    chats = format_chats(threaded_df).collect()
    assert sum(len(chat.messages) for chat in chats) == len(rows) - 1
    assert sorted(chat.messages[0].text for chat in chats if chat.part is None) == [
        "",
        "Lost.",
        "One.",
        "Other.",
    ]


def test_handles_empty_input(spark):
    assert (
        format_chats(thread_messages(table(spark, [], CONVERSATIONS_SCHEMA))).collect()
        == []
    )
