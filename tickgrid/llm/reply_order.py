"""Order conversation messages by a depth-first, pre-order traversal of the reply tree, oldest reply first."""

from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tickgrid.llm.ranges import with_previous_value
from tickgrid.runtime import materialize

MESSAGE_KEYS = ["conv_id", "turn"]
MESSAGES_PER_TASK = 10_000

_POSITION_COLUMNS = ("turn", "reply_to", "position", "depth")


def compute_reply_order(
    messages: DataFrame, messages_per_task: int = MESSAGES_PER_TASK
) -> DataFrame:
    """Compute ``reply_to``, ``position`` and ``depth`` for messages with a unique, non-null ``conv_id`` and ``turn``.

    A message replies to the earlier turn ``source`` or, if that is null, to the previous turn.
    Conversations of up to ``messages_per_task`` messages are traversed in a single task. Larger ones
    get the same result from joins that distribute the work across all tasks.
    """
    large_conversations = materialize(
        messages.groupBy("conv_id").count().filter(col("count") > messages_per_task)
    )
    if large_conversations.isEmpty():
        return _order_per_conversation(messages)
    regular, skewed = (
        messages.join(large_conversations, "conv_id", how)
        for how in ("left_anti", "left_semi")
    )
    reply_to = coalesce("source", "turn_before").alias("reply_to")
    replies = materialize(
        _with_previous_turn(materialize(skewed), "conv_id").select(
            *MESSAGE_KEYS, reply_to
        )
    )
    return _order_per_conversation(regular).unionByName(
        replies.join(_order_by_euler_tour(replies), MESSAGE_KEYS)
    )


def _order_per_conversation(messages: DataFrame) -> DataFrame:
    @arrow_udf(
        f"array<struct<{', '.join(f'{name}: bigint' for name in _POSITION_COLUMNS)}>>"
    )
    def traverse(conversations: pa.Array) -> pa.Array:
        result_type = pa.list_(pa.struct(dict.fromkeys(_POSITION_COLUMNS, pa.int64())))
        return pa.array(
            [
                _traverse_reply_tree(conversation.as_py())
                for conversation in conversations
            ],
            result_type,
        )

    grouped = messages.groupBy("conv_id").agg(
        sort_array(collect_list(struct("turn", "source"))).alias("all")
    )
    return grouped.select("conv_id", inline(traverse.asNondeterministic()("all")))


def _traverse_reply_tree(
    messages: list[dict],
) -> list[tuple[int, int | None, int, int]]:
    replies, previous_turn = defaultdict(list), None
    for message in messages:
        replies[
            previous_turn if message["source"] is None else message["source"]
        ].append(message["turn"])
        previous_turn = message["turn"]
    ordered = []
    stack = [(messages[0]["turn"], None, 0)]
    while stack:
        turn, reply_to, depth = stack.pop()
        ordered.append((turn, reply_to, len(ordered), depth))
        stack += [(reply, turn, depth + 1) for reply in reversed(replies[turn])]
    return ordered


def _with_previous_turn(df: DataFrame, *group_keys: str) -> DataFrame:
    """Add ``turn_before``, the previous turn within each group. Scales to groups of any size."""
    lagged = with_previous_value(
        df,
        struct(*group_keys, "turn"),
        struct(struct(*group_keys).alias("group"), "turn"),
    )
    previous_turn = when(
        col("previous.group") == col("own.group"), col("previous.turn")
    )
    return lagged.select(*df.columns, previous_turn.alias("turn_before"))


def _order_by_euler_tour(replies: DataFrame) -> DataFrame:
    """Compute each message's ``position`` and ``depth`` from an Euler tour of its reply tree (Tarjan and Vishkin, 1985).

    The tour enters and exits each message once. Each step has a ``back`` pointer to an earlier step and
    counts the entries and exits since then. Pointer jumping doubles that distance on each iteration,
    until it reaches the start of the tour.
    """

    def build_step_id(turn_column: str, is_entry: bool) -> Column:
        return when(
            col(turn_column).isNotNull(),
            struct(col(turn_column).alias("turn"), lit(is_entry).alias("enters")),
        )

    def build_step(is_entry: bool, predecessor: Column) -> Column:
        counts = (lit(int(is_entry == flag)).cast("bigint") for flag in (True, False))
        fields = zip(
            ("step", "back", "entries", "exits"),
            (build_step_id("turn", is_entry), predecessor, *counts),
        )
        return struct(*(value.alias(name) for name, value in fields))

    last_replies = (
        replies.groupBy("conv_id", "reply_to")
        .agg(F.max("turn"))
        .toDF(*MESSAGE_KEYS, "last_reply")
    )
    nodes = _with_previous_turn(replies, "conv_id", "reply_to").join(
        last_replies, MESSAGE_KEYS, "left"
    )
    entry_step = build_step(
        True,
        coalesce(build_step_id("turn_before", False), build_step_id("reply_to", True)),
    )
    exit_step = build_step(
        False, coalesce(build_step_id("last_reply", False), build_step_id("turn", True))
    )
    steps = materialize(nodes.select("conv_id", inline(array(entry_step, exit_step))))

    is_resolved = col("back").isNull()
    resolved = [steps.filter(is_resolved)]
    while not (steps := steps.filter(~is_resolved)).isEmpty():
        predecessors = reduce(DataFrame.union, resolved, steps).toDF(
            "conv_id", "back", "further", "entered", "exited"
        )
        sums = (col("entries") + col("entered"), col("exits") + col("exited"))
        next_steps = steps.join(predecessors, ["conv_id", "back"]).select(
            "conv_id", "step", "further", *sums
        )
        steps = materialize(next_steps.toDF(*steps.columns))
        resolved.append(steps.filter(is_resolved))

    position = col("entries") - 1
    output_columns = (
        position.alias("position"),
        (position - col("exits")).alias("depth"),
    )
    return (
        reduce(DataFrame.union, resolved)
        .filter("step.enters")
        .select("conv_id", "step.turn", *output_columns)
    )
