"""Reconstruct conversation threads from messages that quote each other, as in mailing lists and forums.

Quoted sentences are hashed and joined to the message in which they first appeared. This identifies
each message's parent, so the quotes themselves can be removed.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    floor,
    format_string,
    inline,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickgrid.llm.reply_order import (
    MESSAGE_KEYS,
    MESSAGES_PER_TASK,
    compute_reply_order,
)
from tickgrid.llm.texts import map_texts
from tickgrid.operators.skew import salted_join
from tickgrid.runtime import materialize, materialize_with_cleanup

# ChatML template for one message, with placeholders for role and text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

_PARSED_MESSAGE_SCHEMA = (
    "struct<body: string, passages: array<struct<level: int, hash: bigint, size: int>>>"
)
_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*+>)*+")
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(wrote|writes|said|schrieb\b.{0,80}|a écrit|escribió)\s?:\s*$", re.IGNORECASE
)
_SENTENCE_BOUNDARY_PATTERN = re.compile(r"(?<=[.!?。！？]) ")


def thread_messages(
    messages_df: DataFrame,
    min_found_share: float = 0.5,
    messages_per_task: int = MESSAGES_PER_TASK,
) -> DataFrame:
    """Return each row's ``conv_id``, ``turn``, ``role``, quote-stripped ``text`` and position in the reply tree.

    A line's quote level is its number of leading ``>`` markers. An attribution line such as "Kim wrote:"
    is removed with the quote it precedes. Sentence matching ignores case and line breaks. A quote level
    is linked if at least ``min_found_share`` of its text matches earlier messages in the conversation.
    Its source is the message where most of that text first appeared, with ties going to the later one.

    ``quote_level`` is the lowest linked level and ``reply_to`` is that level's source turn. If no level
    is linked, ``quote_level`` is null and the message replies to the previous turn. ``position`` is the
    zero-based index in a depth-first preorder traversal of the reply tree, with siblings oldest first.
    ``depth`` is the number of reply links between the message and the root.

    Null text is treated as empty, and text is never truncated. Rows with the same conversation and turn
    share a position and are flagged ``ambiguous`` if their content differs. Rows with a null conversation
    or turn have their quotes stripped but get no position. Other columns are ignored. There is no limit
    on conversation size.
    """
    parsed = messages_df.select(
        *MESSAGE_KEYS,
        "role",
        map_texts(parse_message, _PARSED_MESSAGE_SCHEMA).alias("parsed")
    )
    parsed = materialize(parsed.select(*MESSAGE_KEYS, "role", "parsed.*"))
    positions_df = materialize_with_cleanup(
        messages_df.sparkSession,
        partial(_compute_thread_positions, parsed, min_found_share, messages_per_task),
    )
    bodies_df = parsed.select(*MESSAGE_KEYS, "role", col("body").alias("text"))
    return bodies_df.join(positions_df, MESSAGE_KEYS, "left")


def format_chats(
    threaded_df: DataFrame, max_messages: int = 64, template: str = CHAT_TEMPLATE
) -> DataFrame:
    """Aggregate :func:`thread_messages` output in reply order into a ``messages`` array and a ``chat`` string.

    Conversations are split into a new ``part`` every ``max_messages`` messages, which keeps rows small
    without dropping data. Identical rows are deduplicated. Rows with an ambiguous or missing position
    cannot be ordered, so each becomes a separate chat with a null ``part``.
    """
    fields = ["position", "turn", "reply_to", "quote_level", "depth", "role", "text"]
    message = struct(*fields)
    is_orderable = col("position").isNotNull() & ~col("ambiguous")
    part = when(is_orderable, floor(col("position") / max_messages)).alias("part")
    grouped_by_part = threaded_df.fillna({"role": UNKNOWN_ROLE}).groupBy(
        "conv_id", part, when(~is_orderable, xxhash64(message))
    )
    chats_df = grouped_by_part.agg(sort_array(collect_set(message)).alias("messages"))
    rendered = transform(
        "messages", lambda message: format_string(template, message.role, message.text)
    )
    return chats_df.select(
        "conv_id", "part", "messages", array_join(rendered, "").alias("chat")
    )


def parse_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the body without quotes and a (quote level, hash, length) tuple per sentence. Level 0 is unquoted."""
    lines: list[tuple[int, str]] = []
    for line in text.split("\n"):
        quote_prefix = _QUOTE_PREFIX_PATTERN.match(line)[0]
        lines.append((quote_prefix.count(">"), line[len(quote_prefix) :]))
    blocks = [
        (level, "\n".join(line for _, line in block))
        for level, block in groupby(lines, itemgetter(0))
    ]

    body_blocks, passages = [], []
    for (level, block), (next_level, _) in zip(blocks, [*blocks[1:], (0, "")]):
        preceding_text, _, last_line = block.rstrip().rpartition("\n")
        if next_level > level and _ATTRIBUTION_PATTERN.search(last_line):
            block = preceding_text
        sentences = set(_split_sentences(block))
        if level == 0 and block.strip():
            body_blocks.append(block.strip("\r\n"))
            # Also hash individual lines, since a reply may quote a line that is not a full sentence.
            sentences.update(_split_sentences(block.replace("\n", "\n\n")))
        passages += [
            (level, xxhash.xxh3_64_intdigest(sentence.encode()) >> 1, len(sentence))
            for sentence in sorted(sentences)
        ]
    return "\n".join(body_blocks), passages


def _split_sentences(block: str) -> Iterator[str]:
    for paragraph in re.split(r"\n\s*\n", block.casefold()):
        yield from filter(
            None, _SENTENCE_BOUNDARY_PATTERN.split(" ".join(paragraph.split()))
        )


def _compute_thread_positions(
    parsed: DataFrame, min_found_share: float, messages_per_task: int
) -> DataFrame:
    valid_df = parsed.dropna(subset=MESSAGE_KEYS)
    content_hash = xxhash64("role", "body")
    turns_df = valid_df.groupBy(*MESSAGE_KEYS).agg(
        (F.min(content_hash) != F.max(content_hash)).alias("ambiguous")
    )
    links_df = _resolve_quote_sources(
        valid_df.select(*MESSAGE_KEYS, inline("passages")), min_found_share
    )
    linked_turns_df = materialize(turns_df.join(links_df, MESSAGE_KEYS, "left"))
    return compute_reply_order(linked_turns_df, messages_per_task).join(
        linked_turns_df.drop("source"), MESSAGE_KEYS
    )


def _resolve_quote_sources(passages_df: DataFrame, min_found_share: float) -> DataFrame:
    """Return the lowest linked ``quote_level`` and its ``source`` turn for each message with a linked quote."""
    level = col("level")
    originals_df = (
        passages_df.filter(level == 0)
        .groupBy("conv_id", "hash")
        .agg(F.min("turn").alias("author"))
    )
    quotes_df = salted_join(
        passages_df.filter(level > 0),
        originals_df,
        ["conv_id", "hash"],
        "left",
        row_id="turn",
    )

    source = when(col("author") < col("turn"), col("author")).alias("source")
    source_sizes_df = quotes_df.groupBy(*MESSAGE_KEYS, level, source).agg(
        F.sum("size").alias("size")
    )
    matched_size = when(col("source").isNotNull(), col("size"))
    levels_df = source_sizes_df.groupBy(*MESSAGE_KEYS, level).agg(
        max_by("source", struct(matched_size, "source")).alias("source"),
        (F.sum(matched_size) / F.sum("size")).alias("share"),
    )
    linked_by_message = levels_df.filter(col("share") >= min_found_share).groupBy(
        *MESSAGE_KEYS
    )
    return linked_by_message.agg(
        F.min(level).alias("quote_level"), min_by("source", level).alias("source")
    )
