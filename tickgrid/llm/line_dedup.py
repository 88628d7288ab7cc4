"""Line-level deduplication across documents. Sorts only line hashes and applies the result as per-document bitmaps."""

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    dense_rank,
    flatten,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import BooleanType, StructType

from tickgrid.llm.texts import document_key, map_texts, evaluate_once, sanitized_text
from tickgrid.runtime import materialize, materialize_with_cleanup

_LINE_HASH_COLUMNS = ("hash_high", "hash_low")
_HASHED_LINES_SCHEMA = (
    "array<struct<hash_high: bigint, hash_low: bigint, position: int, n_lines: int>>"
)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Remove common lines from ``text``, adding ``n_lines`` (the count before removal) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_chars`` characters that appears in at least ``min_docs`` documents is kept only in the
    document with the largest ``doc_id``, which retains all of its occurrences.

    Every row is returned, even if all its lines are removed. Null or empty text counts as one empty
    line, and long texts are not truncated. Rows with the same id and text count as one document and
    get the same result. Different texts with the same id are separate documents, ordered by hash.
    A null id is smaller than any other. Other columns pass through unless an output column overwrites them.
    """
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_docs))


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return ``n_dropped`` and a run-length encoded ``keep`` bitmap for each ``document`` with lines to drop.

    The bitmap lists the ``start`` and ``length`` of each run of retained lines. Documents missing
    from the result keep all their lines.

    Line hashes are range-partitioned and sorted together with document and position, so a hot key
    (such as a line in a third of all documents) spreads over many partitions. Each task streams
    through its range. Only a partition's first and last hash can span partitions, and only their
    first ``min_docs`` documents are compared again in a second pass.
    """

    def scan_sorted_lines() -> DataFrame:
        hashed = map_texts(
            partial(_hash_lines, min_chars=min_chars), _HASHED_LINES_SCHEMA
        )
        lines = materialize(
            docs.select(document_key(), hashed.alias("lines")).select(
                "document.*", inline("lines")
            )
        )
        sort_keys = [*_LINE_HASH_COLUMNS, *_dedup_priority_order(), "position"]
        sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        schema = StructType(list(lines.schema)).add("at_border", BooleanType())
        return sorted_lines.mapInArrow(
            partial(stream_later_occurrences, min_docs=min_docs), schema
        )

    candidates = materialize_with_cleanup(docs.sparkSession, scan_sorted_lines)
    line_window = Window.partitionBy(*_LINE_HASH_COLUMNS)
    doc_rank = col("place")
    boundary = candidates.filter("at_border").withColumn(
        "place", dense_rank().over(line_window.orderBy(*_dedup_priority_order()))
    )
    boundary = boundary.withColumn("holders", F.max(doc_rank).over(line_window))
    boundary_duplicates = boundary.filter(
        (doc_rank > 1) & (col("holders") >= min_docs)
    ).select(candidates.columns)

    dropped = candidates.filter(~col("at_border")).union(boundary_duplicates)
    by_document = dropped.groupBy(
        F.struct("doc_id", "text_hash").alias("document"), "n_lines"
    )
    dropped_positions = by_document.agg(
        sort_array(collect_set("position")).alias("gaps")
    )
    starts = concat(array(lit(0)), transform("gaps", lambda position: position + 1))
    stops = concat("gaps", array("n_lines"))
    runs = zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(
            start.alias("start"), (stop - start).alias("length")
        ),
    )
    keep_runs = F.filter(runs, lambda run: run.length > 0)
    return dropped_positions.select(
        "document",
        size("gaps").cast("bigint").alias("n_dropped"),
        keep_runs.alias("keep"),
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines using the output of :func:`build_keep_bitmaps`, adding ``n_lines`` and ``n_dropped``."""
    keyed = docs.select(
        F.struct("*").withField("text", sanitized_text()).alias("row"), document_key()
    )
    text = col("row.text")
    positions = flatten(
        transform("keep", lambda run: sequence(run.start, run.start + run.length - 1))
    )
    deduped_text = evaluate_once(
        split(text, "\n"),
        lambda lines: array_join(transform(positions, lambda i: lines[i]), "\n"),
    )
    row = (
        col("row")
        .withField("n_lines", size(split(text, "\n")).cast("bigint"))
        .withField("n_dropped", coalesce("n_dropped", lit(0)))
        .withField("text", when(col("keep").isNull(), text).otherwise(deduped_text))
    )
    return (
        keyed.join(bitmaps, "document", "left").select(row.alias("row")).select("row.*")
    )


def stream_later_occurrences(
    batches: Iterator[pa.RecordBatch], min_docs: int
) -> Iterator[pa.RecordBatch]:
    """Yield the line occurrences to drop from one sorted partition, plus unresolved boundary rows flagged ``at_border``.

    Only the first ``min_docs`` documents of the current line are buffered between batches.
    """
    buffered, in_first_line = None, True
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        rows = rows.filter(_differs_from_previous(rows, *rows.column_names))
        is_new_line = _differs_from_previous(rows, *_LINE_HASH_COLUMNS)
        is_new_doc = _differs_from_previous(
            rows, *_LINE_HASH_COLUMNS, "doc_id", "text_hash"
        )
        line_index = np.cumsum(is_new_line) - 1
        doc_index = np.cumsum(is_new_doc)
        doc_rank = doc_index - doc_index[is_new_line][line_index]
        is_common = np.bincount(line_index, is_new_doc)[line_index] >= min_docs

        is_pending = (doc_rank < min_docs) & (line_index == line_index[-1])
        at_boundary = (doc_rank < min_docs) & (line_index == 0) & in_first_line
        should_emit = (at_boundary | (is_common & (doc_rank > 0))) & ~is_pending
        yield rows.append_column("at_border", pa.array(at_boundary)).filter(should_emit)
        buffered = rows.filter(is_pending)
        in_first_line = in_first_line and line_index[-1] == 0
    if buffered is not None:
        yield buffered.append_column("at_border", pa.repeat(True, len(buffered)))


def _dedup_priority_order() -> list[Column]:
    return [col("doc_id").desc_nulls_last(), col("text_hash")]


def _differs_from_previous(rows: pa.RecordBatch, *column_names: str) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of the given columns."""
    columns = (rows[name].fill_null(0).to_numpy() for name in column_names)
    return np.concatenate(
        [[True], np.any([values[1:] != values[:-1] for values in columns], axis=0)]
    )


def _hash_lines(text: str, min_chars: int) -> list[tuple[int, int, int, int]]:
    """Hash each line of at least ``min_chars`` characters to 128 bits, enough to make collisions negligible."""
    # bytes.lower() and bytes.strip() only affect ASCII characters.
    normalized_lines = [line.strip() for line in text.encode().lower().split(b"\n")]
    return [
        (
            *struct.unpack("<qq", xxhash.xxh3_128_digest(line)),
            position,
            len(normalized_lines),
        )
        for position, line in enumerate(normalized_lines)
        if len(line.decode()) >= min_chars
    ]
