"""Shared helpers for document operators: text sanitization, document keys and Arrow UDF wrappers."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def document_key() -> Column:
    """Return a ``document`` struct key that distinguishes rows with null or repeated ids. Duplicate rows share a key."""
    # Match the type of a key read back from Parquet. Any mismatch would add a shuffle to joins on it.
    key = struct("doc_id", xxhash64("doc_id", "text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )
    return key.alias("document")


def evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating ``value`` once. In array functions Spark would recompute it per element."""
    return transform(array(value), lambda evaluated: function(evaluated))[0]


def map_arrow_chunks(
    values: Column,
    function_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Apply an Arrow function to non-null strings or bytes in chunks of a few megabytes. Values are never split.

    ``function_factory`` builds the function once per non-empty task. If the session has no Arrow batch
    size limit, it is set to one chunk, because both the JVM and Python hold copies of each batch.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, CHUNK_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = None
        for batch in batches:
            function = function or function_factory()
            sizes = pc.binary_length(batch).to_numpy()
            chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
            ):
                yield function(batch[start:stop])
                # Arrow's allocator would otherwise retain the chunk's freed memory, even while the worker is idle.
                pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return arrow_udf(process_batches, result_type).asNondeterministic()(values)


def map_texts(function: Callable[[str], Any], result_type: str) -> Column:
    """Apply ``function`` to each value of :func:`sanitized_text`."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_chunk(texts: pa.Array) -> pa.Array:
        return pa.array([function(text) for text in texts.to_pylist()], arrow_type)

    return map_arrow_chunks(sanitized_text(), lambda: process_chunk, result_type)
