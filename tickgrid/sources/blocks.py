"""Pack rows into compressed blocks for shuffles that only move data to its writer task.

Spark's row-based shuffle uses several times as many bytes as the same prices in a compressed columnar format.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from tickgrid.schemas import select_fields, build_schema
from tickgrid.sources.task_files import (
    coalesce_batches,
    serialize_feather,
    deserialize_feather,
    group_sorted_batches,
)

HELD_BYTES = 32 << 20
ROWS_PER_BLOCK = 65_536


def pack_blocks(df: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and a binary ``block`` containing the other columns for a batch of rows with that key.

    Each task buffers about ``HELD_BYTES`` at a time, regardless of its input size.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, HELD_BYTES):
            groups = group_sorted_batches(
                table.sort_by(key).to_batches(ROWS_PER_BLOCK), key
            )
            blocks = [
                {key: value, "block": serialize_feather(batch)}
                for value, group in groups
                for batch in group
            ]
            yield pa.RecordBatch.from_pylist(
                blocks, pa.schema([table.field(key), ("block", pa.binary())])
            )

    return df.mapInArrow(
        encode, build_schema(select_fields(df.schema, key), block=BinaryType())
    )


def unpack_blocks(blocks: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize ``blocks`` into rows with the given ``schema``, without a shuffle."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in deserialize_feather(batches):
            yield from table.to_batches()

    return blocks.select("block").mapInArrow(decode, schema)
