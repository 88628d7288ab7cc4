"""Read and write Feather (Arrow IPC) files, the table format used by the app."""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickgrid.sources.published import UNPARTITIONED, PartitionPaths, PublishedTable
from tickgrid.sources.task_files import (
    coalesce_batches,
    deserialize_feather,
    group_sorted_batches,
    write_feather,
)


def read_binary_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each file as one row of binary content. Spark combines small files into tasks."""
    return (
        spark.read.format("binaryFile")
        .load(paths, recursiveFileLookup=True)
        .select("content")
    )


def get_common_columns(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return the columns present in every Feather file at or under ``paths``."""

    def extract_column_names(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in deserialize_feather(batches):
            yield pa.record_batch(
                {"names": pa.array([table.column_names], pa.list_(pa.string()))}
            )

    schemas = (
        read_binary_files(spark, paths)
        .mapInArrow(extract_column_names, "names array<string>")
        .distinct()
        .collect()
    )
    return (
        [name for name in schemas[0].names if all(name in row.names for row in schemas)]
        if schemas
        else []
    )


def read_feather(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read the columns of ``schema``, by name, from Feather files of up to 2 GB each."""
    arrow_schema = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in deserialize_feather(batches):
            yield from table.select(arrow_schema.names).cast(arrow_schema).to_batches()

    return read_binary_files(spark, paths).mapInArrow(decode, schema)


class FeatherTable(PublishedTable):
    """A published table of Feather files written directly by Spark tasks.

    The manifest only lists files reported by successful tasks, so orphan files from lost executors
    and speculative attempts never become part of the table.
    """

    file_bytes = 128 << 20

    def _write(self, df: DataFrame, target: str) -> PartitionPaths:
        folder = self.folder.path(target)
        file_bytes = self.file_bytes
        partition_col = self.partitioning and self.partitioning.name

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for value, group in (
                group_sorted_batches(batches, partition_col)
                if partition_col
                else [(UNPARTITIONED, batches)]
            ):
                for table in coalesce_batches(group, file_bytes):
                    name = write_feather(
                        table,
                        folder,
                        f"{partition_col}-{value}" if partition_col else "part",
                    )
                    yield pa.record_batch({"value": [str(value)], "name": [name]})

        partition_paths = defaultdict(list)
        for value, name in df.mapInArrow(
            write_files, "value string, name string"
        ).collect():
            partition_paths[value].append(f"{target}/{name}")
        return dict(partition_paths)

    def _read(self, paths: list[str]) -> DataFrame:
        return read_feather(self.spark, paths, self.schema)
