"""Versioned output tables with atomic commits.

Each write goes to a new folder. It is then committed by creating a small numbered manifest that
lists the files and folders in the table::

    prices/_versions/0000000002.json
    prices/data/7f3a.../day=2021-10-01/part-00000.parquet

As a result, an interrupted job leaves the previous version intact, a job can read the table it
overwrites, and readers never see a partial load. Commits delete nothing: ``superseded`` lists
the obsolete paths. Each table supports only one writer at a time.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickgrid.runtime import materialize
from tickgrid.sources.folders import HadoopFolder

UNPARTITIONED = ""
CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}
# The dictionary page is sized to fit all station UUIDs; on overflow, Parquet stops dictionary-encoding them.
COMPRESSED_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": 32 << 20,
}
_MANIFEST_GLOB = "_versions/*.json"
_DATA_GLOB = "data/*/[^_.]*"

PartitionPaths = dict[str, list[str]]


@dataclass(frozen=True)
class Partitioning:
    """Partition spec for a table. Partitions can be read and overwritten independently.

    ``value`` is a non-null, low-cardinality expression such as a calendar period. If ``gather`` is
    set, rows are rebalanced by it before writing to limit the number of files per partition; Spark
    splits oversized partitions across tasks. Input with a ``share`` column has already been
    repartitioned by :mod:`tickgrid.operators.shuffles` and is not shuffled again.
    """

    name: str
    value: Column
    gather: bool = True


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its paths per partition value (``parts``) and the writer's progress metadata (``note``)."""

    number: int = 0
    parts: PartitionPaths = field(default_factory=dict)
    note: Mapping[str, Any] = field(default_factory=dict)


class PublishedTable(ABC):
    """A versioned table with an explicit schema, stored under ``root``. It is empty until the first write.

    Extra keyword arguments to a write are committed as metadata in the version's ``note``. A write
    with the same ``batch_id`` as the current version is skipped, making micro-batch retries idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        order: Sequence[Column | str] = (),
    ):
        self.spark = spark
        self.folder = HadoopFolder(spark, root)
        self.schema = schema
        self.partitioning = partitioning
        self.order = order

    @abstractmethod
    def _write(self, df: DataFrame, target: str) -> PartitionPaths:
        """Write ``df`` under the new folder ``target`` and return the paths per partition value."""

    @abstractmethod
    def _read(self, paths: list[str]) -> DataFrame:
        """Read the given paths."""

    def version(self) -> TableVersion:
        """Return the current version."""
        latest_manifest = self.folder.find(_MANIFEST_GLOB, last=1)
        return (
            TableVersion(**json.loads(self.folder.read_text(*latest_manifest)))
            if latest_manifest
            else TableVersion()
        )

    def paths(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the current data paths of the whole table or the given partitions."""
        partition_paths = self.version().parts
        selected = partition_paths.keys() if partitions is None else set(partitions)
        return [
            self.folder.path(name)
            for value, names in partition_paths.items()
            if value in selected
            for name in names
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not affect the result."""
        paths = self.paths(partitions)
        if paths:
            return self._read(paths)
        return (
            self.spark.range(0)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in self.schema))
            .limit(0)
        )

    def read_storage(self) -> DataFrame:
        """Read all data files in the table's folder, including those outside the current version."""
        paths = [self.folder.path(name) for name in self.folder.find(_DATA_GLOB)]
        return self._read(paths) if paths else self.read([])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        if self.partitioning is None:
            return [UNPARTITIONED]
        return [
            str(row[0])
            for row in df.select(self.partitioning.value).distinct().collect()
        ]

    def has_batch(self, batch_id: str | None) -> bool:
        """Return whether ``batch_id`` is the last committed micro-batch."""
        return batch_id is not None and self.version().note.get("batch_id") == batch_id

    def replace(self, df: DataFrame, **note: Any) -> None:
        """Overwrite the whole table with ``df``."""
        if not self.has_batch(note.get("batch_id")):
            self.prepare_replacement(df, **note)()

    def prepare_replacement(self, df: DataFrame, **note: Any) -> Callable[[], None]:
        """Stage ``df`` and return a fast callback that commits it as a full overwrite."""
        return partial(self._publish, self.version(), self._store(df), note)

    def append(self, df: DataFrame, **note: Any) -> None:
        """Append ``df`` without rewriting existing files."""
        if not self.has_batch(note.get("batch_id")):
            base, new_paths = self.version(), self._store(df)
            partition_paths = {
                value: base.parts.get(value, []) + new_paths.get(value, [])
                for value in base.parts | new_paths
            }
            self._publish(base, partition_paths, {**base.note, **note})

    def replace_partitions(
        self, df: DataFrame, cleared: Iterable[str] = (), **note: Any
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``cleared``."""
        if not self.has_batch(note.get("batch_id")):
            base, cleared = self.version(), set(cleared)
            retained_paths = {
                value: names
                for value, names in base.parts.items()
                if value not in cleared
            }
            self._publish(base, retained_paths | self._store(df), {**base.note, **note})

    def upsert(self, df: DataFrame, key_cols: Sequence[str], **note: Any) -> None:
        """Upsert ``df`` on ``key_cols``, which must determine the partition."""
        if self.version().parts:
            df = materialize(df.select(*self.schema.names))
            unchanged_df = self.read(self.partitions_of(df)).join(
                df.select(*key_cols).distinct(), list(key_cols), "left_anti"
            )
            df = df.unionByName(unchanged_df)
        self.replace_partitions(df, **note)

    def merge_files(self) -> None:
        """Compact partitions that contain files from multiple writes, preserving rows and commit metadata."""
        base = self.version()
        fragmented = [
            value
            for value, names in base.parts.items()
            if len(set(map(_get_write_folder, names))) > 1
        ]
        if fragmented:
            retained_paths = {
                value: names
                for value, names in base.parts.items()
                if value not in fragmented
            }
            self._publish(
                base, retained_paths | self._store(self.read(fragmented)), base.note
            )

    def superseded(self) -> list[str]:
        """Return the data files, folders and manifests that the current version does not reference."""
        return [self.folder.path(name) for name in self._superseded_names()]

    def expire(self) -> list[str]:
        """Delete superseded files written by this run and return the superseded paths from earlier runs.

        Those are left to a retention policy, since other readers may still need them.
        """
        return [
            self.folder.path(name)
            for name in self._superseded_names()
            if not self.folder.remove_if_own(name)
        ]

    def _superseded_names(self) -> list[str]:
        active_paths = {
            name for names in self.version().parts.values() for name in names
        }
        active_folders = set(map(_get_write_folder, active_paths))
        unreferenced_folders = [
            name for name in self.folder.find("data/*") if name not in active_folders
        ]
        partially_referenced = active_folders - active_paths
        entries = (
            name
            for name in self.folder.find(_DATA_GLOB)
            if _get_write_folder(name) in partially_referenced
        )
        return [
            *unreferenced_folders,
            *(name for name in entries if name not in active_paths),
            *self.folder.find(_MANIFEST_GLOB)[:-1],
        ]

    def _store(self, df: DataFrame) -> PartitionPaths:
        is_prepartitioned = "share" in df.columns and "share" not in self.schema.names
        df = df.select(*(col(f.name).cast(f.dataType) for f in self.schema))
        sort_cols = list(self.order)
        if self.partitioning:
            partition_col = self.partitioning.name
            df = df.withColumn(partition_col, self.partitioning.value)
            df = (
                df.hint("rebalance", partition_col)
                if self.partitioning.gather and not is_prepartitioned
                else df
            )
            sort_cols.insert(0, partition_col)
        partition_paths = self._write(
            df.sortWithinPartitions(*sort_cols) if sort_cols else df,
            self.folder.new_name("data"),
        )
        self.folder.note_own(
            *(name for names in partition_paths.values() for name in names)
        )
        return partition_paths

    def _publish(
        self,
        base: TableVersion,
        partition_paths: PartitionPaths,
        note: Mapping[str, Any],
    ) -> None:
        manifest = {"number": base.number + 1, "parts": partition_paths, "note": note}
        self.folder.create_text(
            f"_versions/{manifest['number']:010d}.json", json.dumps(manifest)
        )

    def _written_folders(self, target: str) -> PartitionPaths:
        """Return the partition folders that a built-in Spark writer created under ``target``."""
        if self.partitioning is None:
            return {UNPARTITIONED: [target]}
        return {
            name.partition("=")[2]: [name]
            for name in self.folder.find(f"{target}/{self.partitioning.name}=*")
        }


class ParquetTable(PublishedTable):
    """A published table of Parquet files, sorted by ``order`` within each file."""

    options: Mapping[str, Any] = {}

    def _write(self, df: DataFrame, target: str) -> PartitionPaths:
        writer = df.write.options(**self.options)
        writer.parquet(
            self.folder.path(target),
            partitionBy=self.partitioning and self.partitioning.name,
        )
        return self._written_folders(target)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)


class CompressedParquetTable(ParquetTable):
    """A Parquet table for tick-level data volumes, where stronger compression is worth the cost."""

    options = COMPRESSED_PARQUET_OPTIONS


class CsvTable(PublishedTable):
    """A published table of CSV files with a header."""

    def _write(self, df: DataFrame, target: str) -> PartitionPaths:
        writer = df.write.options(
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **CSV_OPTIONS
        )
        writer.csv(self.folder.path(target))
        return self._written_folders(target)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.options(mode="FAILFAST", **CSV_OPTIONS).csv(
            paths, self.schema
        )


class CsvLookup(CsvTable):
    """A small, fixed-size lookup table, published as a single sorted file."""

    def _store(self, df: DataFrame) -> PartitionPaths:
        return super()._store(df.repartition(1))


def _get_write_folder(name: str) -> str:
    """Return the per-write folder (``data/<id>``) for a path in the manifest."""
    return "/".join(name.split("/")[:2])
