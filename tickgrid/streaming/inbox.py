"""Day-partitioned streaming input directories, and helpers for replaying a stored table through them."""

import math
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickgrid.functions.clock import DayRange
from tickgrid.runtime import bind_to_session, clone_session
from tickgrid.sources.folders import UNLIMITED_FILE_AGE, HadoopFolder
from tickgrid.sources.published import COMPRESSED_PARQUET_OPTIONS

DEFAULT_DELIVERIES = 2
MAX_OPEN_DAYS = 64
# A tick takes about ten bytes on disk, but hundreds in memory when a task expands it into several windows.
BYTES_PER_TASK = 16 << 20


class Inbox:
    """A Parquet streaming source with an explicit schema and one directory per day.

    Each day is written under ``staged`` and then renamed into ``arrived``, oldest day first. The
    stream reads all available files in one micro-batch, so it never sees a partial day.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.folder = HadoopFolder(spark, root)
        self.schema = schema
        self.folder.create_folder("arrived")

    def stage(self, df: DataFrame, day_col: Column) -> list[str]:
        """Write ``df`` to staging, partitioned by ``day_col``, and return the directories, oldest first.

        Staged files are not visible to the stream. Each task keeps one file writer open per day, so there is
        no shuffle, and a task sorts its rows only if they span more than ``MAX_OPEN_DAYS`` days.
        """
        staging_dir = self.folder.new_name("staged")
        dated_df = df.select(*self.schema.names, day_col.alias("day"))
        session = clone_session(
            self.spark, {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_DAYS}
        )
        writer = (
            bind_to_session(session, dated_df)
            .write.options(**COMPRESSED_PARQUET_OPTIONS)
            .option("parquet.block.size", BYTES_PER_TASK)
        )
        writer.partitionBy("day").parquet(self.folder.path(staging_dir))
        return self.folder.find(f"{staging_dir}/day=*")

    def release(self, staged_dirs: Sequence[str]) -> None:
        """Move staged day directories into ``arrived``, making them visible to the stream."""
        for staged_dir in staged_dirs:
            self.folder.move(staged_dir, f"arrived/{staged_dir.rpartition('=')[2]}")

    def stream(self) -> DataFrame:
        """Return a stream of the released rows. Input per task is capped, so larger micro-batches use more tasks."""
        session = clone_session(
            self.spark, {"spark.sql.files.maxPartitionBytes": BYTES_PER_TASK}
        )
        reader = session.readStream.schema(self.schema).options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        )
        return bind_to_session(self.spark, reader.parquet(self.folder.path("arrived")))

    def days(self) -> list[date]:
        """Return the released days, oldest first."""
        return [
            date.fromisoformat(day_dir.partition("/")[2])
            for day_dir in self.folder.find("arrived/*")
        ]

    def read(self, day_range: DayRange) -> DataFrame:
        """Read the released rows within ``day_range`` as a batch DataFrame."""
        paths = (
            self.folder.path(f"arrived/{day}")
            for day in self.days()
            if day_range.start <= day < day_range.end
        )
        return self.spark.read.schema(self.schema).parquet(*paths)


def split_into_deliveries(
    paths: Sequence[str], max_deliveries: int = DEFAULT_DELIVERIES
) -> Iterator[Sequence[str]]:
    """Split ``paths`` into at most ``max_deliveries`` chunks of roughly equal size, preserving order."""
    chunk_size = max(math.ceil(len(paths) / max_deliveries), 1)
    return (
        paths[start : start + chunk_size] for start in range(0, len(paths), chunk_size)
    )
