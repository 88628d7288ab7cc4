"""Restore a landing folder from its archive tables so that historical files can be reprocessed."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tickgrid.sources.landing import LandingFolder
from tickgrid.sources.task_files import group_sorted_batches, write_lines


def restore_landing_folder(
    files: DataFrame, lines: DataFrame, root: str
) -> LandingFolder:
    """Write each archived file (header, then lines in order) to its path under the new folder ``root``.

    Files are written in parallel. Each file is a single byte stream, so it is written by one task,
    which consumes the lines batch by batch from Spark's external sort.
    """
    landing = LandingFolder(files.sparkSession, root)
    base_uri = landing.folder.uri
    if landing.folder.find("*"):
        raise FileExistsError(
            f"{base_uri} is not empty, and restoring would overwrite its files"
        )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, file_batches in group_sorted_batches(batches, "file_path"):
            if path.startswith("/") or ".." in path.split("/"):
                raise ValueError(f"archived path {path!r} leaves the landing folder")
            write_lines(
                f"{base_uri}/{path}",
                (batch.column("line_text") for batch in file_batches),
            )
            yield pa.record_batch({"file_path": [path]})

    # Headers have a null line_id, so they sort first.
    header_lines = files.select("file_path", col("header_line").alias("line_text"))
    data_lines = lines.join(files.select("file_id", "file_path"), "file_id").drop(
        "file_id"
    )
    all_lines = data_lines.unionByName(header_lines, allowMissingColumns=True)
    sorted_lines = (
        all_lines.repartition("file_path")
        .sortWithinPartitions("file_path", "line_id")
        .drop("line_id")
    )
    sorted_lines.mapInArrow(write_files, "file_path string").collect()
    return landing


def build_archive_inventory(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each archived file's ``file_path``, ``header_line`` and ``n_lines`` (excluding the header)."""
    line_counts = lines.groupBy("file_id").agg(count("*").alias("n_lines"))
    return (
        files.join(line_counts, "file_id", "left")
        .fillna({"n_lines": 0})
        .drop("file_id")
    )
