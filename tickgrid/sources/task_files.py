"""Executor-side file I/O for formats that have no built-in Spark writer.

This module is pickled by value with each task, so executors need pyarrow but not this package.
"""

import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import feather, fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _prepare_output_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop URI to an Arrow file system and path, creating the parent folder."""
    scheme, _, remainder = uri.partition(":")
    if scheme == "file":
        filesystem = fs.LocalFileSystem()
        path = "/" + remainder.lstrip("/")
    else:
        filesystem, path = fs.FileSystem.from_uri(
            f"s3:{remainder}" if scheme == "s3a" else uri
        )
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem, path


def write_feather(table: pa.Table, folder: str, prefix: str) -> str:
    """Write one Feather file and return its name, which is unique across task attempts."""
    name = f"{prefix}-{uuid.uuid4().hex}.feather"
    filesystem, path = _prepare_output_path(f"{folder}/{name}")
    with filesystem.open_output_stream(path) as sink:
        feather.write_feather(table, sink)
    return name


def serialize_feather(batch: pa.RecordBatch) -> bytes:
    """Serialize ``batch`` to zstd-compressed Feather bytes."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_file(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_feather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deserialize batches whose only column contains the bytes of one Feather file per row."""
    for batch in batches:
        for content in batch.column(0):
            yield feather.read_table(
                pa.BufferReader(content.as_buffer()), use_threads=False
            )


def write_lines(uri: str, chunks: Iterable[pa.Array]) -> None:
    """Stream lines to a temporary UTF-8 file, then rename it to ``uri`` once complete."""
    filesystem, path = _prepare_output_path(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(temp_path) as sink:
        for lines in chunks:
            sink.write(
                pc.binary_join_element_wise(
                    lines.cast(pa.string()), "", "\n"
                ).buffers()[2]
            )
    filesystem.move(temp_path, path)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Group batches sorted by ``key`` into ``(value, batches)`` pairs, keeping one batch in memory at a time."""

    def split_by_key() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            encoded = pc.run_end_encode(batch.column(key))
            start = 0
            for value, end in zip(
                encoded.values.to_pylist(), encoded.run_ends.to_pylist()
            ):
                yield value, batch.slice(start, end - start).drop_columns([key])
                start = end

    for value, group in groupby(split_by_key(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of about ``size`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
