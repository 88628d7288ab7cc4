"""Spark session setup, shared scratch storage and lineage truncation."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temporary_tables: ContextVar[list[str]] = ContextVar("temporary_tables")


def build_session(
    app_name: str = "tickgrid",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Job results do not depend on these defaults, so any session works."""
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Capturing the Python call site of every expression slows down query plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Backfills and streams rerun the same large plans, so cache their generated classes.
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Tables are partitioned by day or week. By default, Spark would launch one listing task per partition.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
        **(conf or {}),
    }
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, Any]) -> SparkSession:
    """Clone ``spark`` with config ``overrides`` that are isolated from concurrent jobs."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Return ``df`` as a DataFrame of ``session`` without evaluating it."""
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder until the process ends. On a cluster
    that folder would exist on one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="tickgrid-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(Path(temp_dir).as_uri())
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so the result survives executor loss.

    Unlike a checkpoint, the table supports column pruning and provides size statistics for join planning.
    """
    return materialize_with_cleanup(df.sparkSession, lambda: df)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete any intermediate tables it materialized."""
    table_path = new_scratch_path(spark, "step")
    with temporary_steps(spark):
        df = build_df()
        df.write.parquet(table_path)
    _temporary_tables.get([]).append(table_path)
    return spark.read.schema(df.schema).parquet(table_path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete tables created by :func:`materialize` in this context on exit. They must not be read afterwards."""
    table_paths: list[str] = []
    token = _temporary_tables.set(table_paths)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, table_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, raising the first failure after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
