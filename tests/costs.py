"""Shuffle and memory metrics for Spark jobs, and synthetic tables to measure them on."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    expr,
    floor,
    lit,
    md5,
    pmod,
    timestamp_seconds,
)

from tests import rows
from tickgrid.runtime import materialize
from tickgrid.schemas import FUELS, PRICES_SCHEMA, TICKS_SCHEMA


class JobMetrics(NamedTuple):
    shuffled_rows: int
    shuffled_bytes: int
    largest_held_scan: int
    """Maximum rows scanned by a task that sorted or aggregated its input but still shuffled most of it."""


def measure_job_metrics(
    spark: SparkSession, job: Callable[[], DataFrame | None]
) -> JobMetrics:
    """Run ``job``, evaluate any DataFrame it returns, and aggregate its task metrics from an event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener_args = (
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            if isinstance(result := job(), DataFrame):
                result.write.format("noop").mode("append").save()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "work").read_text().splitlines())

    shuffled_rows = shuffled_bytes = max_buffered_rows = 0
    for metrics in filter(None, (event.get("Task Metrics") for event in events)):
        records_read = metrics["Input Metrics"]["Records Read"]
        shuffle_write = metrics["Shuffle Write Metrics"]
        shuffled_rows += shuffle_write["Shuffle Records Written"]
        shuffled_bytes += shuffle_write["Shuffle Bytes Written"]
        if (
            metrics["Peak Execution Memory"]
            and shuffle_write["Shuffle Records Written"] > records_read / 2
        ):
            max_buffered_rows = max(max_buffered_rows, records_read)
    return JobMetrics(shuffled_rows, shuffled_bytes, max_buffered_rows)


def generate_ticks(spark: SparkSession, n_rows: int) -> DataFrame:
    """Generate synthetic ticks for 500 stations, each reporting every half hour from 1 January 2024."""
    row_id = col("id")
    columns = {
        "tick_id": row_id,
        "tick_time": timestamp_seconds(1_704_063_600 + floor(row_id * 3.6)),
        "file_day": date_add(
            lit("2024-01-01").cast("date"), (row_id / 24_000).cast("int")
        ),
        "station_uuid": md5((row_id % 500).cast("string")),
        **{fuel: 1.5 + pmod(F.hash(row_id, lit(fuel)), 4) / 100 for fuel in FUELS},
    }
    typed_columns = (
        lit(columns.get(f.name)).cast(f.dataType).alias(f.name) for f in TICKS_SCHEMA
    )
    return materialize(spark.range(n_rows, numPartitions=1).select(*typed_columns))


def snapshots_from_ticks(ticks: DataFrame) -> DataFrame:
    """Build station snapshots listing the stations that reported ticks on each file day."""
    stations_by_day = ticks.groupBy(col("file_day").cast("string")).agg(
        collect_set("station_uuid")
    )
    return rows.snapshots(ticks.sparkSession, dict(stations_by_day.collect()))


def generate_prices(spark: SparkSession, n_rows: int) -> DataFrame:
    """Generate synthetic price rows in a single file, with 200 time slots per station."""
    slot = expr(
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + INTERVAL 30 MINUTES * (id % 200)"
    )
    prices = (
        (1.5 + pmod(F.hash("id", lit(fuel)), 9) / 100).cast("float") for fuel in FUELS
    )
    columns = slot, floor(col("id") / 200), *prices
    return materialize(
        spark.range(n_rows, numPartitions=1).select(*columns).toDF(*PRICES_SCHEMA.names)
    )
