"""Queries that replay a directory of input tables through the streaming jobs.

A replay releases the stored rows as daily files, oldest first, in a few deliveries. The job stops
after each delivery and resumes from its checkpoint, simulating consecutive nightly runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from tickgrid.functions.clock import day_of
from tickgrid.plans.warehouse import Warehouse
from tickgrid.runtime import new_scratch_path
from tickgrid.schemas import SNAPSHOTS_SCHEMA
from tickgrid.sources.archive import restore_landing_folder
from tickgrid.sources.folders import HadoopFolder
from tickgrid.sources.inputs import InputTables
from tickgrid.streaming.aggregates import AreaPrices, PriceBoard, WeeklyMeans
from tickgrid.streaming.inbox import DEFAULT_DELIVERIES, Inbox, split_into_deliveries
from tickgrid.streaming.ingest import (
    DailyIngest,
    FeedIngest,
    StationUpsert,
    TickDeduplication,
)
from tickgrid.streaming.job import StreamJob
from tickgrid.streaming.monitors import JumpAlerts, ReportingSessions, SlotBars


def replay(
    job: StreamJob, df: DataFrame, day: Column, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Stream ``df`` to a job through an inbox partitioned by ``day``, and return the job's result."""
    inbox = Inbox(job.spark, f"{job.root}/inbox", df.schema)
    for staged_dirs in split_into_deliveries(inbox.stage(df, day), deliveries):
        inbox.release(staged_dirs)
        job.drain(inbox.stream())
    return job.result()


def _replay_ticks(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, InputTables(job.spark, data_dir).ticks, col("file_day"))


def stream_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price table incrementally, loading each day's files exactly once."""
    station_lists = Inbox(
        spark, new_scratch_path(spark, "station-lists"), SNAPSHOTS_SCHEMA
    )
    station_lists.release(
        station_lists.stage(
            InputTables(spark, data_dir).snapshots, col("snapshot_date")
        )
    )
    # All station lists are released up front, so a missing one will never arrive and its day can be skipped.
    return _replay_ticks(
        DailyIngest(Warehouse.scratch(spark), station_lists, skip_incomplete_days=True),
        data_dir,
    )


def stream_station_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily station lists into the station dimension, keeping ids stable."""
    job = StationUpsert(spark, new_scratch_path(spark, "stations"))
    return replay(job, InputTables(spark, data_dir).snapshots, col("snapshot_date"))


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated tick table, with one row per report."""
    return _replay_ticks(
        TickDeduplication(spark, new_scratch_path(spark, "dedup")), data_dir
    )


def stream_slot_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return half-hour price bars per station and fuel, from ticks that are at most two days late."""
    return _replay_ticks(SlotBars(spark, new_scratch_path(spark, "bars")), data_dir)


def stream_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per station and fuel."""
    return _replay_ticks(PriceBoard(spark, new_scratch_path(spark, "board")), data_dir)


def stream_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for price changes of five cents or more."""
    return _replay_ticks(JumpAlerts(spark, new_scratch_path(spark, "alerts")), data_dir)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's reporting sessions, using a three-hour inactivity gap."""
    return _replay_ticks(
        ReportingSessions(spark, new_scratch_path(spark, "sessions")), data_dir
    )


def stream_area_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price aggregates per postal area over two-hour sliding windows."""
    return _replay_ticks(
        AreaPrices(
            spark,
            new_scratch_path(spark, "areas"),
            InputTables(spark, data_dir).stations,
        ),
        data_dir,
    )


def stream_weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly table incrementally from prices that arrive by month, so a week can span batches."""
    job = WeeklyMeans(spark, new_scratch_path(spark, "weeks"))
    return replay(
        job, InputTables(spark, data_dir).prices, trunc(day_of(), "month"), deliveries=3
    )
