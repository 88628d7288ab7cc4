from datetime import date
from itertools import count

import pytest
from pyspark.sql.functions import col

from tests import rows
from tests.compare import assert_same_rows, run_sql
from tickgrid import schemas
from tickgrid.crosscheck import load_sql
from tickgrid.sources.inputs import InputTables
from tickgrid.streaming import queries
from tickgrid.streaming.aggregates import PriceBoard, WeeklyMeans
from tickgrid.streaming.inbox import Inbox
from tickgrid.streaming.ingest import StationUpsert, TickDeduplication
from tickgrid.streaming.monitors import JumpAlerts, ReportingSessions, SlotBars

STREAMING_QUERIES = [name for name in dir(queries) if name.startswith("stream_")]


def replay_ticks(job, *ticks):
    return queries.replay(
        job, rows.ticks(job.spark, *ticks), col("file_day"), deliveries=len(ticks)
    )


def test_late_tick_merges_sessions_across_week_boundary(spark, tmp_path):
    sessions_df = replay_ticks(
        ReportingSessions(spark, str(tmp_path)),
        ("2024-01-07 20:00+00", "a"),
        ("2024-01-08 02:00+00", "a"),
        ("2024-01-08 05:00:01+00", "a"),
        ("2024-01-07 23:00+00", "a", None, None, None, "2024-02-01"),
    )
    assert rows.to_sorted_tuples(sessions_df) == [
        ("a", "2024-01-07 20:00", "2024-01-08 02:00", 3),
        ("a", "2024-01-08 05:00", "2024-01-08 05:00", 1),
    ]


def test_late_tick_does_not_overwrite_newer_price(spark, tmp_path):
    latest_prices_df = replay_ticks(
        PriceBoard(spark, str(tmp_path)),
        ("2024-01-02 10:00+01", "a", 1.7, 0.0, None),
        ("2024-01-01 10:00+01", "a", 1.1, 1.1, 1.1, "2024-01-05"),
    )
    assert rows.to_sorted_tuples(latest_prices_df, "fuel", "price", "on_offer") == [
        ("diesel", 1.1, True),
        ("e10", 0.0, False),
        ("e5", 1.7, True),
    ]


def test_bars_accept_ticks_up_to_two_days_late_regardless_of_max_event_time(
    spark, tmp_path
):
    job = SlotBars(spark, str(tmp_path))
    bars_df = replay_ticks(
        job,
        ("2024-01-01 10:20+00", "a", 1.5),
        ("2031-01-01 10:00+00", "b", None, None, None, "2024-01-01"),
        ("2024-01-01 10:10+00", "a", 1.7, None, None, "2024-01-03"),
        ("2024-01-01 10:25+00", "a", 1.9, None, None, "2024-01-04"),
        (None, "a", 1.9, None, None, "2024-01-04"),
    )
    assert rows.to_sorted_tuples(bars_df) == [
        ("a", "e5", "2024-01-01 10:00", 2, 1.6, 1.5, 1.7, 1.5)
    ]
    assert rows.to_sorted_tuples(job.set_aside.read(), "tick_id", "reason") == [
        (4, "too late"),
        (5, "missing tick_time"),
    ]


def test_drops_duplicate_arriving_a_year_late_and_quarantines_null_keys(
    spark, tmp_path
):
    job = TickDeduplication(spark, str(tmp_path))
    deduplicated_df = replay_ticks(
        job,
        ("2024-01-01 10:00+01", "a", 1.5, float("nan"), None),
        ("2024-01-01 10:00+01", None, 1.5, None, None),
        ("2024-01-01 10:00+01", "a", 1.5, None, None, "2025-01-01"),
        ("2024-01-01 10:00+01", "a", 1.6, None, None, "2025-01-01"),
    )
    assert rows.to_sorted_tuples(deduplicated_df, "tick_id", "e5", "e10") == [
        (1, 1.5, None),
        (4, 1.6, None),
    ]
    assert rows.to_sorted_tuples(job.quarantine.read(), "tick_id", "reason") == [
        (2, "missing station_uuid")
    ]


def test_alerts_are_unaffected_by_hot_station_splitting_and_batch_boundaries(
    spark, awkward_dir, tmp_path
):
    job = JumpAlerts(spark, str(tmp_path), rows_per_task=50)
    alerts_df = queries.replay(
        job, InputTables(spark, awkward_dir).ticks, col("file_day"), deliveries=3
    )
    assert_same_rows(
        alerts_df.toArrow(),
        run_sql(load_sql("streaming/stream_jump_alerts"), awkward_dir),
    )


def test_stream_joins_lookup_too_large_to_broadcast(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        "tickgrid.operators.skew.fits_broadcast", lambda df, max_bytes: False
    )
    area_prices_df = queries.stream_area_prices(spark, awkward_dir)
    assert_same_rows(
        area_prices_df.toArrow(),
        run_sql(load_sql("streaming/stream_area_prices"), awkward_dir),
    )


def test_running_query_processes_days_as_they_arrive(spark, tmp_path):
    job = StationUpsert(spark, str(tmp_path))
    inbox = Inbox(spark, str(tmp_path / "inbox"), schemas.SNAPSHOTS_SCHEMA)
    staged_days = inbox.stage(
        rows.snapshots(
            spark, {"2024-01-01": "cb", "2024-01-02": "ab", "2024-01-03": "c"}
        ),
        col("snapshot_date"),
    )
    query = job.start(inbox.stream(), processingTime="100 milliseconds")
    try:
        for day in staged_days:
            inbox.release([day])
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows.to_sorted_tuples(job.result(), "short_id", "first_date", "brand") == [
        (0, "2024-01-01", "b on 2024-01-02"),
        (1, "2024-01-01", "c on 2024-01-03"),
        (2, "2024-01-02", "a on 2024-01-02"),
    ]


def get_changed_partitions(table, apply_change):
    partitions_before = table.version().parts
    apply_change()
    return [
        partition
        for partition, paths in table.version().parts.items()
        if paths != partitions_before.get(partition)
    ]


def test_late_tick_rewrites_only_its_week_partition_of_long_session(spark, tmp_path):
    job = ReportingSessions(spark, str(tmp_path))
    timestamps = (
        f"2024-01-{day:02d} {hour:02d}:00+00"
        for day in range(1, 25)
        for hour in range(0, 24, 3)
    )
    job.apply(
        rows.ticks(spark, *((timestamp, "a") for timestamp in timestamps)), "first"
    )
    late_df = rows.ticks(spark, ("2024-01-09 01:00+00", "a"))
    assert get_changed_partitions(
        job.sessions, lambda: job.apply(late_df, "second")
    ) == ["2024-01-08"]
    assert rows.to_sorted_tuples(job.result()) == [
        ("a", "2024-01-01 00:00", "2024-01-24 21:00", 24 * 8 + 1)
    ]


def test_weekly_means_use_no_state_store_and_rewrite_only_affected_weeks(
    spark, tmp_path
):
    job = WeeklyMeans(spark, str(tmp_path))
    prices_df = rows.prices(
        spark, *((f"2024-01-{day:02d} 06:00", 0, 1.0) for day in (1, 2, 8, 15))
    )
    queries.replay(job, prices_df, col("day_hours").cast("date"))
    assert not (tmp_path / "progress" / "state").exists()
    late_df = rows.prices(spark, ("2024-01-03 06:00", 0, 4.0))
    assert get_changed_partitions(job.table, lambda: job.apply(late_df, "late")) == [
        "202401"
    ]
    assert rows.to_sorted_tuples(job.result(), "iso_week", "e5", "e10") == [
        (1, 2.0, None),
        (2, 1.0, None),
        (3, 1.0, None),
    ]


def test_deduplication_compares_only_stored_ticks_with_matching_station_and_timestamp(
    spark, tmp_path
):
    job = TickDeduplication(spark, str(tmp_path))
    job.apply(
        rows.ticks(
            spark,
            *(
                (f"2024-01-01 0{hour}:00+01", uuid)
                for hour in range(9)
                for uuid in "ab"
            ),
        ),
        "first",
    )
    batch_df = rows.ticks(
        spark, ("2024-01-01 03:00+01", "b"), ("2024-01-02 03:00+01", "a"), first_id=100
    )
    assert rows.to_sorted_tuples(job.possible_originals(batch_df), "tick_id") == [(8,)]


def test_batch_ids_do_not_collide_after_checkpoint_reset(spark, tmp_path):
    first_job = StationUpsert(spark, str(tmp_path / "first"))
    second_job = StationUpsert(spark, str(tmp_path / "second"))
    second_job.stations = first_job.stations
    for job, snapshots in (
        (first_job, {"2024-01-01": "b"}),
        (second_job, {"2024-01-02": "a"}),
    ):
        queries.replay(job, rows.snapshots(spark, snapshots), col("snapshot_date"))
    assert rows.to_sorted_tuples(first_job.result(), "short_id", "uuid") == [
        (0, "b"),
        (1, "a"),
    ]
