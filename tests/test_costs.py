"""Check that jobs over full tick and price tables limit shuffle volume and never buffer a whole file in one task."""

import pytest
from pyarrow import parquet
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
)

from tests import rows
from tests.compare import assert_same_rows, list_local_files
from tests.costs import (
    measure_job_metrics,
    snapshots_from_ticks,
    generate_prices,
    generate_ticks,
)
from tickgrid.analytics import patterns
from tickgrid.analytics.competition import compute_price_correlations
from tickgrid.analytics.ticks import build_price_intervals
from tickgrid.functions.clock import ALL_DAYS
from tickgrid.models.gaps import impute_weekly_prices
from tickgrid.operators import resample
from tickgrid.operators.shuffles import (
    StationCodes,
    repartition_by_day,
    count_rows_per_day,
)
from tickgrid.operators.skew import lookup_join
from tickgrid.plans import maintenance
from tickgrid.quality.store import audit_prices
from tickgrid.runtime import bind_to_session, clone_session
from tickgrid.sources.inputs import InputTables
from tickgrid.sources.wide import WideTable
from tickgrid.streaming.inbox import Inbox
from tickgrid.streaming.ingest import DailyIngest, TickDeduplication
from tickgrid.streaming.monitors import JumpAlerts, ReportingSessions, SlotBars

N_ROWS = 48_000


@pytest.fixture(scope="module")
def ticks(spark):
    return generate_ticks(spark, N_ROWS)


@pytest.fixture(scope="module")
def prices(spark):
    return generate_prices(spark, N_ROWS)


def test_staging_does_not_shuffle_or_modify_session_config(spark, ticks, tmp_path):
    inbox = Inbox(spark, str(tmp_path), ticks.schema)
    original_conf = spark.conf.getAll
    mixed_days = date_add("file_day", (col("tick_id") % 70).cast("int"))
    assert (
        measure_job_metrics(
            spark, lambda: inbox.release(inbox.stage(ticks, mixed_days))
        ).shuffled_rows
        == 0
    )
    assert (len(inbox.days()), inbox.read(ALL_DAYS).count()) == (71, N_ROWS)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_station_codes_round_trip_uuids_and_detect_hot_keys(spark, broadcast_bytes):
    ticks_df = rows.ticks(
        spark, *(("2024-01-01 10:00+01", uuid) for uuid in ("a", "a", "A", "", None))
    )
    codes = StationCodes.of(ticks_df, rows_per_task=1, broadcast_bytes=broadcast_bytes)
    salted_df = codes.encode(ticks_df).withColumn("cut", codes.if_hot(col("tick_id")))
    assert rows.to_sorted_tuples(codes.decode(salted_df), "station_uuid", "cut") == [
        ("", None),
        ("A", None),
        ("a", 1),
        ("a", 2),
        (None, None),
    ]


def test_repartition_splits_large_day_evenly_and_keeps_small_day_in_one_partition(
    spark,
):
    day = date_from_unix_date((col("id") < 100).cast("int"))
    df = spark.range(2_000_000)
    repartitioned_df = repartition_by_day(df, day, count_rows_per_day(df, day), "id")
    partition_sizes = rows.to_sorted_tuples(
        repartitioned_df.groupBy(day, spark_partition_id()).count()
    )
    assert (
        sum(n for _, _, n in partition_sizes) == 2_000_000
        and max(n for _, _, n in partition_sizes) < 600_000
    )
    assert [n for date, _, n in partition_sizes if date == "1970-01-02"] == [100]


def test_slot_bars_for_new_days_shuffle_compact_rows_once(spark, ticks, tmp_path):
    job = SlotBars(spark, str(tmp_path))
    metrics = measure_job_metrics(spark, lambda: job.apply(job.prepare(ticks), "first"))
    assert metrics.shuffled_rows < 1.1 * N_ROWS and metrics.shuffled_bytes < 35 * N_ROWS
    assert job.result().count() == 3 * N_ROWS


def test_deduplication_shuffles_compact_rows_once(spark, ticks, tmp_path):
    job = TickDeduplication(spark, str(tmp_path))
    metrics = measure_job_metrics(spark, lambda: job.apply(ticks, "first"))
    assert metrics.shuffled_rows < 1.1 * N_ROWS and metrics.shuffled_bytes < 35 * N_ROWS
    assert job.result().count() == N_ROWS


def test_wide_table_preaggregates_hot_cell_before_shuffle(spark, tmp_path):
    duplicates = rows.prices(
        spark, ("2024-01-01 06:00", -3, 1.0), ("2024-01-01 06:00", -3, 2.0)
    ).join(spark.range(110_000))
    skewed_df = duplicates.drop("id").union(
        rows.prices(spark, ("2024-01-01 06:00", -2, 1.25))
    )
    wide_table = WideTable(spark, str(tmp_path))
    assert (
        measure_job_metrics(spark, lambda: wide_table.replace(skewed_df)).shuffled_rows
        < 1000
    )
    assert rows.to_sorted_tuples(wide_table.cells(), "column_name", "price") == [
        ("e5_-2", 1.25),
        ("e5_-3", 1.5),
    ]


def test_imputation_shuffles_weekly_rows_before_replicating_them_per_fold(spark):
    weeks = [
        (station, 2021, week, 1.5) for station in range(500) for week in range(1, 11)
    ]
    assert measure_job_metrics(
        spark, lambda: impute_weekly_prices(rows.weekly(spark, *weeks))
    ).shuffled_rows < 8 * len(weeks)


def test_repair_shuffles_unchanged_rows_only_on_write(spark, ticks, tmp_path):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    table = maintenance.RepairablePrices(session, str(tmp_path))
    ticks_df = bind_to_session(session, ticks)
    table.build(ticks_df)
    late_df = ticks_df.filter(col("tick_id") % 24_000 == 12_000)
    assert (
        measure_job_metrics(
            spark, lambda: table.repair(late_df, ticks_df)
        ).shuffled_rows
        < N_ROWS
    )


def test_repair_distinguishes_days_that_are_months_apart(spark, tmp_path):
    days = ["2024-01-01", "2024-03-04", "2024-03-05"]
    on_time = [
        (f"{day} {time}+01", uuid, 1.5)
        for day in days
        for uuid in "abc"
        for time in ("06:00", "06:30")
    ]
    late = [
        (f"{day} 07:00+01", uuid, 1.7, None, None, "2024-04-01")
        for day, uuid in zip(days, "abc")
    ]
    table = maintenance.RepairablePrices(spark, str(tmp_path))
    table.build(rows.ticks(spark, *on_time))
    repaired_df = table.repair(
        rows.ticks(spark, *late), rows.ticks(spark, *on_time, *late)
    )
    slots = {"06:00": False, "06:30": False, "07:00": True}
    assert rows.to_sorted_tuples(
        repaired_df, "station_uuid", "day_hours", "is_new"
    ) == [
        (uuid, f"{day} {time}", is_new)
        for day, uuid in zip(days, "abc")
        for time, is_new in slots.items()
    ]


def test_salting_hot_stations_does_not_change_slot_aggregates(spark, awkward_dir):
    ticks_df = InputTables(spark, awkward_dir).ticks
    codes = StationCodes.of(ticks_df, rows_per_task=200)
    assert codes.hot
    salted_slots = codes.decode(resample.aggregate_slots(ticks_df, codes=codes))
    assert_same_rows(
        salted_slots.toArrow(), resample.aggregate_slots(ticks_df).toArrow()
    )


def test_daily_ingest_does_not_shuffle_uuids_or_partial_aggregates(
    spark, ticks, warehouse, tmp_path
):
    snapshots = snapshots_from_ticks(ticks)
    snapshot_inbox = Inbox(spark, str(tmp_path / "lists"), snapshots.schema)
    snapshot_inbox.release(snapshot_inbox.stage(snapshots, col("snapshot_date")))
    job = DailyIngest(warehouse, snapshot_inbox)
    assert (
        measure_job_metrics(
            spark, lambda: job.apply(job.prepare(ticks), "first")
        ).shuffled_bytes
        < 75 * N_ROWS
    )
    assert job.result().count() == 500 * 2 * 40


def test_correlations_avoid_shuffling_one_row_per_pair_and_slot(spark, prices):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    stations = rows.stations(
        session, *((48 + n // 4 / 10, 10 + n % 4 / 100) for n in range(240))
    )
    metrics = measure_job_metrics(
        spark,
        lambda: compute_price_correlations(bind_to_session(session, prices), stations),
    )
    assert (
        metrics.shuffled_rows < 2.3 * N_ROWS and metrics.largest_held_scan < N_ROWS / 50
    )


def test_price_intervals_shuffle_compact_rows_once(spark, ticks):
    metrics = measure_job_metrics(spark, lambda: build_price_intervals(ticks))
    assert metrics.shuffled_rows < 1.1 * N_ROWS and metrics.shuffled_bytes < 35 * N_ROWS


def test_alerts_shuffle_compact_rows_once(spark, ticks, tmp_path):
    job = JumpAlerts(spark, str(tmp_path))
    metrics = measure_job_metrics(spark, lambda: job.apply(job.prepare(ticks), "first"))
    assert metrics.shuffled_rows < 1.1 * N_ROWS and metrics.shuffled_bytes < 30 * N_ROWS
    assert job.accepted.read().filter(col("e5.tick_id") >= N_ROWS - 500).count() == 500


def test_large_daily_file_is_streamed_in_many_small_tasks(
    spark, ticks, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickgrid.streaming.inbox.BYTES_PER_TASK", 32 << 10)
    inbox = Inbox(spark, str(tmp_path / "inbox"), ticks.schema)
    partition_sizes = []
    inbox.release(inbox.stage(ticks, lit("2024-01-01").cast("date")))

    def record_partition_sizes(batch_df, _):
        partition_sizes.extend(
            n for _, n in batch_df.groupBy(spark_partition_id()).count().collect()
        )

    writer = (
        inbox.stream()
        .writeStream.foreachBatch(record_partition_sizes)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) < N_ROWS / 4


def test_audit_shuffles_once_without_buffering_scanned_rows(spark, prices):
    metrics = measure_job_metrics(
        spark, lambda: audit_prices(prices, rows.stations(spark, (None, None)))
    )
    assert metrics.shuffled_rows < 1.1 * N_ROWS and metrics.largest_held_scan == 0


def test_sessionizing_sparse_ticks_shuffles_once(spark, ticks, tmp_path):
    every_two_hours = timestamp_seconds(1_704_063_600 + floor(col("tick_id") * 14.4))
    job = ReportingSessions(spark, str(tmp_path))
    sparse_df = ticks.withColumn("tick_time", every_two_hours)
    assert (
        measure_job_metrics(
            spark, lambda: job.apply(job.prepare(sparse_df), "first")
        ).shuffled_rows
        < 1.1 * N_ROWS
    )
    assert rows.to_sorted_tuples(job.result(), "n_ticks") == [(96,)] * 500


def test_compaction_merges_and_writes_with_one_shuffle(spark, prices, tmp_path):
    assert (
        measure_job_metrics(
            spark, lambda: maintenance.compact(prices, str(tmp_path)).read()
        ).shuffled_rows
        < 1.1 * N_ROWS
    )


@pytest.mark.parametrize(
    "pattern", [patterns.cheapest_half_hour, patterns.half_hour_profile]
)
def test_daily_patterns_do_not_buffer_rows_before_shuffle(spark, prices, pattern):
    assert measure_job_metrics(spark, lambda: pattern(prices)).largest_held_scan == 0


def test_large_lookup_join_scales_partitions_with_fact_table_size(
    spark, ticks, monkeypatch
):
    monkeypatch.setattr("tickgrid.operators.skew.USUAL_SHARE", N_ROWS // 24)
    joined_df = lookup_join(
        ticks,
        ticks.groupBy("station_uuid").count(),
        ["station_uuid"],
        broadcast_bytes=0,
    )
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) < N_ROWS / 10


def test_large_day_from_one_partition_is_sorted_and_written_by_multiple_tasks(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tickgrid.operators.skew.USUAL_SHARE", N_ROWS)
    single_day_df = (
        generate_prices(spark, 25 * N_ROWS)
        .filter(dayofmonth("day_hours") == 1)
        .coalesce(1)
    )
    warehouse.import_tables(prices=single_day_df)
    files = [
        parquet.ParquetFile(file).read(["short_id", "day_hours"])
        for file in list_local_files(warehouse.prices)
    ]
    assert sum(map(len, files)) == 6 * N_ROWS and max(map(len, files)) < 2 * N_ROWS
    assert all(
        file == file.sort_by([(name, "ascending") for name in file.column_names])
        for file in files
    )


@pytest.mark.parametrize("n_hot", [0, 2])
def test_only_hot_station_slots_are_reshuffled(spark, ticks, n_hot):
    bucket = col("tick_id") % 21
    skewed_df = ticks.withColumn(
        "station_uuid", when(bucket == 0, "flood").when(bucket > 1, col("station_uuid"))
    )
    ids = skewed_df.select(
        "station_uuid", xxhash64("station_uuid").alias("short_id")
    ).distinct()
    codes = StationCodes.of(skewed_df, rows_per_task=1000 if n_hot else N_ROWS)
    assert len(codes.hot) == n_hot
    filled_df = resample.fill_opening_hours(
        resample.aggregate_station_slots(skewed_df, ids, codes=codes)
    )
    assert measure_job_metrics(spark, lambda: filled_df).shuffled_rows < 1.1 * N_ROWS
    assert_same_rows(
        filled_df.toArrow(),
        resample.fill_opening_hours(
            resample.aggregate_station_slots(skewed_df, ids)
        ).toArrow(),
    )


def test_hot_null_key_does_not_drop_stations_with_unencoded_uuids(spark):
    ticks_df = rows.ticks(
        spark,
        *(("2024-01-01 10:00+01", uuid, 1.5) for uuid in ("a", "b", "b", None, None)),
    )
    codes = StationCodes.of(ticks_df, rows_per_task=1, broadcast_bytes=0)
    assert rows.to_sorted_tuples(
        resample.aggregate_slots(ticks_df, codes=codes), "station_uuid", "n_ticks"
    ) == [("a", 1), ("b", 2)]


def test_wide_table_shuffles_few_blocks_and_averages_across_them(
    spark, prices, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickgrid.sources.blocks.HELD_BYTES", 1)
    wide_table = WideTable(spark, str(tmp_path))
    zeros_df = prices.withColumn("e5", lit(0).cast("float"))
    assert (
        measure_job_metrics(
            spark, lambda: wide_table.replace(prices.union(zeros_df))
        ).shuffled_rows
        < N_ROWS / 20
    )
    assert_same_rows(
        wide_table.read().toArrow(),
        prices.withColumn("e5", (col("e5") / 2).cast("float")).toArrow(),
    )


def test_import_shuffles_few_bytes_per_row_and_is_lossless(spark, warehouse):
    edge_cases = rows.prices(
        spark,
        *[("2023-10-29 02:30", -7, float("nan"), None, 0.0)] * 2,
        ("1999-01-01 00:01", 2**62),
    )
    history_df = generate_prices(spark, 5 * N_ROWS).union(edge_cases)
    assert (
        measure_job_metrics(
            spark, lambda: warehouse.import_tables(prices=history_df)
        ).shuffled_bytes
        < 5 * 5 * N_ROWS
    )
    stored_df = warehouse.prices.read()
    assert (
        stored_df.count() == 5 * N_ROWS + 3
        and history_df.exceptAll(stored_df).isEmpty()
    )
