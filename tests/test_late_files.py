"""Check that a day whose station snapshot arrives after its ticks is loaded exactly once, however it is ingested."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests import rows
from tickgrid import schemas
from tickgrid.operators import queries as steps
from tickgrid.streaming.inbox import Inbox
from tickgrid.streaming.ingest import DailyIngest

DAYS = ["2024-01-01", "2024-01-02", "2024-01-03"]


def slots(days):
    return [(f"{day} {time}",) for day in days for time in ("06:00", "06:30")]


def ticks(spark, days):
    return rows.ticks(spark, *((f"{slot}+01", "a", 1.5) for (slot,) in slots(days)))


def lists(spark, days):
    return rows.snapshots(spark, dict.fromkeys(days, "a"))


def test_stream_loads_each_day_once_after_late_snapshot_arrives(
    spark, warehouse, tmp_path
):
    tick_inbox = Inbox(spark, str(tmp_path / "ticks"), schemas.TICKS_SCHEMA)
    snapshot_inbox = Inbox(spark, str(tmp_path / "lists"), schemas.SNAPSHOTS_SCHEMA)
    first_snapshot, late_snapshot, third_snapshot = snapshot_inbox.stage(
        lists(spark, DAYS), col("snapshot_date")
    )
    snapshot_inbox.release([first_snapshot, third_snapshot])
    tick_inbox.release(tick_inbox.stage(ticks(spark, DAYS), col("file_day")))

    job = DailyIngest(warehouse, snapshot_inbox)
    with pytest.raises(
        StreamingQueryException, match="no station list .* for 2024-01-02"
    ):
        job.drain(tick_inbox.stream())
    assert warehouse.prices.version().number == warehouse.stations.version().number == 0

    snapshot_inbox.release([late_snapshot])
    job.drain(tick_inbox.stream())
    assert rows.to_sorted_tuples(job.result(), "day_hours") == slots(DAYS)


def test_load_excludes_slots_of_stations_missing_from_snapshots(spark, run):
    ticks_df = rows.ticks(
        spark,
        *((f"{slot}+01", uuid, 1.5) for (slot,) in slots(DAYS[:1]) for uuid in "ax"),
    )
    result = run(
        steps.clip_to_opening_span,
        "station_uuid",
        price_ticks=ticks_df,
        station_snapshots=lists(spark, DAYS),
    )
    assert result == [("a",), ("a",)]
