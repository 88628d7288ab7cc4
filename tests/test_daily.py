from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import rows
from tickgrid.operators.resample import TimeGrid, aggregate_slots, resample_prices

JANUARY = {day: date(2024, 1, day) for day in range(1, 20)}

TICKS = [
    ("2024-01-01 03:10+01", "a", 1.90, 1.84, 1.80),
    ("2024-01-01 06:05+01", "a", 1.80, None, 1.70),
    ("2024-01-01 06:20+01", "a", 1.70, None, float("nan")),
    ("2024-01-01 07:40+01", "a", 1.60, 1.54, 0.0),
    ("2024-01-01 08:30+01", "a", 1.62, 1.56, 1.50),
    ("2024-01-01 10:01+01", "b", 1.80, 1.74, 1.70),
    ("2024-01-01 10:29+01", "b", 1.82, 1.76, 1.72),
    ("2024-01-01 11:00+01", "x", 1.80, 1.74, 1.70),
    ("2024-01-01 12:00+01", "x", 1.80, 1.74, 1.70),
    ("2024-01-01 22:00+01", "a", 0.0, 0.0, 0.0),
    ("2024-01-02 04:00+01", "a", None, 1.60, 1.52),
    ("2024-01-02 04:45+01", "a", 1.68, 1.62, 1.54),
]
FIRST_DAY_PRICES = [
    (
        "2024-01-01 06:00",
        0,
        1.75,
        1.54,
        1.70,
    ),  # Slot mean; e10 is backfilled from 07:30, ignoring the overnight tick
    (
        "2024-01-01 06:30",
        0,
        1.70,
        1.54,
        1.70,
    ),  # Gaps are forward-filled with the last price, not the mean
    ("2024-01-01 07:00", 0, 1.70, 1.54, 1.70),
    ("2024-01-01 07:30", 0, 1.60, 1.54, 0.0),
    (
        "2024-01-01 08:00",
        0,
        1.60,
        1.54,
        0.0,
    ),  # Zero is forward-filled like any other price
    (
        "2024-01-01 08:30",
        0,
        1.62,
        1.56,
        1.50,
    ),  # The all-zero tick at 22:00 does not extend the series
]


@pytest.mark.parametrize(
    ("first_id", "second"), [(1, "00"), (2**45 - 2, "00"), (-3, "00"), (1, "00.5")]
)
def test_last_price_is_ordered_by_timestamp_then_tick_id_for_any_id_range(
    spark, first_id, second
):
    tick_rows = [
        (f"2023-10-29 02:05:{second}+01", "a", 1.1, 1.1, None),
        (f"2023-10-29 02:05:{second}+01", "a", 1.0, None, None),
        ("2023-10-29 02:25:00+02", "a", 1.9, 1.9, 1.9),
    ]
    slots = aggregate_slots(rows.ticks(spark, *tick_rows, first_id=first_id))
    assert rows.to_sorted_tuples(slots, "e5_last", "e10_last", "diesel_last") == [
        (1.0, 1.1, 1.9)
    ]


def test_resample_supports_custom_timezone_slot_length_and_opening_hour(spark):
    ticks = rows.ticks(
        spark,
        ("2024-01-01 01:50+09", "a", 1.0, None, None),
        ("2024-01-01 03:10+09", "a", 2.0, None, None),
    )
    hourly = resample_prices(
        ticks, grid=TimeGrid("Asia/Tokyo", timedelta(hours=1), opening_hour=0)
    )
    assert rows.to_sorted_tuples(hourly, "day_hours", "e5") == [
        ("2024-01-01 01:00", 1.0),
        ("2024-01-01 02:00", 1.0),
        ("2024-01-01 03:00", 2.0),
    ]
