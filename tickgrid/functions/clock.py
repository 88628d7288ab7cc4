"""Helpers for local time, half-hour slots and ISO weeks.

Price reports are timestamped with absolute instants, while the price table uses local wall-clock
time. Nothing in this module depends on the session time zone.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    extract,
    floor,
    format_string,
    from_utc_timestamp,
    hour,
    least,
    lit,
    make_date,
    minute,
    pmod,
    sequence,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    weekday,
    weekofyear,
    when,
)

LOCAL_ZONE = "Europe/Berlin"
SLOT_DURATION = timedelta(minutes=30)
DAY = timedelta(days=1)
MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MAX_WEEK_NUMBER = 52


def local_today() -> date:
    """Return today's date in the stations' time zone."""
    return datetime.now(ZoneInfo(LOCAL_ZONE)).date()


def local_seconds(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to wall-clock seconds since 1970-01-01 00:00 local time."""
    return unix_seconds(from_utc_timestamp(timestamp, zone))


def local_day(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the local date of a timestamp."""
    return date_from_unix_date(
        floor(local_seconds(timestamp, zone) / SECONDS_PER_DAY).cast("int")
    )


def local_minute(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to wall-clock minutes since local midnight."""
    return pmod(floor(local_seconds(timestamp, zone) / 60), MINUTES_PER_DAY).cast("int")


def local_slot(
    timestamp: Column | str,
    zone: str = LOCAL_ZONE,
    slot_duration: timedelta = SLOT_DURATION,
) -> Column:
    """Floor a timestamp to its local slot start. Both occurrences of a repeated DST hour map to the same slots."""
    slot_index = floor(local_seconds(timestamp, zone) / slot_duration.total_seconds())
    return timestamp_ntz_lit(date(1970, 1, 1)) + lit(slot_duration) * slot_index


def local_midnight(day: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the UTC timestamp at which a local date begins."""
    seconds = unix_date(day).cast("long") * SECONDS_PER_DAY
    return to_utc_timestamp(timestamp_seconds(seconds), zone)


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_of(slot_col: str = "day_hours") -> Column:
    """Return the date of a wall-clock timestamp column."""
    return col(slot_col).cast("date")


def minute_of_day(slot_col: Column | str = "day_hours") -> Column:
    """Return the minutes since midnight for a wall-clock timestamp."""
    return hour(slot_col) * 60 + minute(slot_col)


def slots_between(
    start: Column, end: Column, slot_duration: timedelta = SLOT_DURATION
) -> Column:
    """Return the number of slots from ``start`` to ``end``, both wall-clock timestamps."""
    return floor((end - start).cast("long") / slot_duration.total_seconds()).cast("int")


def date_sequence(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive. A reversed range gives null, not a descending sequence."""
    return when(start <= end, sequence(start, end))


class DayRange(NamedTuple):
    """A half-open date range ``[start, end)``. An omitted bound leaves that side unbounded.

    Its predicates compare an untransformed column with constants, so Parquet scans can skip files via pushdown.
    """

    start: date = date.min
    end: date = date.max

    def days(self) -> list[date]:
        """Return all dates in the range, or an empty list if it ends before it starts."""
        return [self.start + n * DAY for n in range((self.end - self.start).days)]

    def holds_day(self, day: str) -> Column:
        """Check whether a date column is within the range."""
        return self._holds(day, lambda bound: bound)

    def holds_slot(self, slot_col: str = "day_hours") -> Column:
        """Check whether a wall-clock timestamp column is within the range."""
        return self._holds(slot_col, lambda bound: bound.cast("timestamp_ntz"))

    def holds_instant(self, timestamp_col: str = "tick_time") -> Column:
        """Check whether the local date of a timestamp column is within the range."""
        return self._holds(timestamp_col, local_midnight)

    def _holds(
        self, col_name: str, convert_bound: Callable[[Column], Column]
    ) -> Column:
        start, end = (
            convert_bound(lit(bound.isoformat()).cast("date")) for bound in self
        )
        return (col(col_name) >= start) & (col(col_name) < end)


ALL_DAYS = DayRange()


def iso_week_range(year: int, week: int) -> DayRange:
    """Return the date range of an ISO week. Week 52 also covers week 53."""
    next_week = (year + 1, 1) if week == MAX_WEEK_NUMBER else (year, week + 1)
    return DayRange(
        date.fromisocalendar(year, week, 1), date.fromisocalendar(*next_week, 1)
    )


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def iso_year(day: Column) -> Column:
    """Return the ISO week-numbering year of a date."""
    return extract(lit("YEAROFWEEK"), day)


def capped_iso_week(day: Column) -> Column:
    """Return the ISO week capped at 52, so that every year has the same number of weeks."""
    return least(weekofyear(day), lit(MAX_WEEK_NUMBER))


def week_total(year_col: str = "iso_year", week_col: str = "iso_week") -> Column:
    """Build a sortable week key such as 202107."""
    return col(year_col) * 100 + col(week_col)


def week_number(year_col: str = "iso_year", week_col: str = "iso_week") -> Column:
    """Return a sequential index of capped ISO weeks, with exactly 52 weeks per year."""
    return col(year_col) * MAX_WEEK_NUMBER + col(week_col)


def week_string(year_col: str = "iso_year", week_col: str = "iso_week") -> Column:
    """Format a week label such as ``W07/2021``."""
    return format_string("W%02d/%d", week_col, year_col)


def iso_week_start(year_col: str = "iso_year", week_col: str = "iso_week") -> Column:
    """Return the Monday of an ISO week, using the fact that 4 January is always in week 1."""
    january_4 = make_date(year_col, lit(1), lit(4))
    return date_add(january_4, (col(week_col) - 1) * 7 - weekday(january_4))
