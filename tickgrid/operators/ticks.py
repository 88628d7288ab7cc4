"""Key columns, validation and ordering for ticks."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, lit, max_by, min_by, unix_micros, when

from tickgrid.functions.clock import local_day

# Deduplication key: ticks that match on these columns are duplicates of one report.
REPORT_COLUMNS = ("station_uuid", "tick_time", "diesel", "e5", "e10")


def has_required_keys() -> Column:
    """Return whether both ``tick_time`` and ``station_uuid`` are non-null."""
    return col("tick_time").isNotNull() & col("station_uuid").isNotNull()


def missing_key_reason() -> Column:
    """Return a rejection reason naming the missing key, or null if both keys are present."""
    missing_time = col("tick_time").isNull()
    missing_station = col("station_uuid").isNull()
    return when(missing_time, "missing tick_time").when(
        missing_station, "missing station_uuid"
    )


def days_late() -> Column:
    """Return the number of days between a tick's local date and its delivery date."""
    return datediff("file_day", local_day("tick_time"))


def with_sort_key(ticks: DataFrame) -> DataFrame:
    """Add the sort key ``place``, which orders ticks by time and then by id.

    The key is a single exact decimal, because Spark uses hash aggregation for numbers but sort aggregation for structs.
    """
    micros = unix_micros("tick_time").cast("decimal(18,0)")
    return ticks.withColumn("place", micros * lit(Decimal(2**64)) + col("tick_id"))


def first_non_null(price_col: str, value_col: str | None = None) -> Column:
    """Aggregate to the first non-null ``price_col`` ordered by ``place``, or to that tick's ``value_col`` if given."""
    return min_by(
        value_col or price_col, when(col(price_col).isNotNull(), col("place"))
    )


def last_non_null(price_col: str, value_col: str | None = None) -> Column:
    """Aggregate to the last non-null ``price_col`` ordered by ``place``, or to that tick's ``value_col`` if given."""
    return max_by(
        value_col or price_col, when(col(price_col).isNotNull(), col("place"))
    )
