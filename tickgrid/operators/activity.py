"""Trailing windows over the price table and filters for the stations active in them.

Windows end at the latest stored slot rather than the current time, so reruns are deterministic.
"""

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tickgrid.functions.clock import day_of, timestamp_ntz_lit
from tickgrid.runtime import materialize

YEAR_DAYS = 365
MONTH_DAYS = 30
MIN_COVERAGE = Fraction(2, 3)


def newest_slot(prices: DataFrame) -> datetime | None:
    """Return the latest ``day_hours``, or None for an empty table."""
    return prices.agg(F.max("day_hours")).first()[0]


def filter_trailing_days(
    prices: DataFrame, days: int, latest_slot: datetime | None = None
) -> DataFrame:
    """Keep rows at most ``days`` days older than the latest slot; pass ``latest_slot`` if it is already known.

    The lower bound is a literal, so predicate pushdown lets the scan skip older files.
    """
    latest_slot = latest_slot or newest_slot(prices)
    if latest_slot is None:
        return prices
    return prices.filter(
        col("day_hours") >= timestamp_ntz_lit(latest_slot - timedelta(days=days))
    )


def filter_stations_with_prices(stations: DataFrame, prices: DataFrame) -> DataFrame:
    """Keep stations that have at least one row in ``prices``."""
    return stations.join(prices.select("short_id").distinct(), "short_id", "left_semi")


def count_active_days(prices: DataFrame) -> DataFrame:
    """Return ``active_days``, the number of distinct dates with a row, per ``short_id``."""
    return prices.groupBy("short_id").agg(
        count_distinct(day_of()).cast("int").alias("active_days")
    )


def filter_stations_by_coverage(
    stations: DataFrame, prices: DataFrame, min_coverage: Fraction = MIN_COVERAGE
) -> DataFrame:
    """Keep stations whose active days are at least ``min_coverage`` times the maximum across all stations."""
    active_days = materialize(count_active_days(prices))
    max_active_days = active_days.agg(F.max("active_days")).scalar()
    covered = active_days.filter(
        col("active_days") * min_coverage.denominator
        >= max_active_days * min_coverage.numerator
    )
    return stations.join(covered, "short_id")
