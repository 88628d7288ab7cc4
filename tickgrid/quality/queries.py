"""Entry points that run the data quality checks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tickgrid.quality import deliveries, opening_hours, store, ticks
from tickgrid.runtime import new_scratch_path
from tickgrid.sources.archive import build_archive_inventory
from tickgrid.sources.inputs import InputTables
from tickgrid.sources.published import ParquetTable


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing days, empty files and header drift in the archived landing folder."""
    inputs = InputTables(spark, data_dir)
    return deliveries.audit_deliveries(
        build_archive_inventory(inputs.feed_files, inputs.feed_lines)
    )


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in each daily price file."""
    return ticks.count_tick_issues(InputTables(spark, data_dir).ticks)


def unmatched_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the full rows of ticks that a single-day load would drop, and read back their keys and reasons."""
    inputs = InputTables(spark, data_dir)
    unmatched = ticks.unlisted(inputs.ticks, inputs.snapshots, inputs.stations)
    quarantine = ParquetTable(
        spark, new_scratch_path(spark, "unmatched"), unmatched.schema
    )
    quarantine.replace(unmatched)
    return quarantine.read().select(
        "tick_id", "file_day", "station_uuid", "reason", "short_id"
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely mistyped prices: those above twice or below half the station's daily median."""
    return ticks.find_price_outliers(InputTables(spark, data_dir).ticks)


def declared_hours_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks that each station reports outside its declared opening hours."""
    inputs = InputTables(spark, data_dir)
    return opening_hours.count_ticks_outside_hours(inputs.snapshots, inputs.ticks)


def price_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored price table by day for missing days, duplicate keys, missing slots and unknown station ids."""
    inputs = InputTables(spark, data_dir)
    return store.audit_prices(inputs.prices, inputs.stations)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a station has no stored prices, including ongoing gaps."""
    return store.gaps(InputTables(spark, data_dir).prices)


def reconcile_store_with_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between stored prices and the means of the raw ticks."""
    inputs = InputTables(spark, data_dir)
    return store.reconcile_prices(inputs.prices, inputs.stations, inputs.ticks)
