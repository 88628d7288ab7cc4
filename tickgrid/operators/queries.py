"""Diagnostic queries that run individual load steps on a directory of input tables.

They call the same operators as the loads and return the intermediate results, to help debug why
a load produced or dropped a row.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col

from tickgrid.functions.clock import local_day, local_minute, local_slot
from tickgrid.functions.text import popup_html
from tickgrid.operators import activity, dimension, markers, resample
from tickgrid.operators.skew import lookup_join
from tickgrid.schemas import FUELS
from tickgrid.sources.inputs import InputTables


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest listing with the first and last date on which it was listed."""
    return dimension.get_latest_listings(InputTables(spark, data_dir).snapshots)


def lookup_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed station with its ID from the stored dimension, or null if unmatched."""
    inputs = InputTables(spark, data_dir)
    matched = dimension.match_listings(inputs.stations, inputs.snapshots)
    return matched.filter("is_listed").select("uuid", "last_date", "short_id")


def station_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display labels of the stored stations."""
    return dimension.with_labels(InputTables(spark, data_dir).stations).select(
        "short_id", "label", "label_block"
    )


def attach_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks of stored stations, with ``short_id`` replacing the UUID and the change flags dropped."""
    inputs = InputTables(spark, data_dir)
    matched = lookup_join(
        inputs.ticks,
        dimension.build_station_id_lookup(inputs.stations),
        ["station_uuid"],
    )
    return matched.select("tick_id", "short_id", "tick_time", *FUELS)


def floor_to_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's date, minute of day and half-hour slot in local time."""
    return InputTables(spark, data_dir).ticks.select(
        "tick_id",
        local_day("tick_time").alias("local_day"),
        local_minute("tick_time").alias("minute_of_day"),
        local_slot("tick_time").alias("day_hours"),
    )


def slot_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's mean and last price per station and local half hour, without filling gaps."""
    return resample.aggregate_slots(InputTables(spark, data_dir).ticks)


def exclude_night_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slots that count towards opening hours: those with a positive price from 04:00 onwards."""
    slots = resample.compute_slot_means(InputTables(spark, data_dir).ticks)
    return slots.filter(resample.is_trading_slot()).select("station_uuid", "day_hours")


def opening_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last trading slot per station-day, including the single-slot days that a load drops."""
    return resample.compute_trading_spans(
        resample.compute_slot_means(InputTables(spark, data_dir).ticks)
    )


def opening_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily opening hours, inferred from when it reported prices."""
    return resample.infer_opening_spans(
        resample.compute_slot_means(InputTables(spark, data_dir).ticks)
    )


def clip_to_opening_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed slots that a full load uses: those of listed stations, within their opening hours."""
    inputs = InputTables(spark, data_dir)
    listed_stations = inputs.snapshots.select(
        col("uuid").alias("station_uuid")
    ).distinct()
    return resample.clip_to_opening_spans(
        resample.aggregate_station_slots(inputs.ticks, listed_stations)
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's last known price as of the end of every slot that has a tick."""
    window = Window.partitionBy("station_uuid").orderBy("day_hours")
    filled_cols = (
        resample.forward_fill_column(f"{fuel}_last", window).alias(fuel)
        for fuel in FUELS
    )
    return slot_aggregates(spark, data_dir).select(
        "station_uuid", "day_hours", *filled_cols
    )


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled prices for every UUID with ticks, whether or not it appears in a station list."""
    return resample.resample_prices(InputTables(spark, data_dir).ticks)


def dense_slot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled prices for all stations on a complete half-hour grid, including night slots."""
    return resample.build_dense_prices(InputTables(spark, data_dir).ticks)


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 365 days of price rows, as read by the wide load."""
    return activity.filter_trailing_days(
        InputTables(spark, data_dir).prices, activity.YEAR_DAYS
    )


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ID's days with prices in the last 30 days, including IDs below the coverage threshold."""
    return activity.count_active_days(
        activity.filter_trailing_days(
            InputTables(spark, data_dir).prices, activity.MONTH_DAYS
        )
    )


def enrich_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all weekly rows with their station's location and name, or nulls if unmatched."""
    inputs = InputTables(spark, data_dir)
    return markers.with_station_locations(inputs.weekly, inputs.stations)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly rows, across all weeks, that are complete enough to plot on a map."""
    inputs = InputTables(spark, data_dir)
    return markers.filter_complete_rows(inputs.weekly, inputs.stations)


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the colour scale bounds per fuel and week, including weeks that are not sampled."""
    return markers.compute_scale_bounds(
        markers.build_map_points(
            markers.with_week_keys(complete_cases(spark, data_dir))
        )
    )


def popup_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTML popup and name tooltip for every station on the maps."""
    inputs = InputTables(spark, data_dir)
    map_df = markers.build_map_rows(inputs.weekly, inputs.stations)
    popup = popup_html(map_df.schema, markers.POPUP_FIELDS)
    tooltip = popup_html(map_df.schema, {"Name": "display_name"})
    return map_df.select(
        "week_total", "short_id", popup.alias("popup"), tooltip.alias("tooltip")
    )
