"""Entry points that run the batch jobs on a directory of input tables.

Each function uses a new warehouse in the shared scratch space, never modifies its input, and
returns the job's main output as read back from storage.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickgrid.functions.clock import ALL_DAYS, DayRange
from tickgrid.operators import markers
from tickgrid.operators.activity import (
    MONTH_DAYS,
    YEAR_DAYS,
    newest_slot,
    filter_trailing_days,
)
from tickgrid.operators.dimension import build_dimension, with_labels
from tickgrid.operators.shuffles import repartition_prices
from tickgrid.operators.ticks import days_late
from tickgrid.plans import maintenance, renumbering
from tickgrid.plans.warehouse import Warehouse
from tickgrid.runtime import new_scratch_path
from tickgrid.schemas import STATIONS_SCHEMA, WEEKLY_SCHEMA
from tickgrid.sources.archive import restore_landing_folder
from tickgrid.sources.inputs import InputTables


def _create_scratch_warehouse(inputs: InputTables) -> Warehouse:
    return Warehouse.scratch(
        inputs.spark,
        prices=inputs.prices,
        stations=inputs.stations,
        weekly=inputs.weekly,
    )


def daily_full_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension for a full load: ids, latest attributes and labels."""
    warehouse = Warehouse.scratch(spark)
    warehouse.stations.replace(
        with_labels(build_dimension(InputTables(spark, data_dir).snapshots))
    )
    return warehouse.stations.read()


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map input: complete weekly prices for the sampled weeks, with station name and coordinates."""
    inputs = InputTables(spark, data_dir)
    return markers.build_map_rows(inputs.weekly, inputs.stations)


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's marker colour and draw order on each map."""
    markers_df = markers.build_markers(map_rows(spark, data_dir))
    return markers_df.select(
        *markers.MAP_KEY,
        "short_id",
        "latitude",
        "longitude",
        "price",
        "bin",
        "colour",
        "draw_order"
    )


def map_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the colour legend for each map."""
    return markers.build_legend(markers.build_markers(map_rows(spark, data_dir)))


def history_renumbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the history to full-load station ids and return each station's old id, new id and control totals."""
    inputs = InputTables(spark, data_dir)
    warehouse = _create_scratch_warehouse(inputs)
    renumbering.renumber(inputs.snapshots, warehouse)
    return renumbering.compute_control_totals(warehouse)


def price_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the price history to one partition per day and one row per station and slot."""
    return maintenance.compact(
        InputTables(spark, data_dir).prices, new_scratch_path(spark, "compact")
    ).read()


def late_tick_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving ticks into a table built from on-time ticks and return the affected station-days."""
    ticks = InputTables(spark, data_dir).ticks
    prices = maintenance.RepairablePrices(spark, new_scratch_path(spark, "repair"))
    prices.build(ticks.filter(days_late() <= 0))
    return prices.repair(ticks.filter(days_late() > 0), ticks)
