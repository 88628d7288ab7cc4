"""Queries that exercise the file formats against a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.runtime import run_concurrently, new_scratch_path
from tickgrid.schemas import STATIONS_SCHEMA, WEEKLY_SCHEMA
from tickgrid.sources.archive import restore_landing_folder
from tickgrid.sources.feather import FeatherTable
from tickgrid.sources.inputs import InputTables


def feather_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly prices and stations in the app's Feather format, then read them back and join them."""
    inputs = InputTables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "exchange")
    weekly = FeatherTable(spark, f"{scratch_dir}/weekly", WEEKLY_SCHEMA)
    stations = FeatherTable(spark, f"{scratch_dir}/stations", STATIONS_SCHEMA)
    run_concurrently(
        spark,
        lambda: weekly.replace(inputs.weekly),
        lambda: stations.replace(inputs.stations),
    )
    return weekly.read().join(stations.read(), "short_id", "left")
