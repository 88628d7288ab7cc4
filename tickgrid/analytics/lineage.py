"""Continuous price histories for stations that are re-registered under a new uuid."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from tickgrid.functions.clock import DayRange, iso_week_range, week_total
from tickgrid.operators.fuels import nullify_nan_prices
from tickgrid.operators.weeks import weekly_means
from tickgrid.runtime import materialize


def extend_weekly_prices(weekly: DataFrame, prices: DataFrame) -> DataFrame:
    """Append the weekly means of ``prices`` for all weeks after the latest stored week. Older prices are not read."""
    latest_week = weekly.agg(F.max(week_total())).first()[0]
    incremental_range = DayRange(
        iso_week_range(*divmod(latest_week, 100)).end if latest_week else date.min
    )
    return nullify_nan_prices(weekly).unionByName(
        weekly_means(prices.filter(incremental_range.holds_slot()))
    )


def resolve_ancestors(successions: DataFrame) -> DataFrame:
    """Return one row per ``uuid`` and ancestor (``source_uuid``), with the number of ``hops`` between them.

    Computes the transitive closure by path doubling: each iteration doubles the resolved depth.
    """
    edges = successions.select("new_uuid", "old_uuid", lit(1)).toDF(
        "uuid", "source_uuid", "hops"
    )
    closure, depth = materialize(edges), 1
    while True:
        frontier = closure.filter(col("hops") == depth).toDF("heir", "uuid", "reach")
        new_paths = frontier.join(closure, "uuid").select(
            "heir", "source_uuid", (col("hops") + depth).alias("hops")
        )
        new_paths = materialize(new_paths)
        if new_paths.isEmpty():
            return closure
        closure = closure.union(new_paths)
        depth = 2 * depth


def backfill_from_predecessors(
    weekly: DataFrame, stations: DataFrame, successions: DataFrame
) -> DataFrame:
    """Return each station's weekly prices, backfilling each missing week from the nearest predecessor that has it."""
    station_ids = stations.select("short_id", "uuid")
    week_keys = ["iso_year", "iso_week"]
    lineage = (
        station_ids.select("uuid", "uuid", lit(0))
        .toDF("uuid", "source_uuid", "hops")
        .union(resolve_ancestors(successions))
    )
    source_prices = weekly.join(
        station_ids.withColumnRenamed("uuid", "source_uuid"), "short_id"
    ).drop("short_id")
    nearest = min_by(
        struct("e10", "e5", "diesel", "source_uuid", "hops"), "hops"
    ).alias("nearest")
    candidates = station_ids.join(lineage, "uuid").join(source_prices, "source_uuid")
    return (
        candidates.groupBy("short_id", "uuid", *week_keys)
        .agg(nearest)
        .select("short_id", "uuid", *week_keys, "nearest.*")
    )
