"""Migration of the stored history to the station ids assigned by a full load.

The id mapping is published first, then the history tables, and the dimension last. Each table is
tagged with its numbering id, so after an interruption the jobs refuse to join old ids with new ones,
and the next run rewrites only the tables that have not been migrated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickgrid.functions.prices import nan_to_null
from tickgrid.operators.dimension import (
    build_dimension,
    assign_station_ids,
    with_labels,
)
from tickgrid.operators.skew import lookup_join
from tickgrid.plans.warehouse import Warehouse, generate_numbering_id
from tickgrid.runtime import temporary_steps
from tickgrid.schemas import STATIONS_SCHEMA


def renumber(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Reassign station ids as a full load of ``snapshots`` would, and rewrite the price and weekly tables to match.

    Stored stations that are absent from the snapshots are numbered last. Rows whose id is not in the old
    dimension are moved unchanged to the orphan tables, as they would otherwise be attributed to another station.
    """
    with temporary_steps(warehouse.spark):
        if not _is_renumbering_in_progress(warehouse):
            old_numbering = warehouse.numbering(warehouse.prices, warehouse.weekly)
            id_changes = _renumber_stations(warehouse.stations.read(), snapshots)
            warehouse.id_changes.replace(
                id_changes, old=old_numbering, new=generate_numbering_id()
            )
        id_changes, migration = (
            warehouse.id_changes.read(),
            warehouse.id_changes.version().note,
        )
        id_mapping = (
            id_changes.select("old_short_id", "short_id")
            .dropna()
            .toDF("short_id", "new_id")
        )

        for table, orphan_table, salt_col in (
            (warehouse.prices, warehouse.orphan_prices, "day_hours"),
            (warehouse.weekly, warehouse.orphan_weekly, "iso_week"),
        ):
            metadata = table.version().note
            if metadata.get("numbering") != migration["new"]:
                joined = lookup_join(
                    table.read(), id_mapping, ["short_id"], "left", row_id=salt_col
                )
                orphan_table.append(
                    joined.filter(col("new_id").isNull()),
                    batch_id=f"numbering {migration['old']}",
                )
                remapped = joined.filter(col("new_id").isNotNull()).withColumn(
                    "short_id", col("new_id")
                )
                table.replace(remapped, **{**metadata, "numbering": migration["new"]})

        _clear_derived_tables(warehouse)
        warehouse.stations.replace(with_labels(id_changes), numbering=migration["new"])


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each station's old id, and its row count and e10 sum in both history tables, after a renumbering."""
    stations = warehouse.stations_for(warehouse.prices, warehouse.weekly).select(
        "short_id", "uuid"
    )
    totals = stations.join(
        warehouse.id_changes.read().select("short_id", "old_short_id"),
        "short_id",
        "left",
    )
    for name, table in (("price", warehouse.prices), ("weekly", warehouse.weekly)):
        row_count = count("*").alias(f"n_{name}_rows")
        e10_sum = F.sum(nan_to_null("e10")).alias(f"{name}_e10_sum")
        totals = totals.join(
            table.read().groupBy("short_id").agg(row_count, e10_sum), "short_id", "left"
        )
    count_cols = ["n_price_rows", "n_weekly_rows"]
    sum_cols = ["price_e10_sum", "weekly_e10_sum"]
    return totals.fillna(0, count_cols).select(
        "short_id", "uuid", "old_short_id", *count_cols, *sum_cols
    )


def _is_renumbering_in_progress(warehouse: Warehouse) -> bool:
    """Return whether the price table, which is migrated first, has the target numbering but the dimension does not."""
    target = warehouse.id_changes.version().note.get("new")
    return (
        target is not None
        and warehouse.prices.version().note.get("numbering")
        == target
        != warehouse.numbering()
    )


def _renumber_stations(existing: DataFrame, snapshots: DataFrame) -> DataFrame:
    listed = build_dimension(snapshots).select(*STATIONS_SCHEMA.names)
    unlisted = assign_station_ids(
        existing.join(listed, "uuid", "left_anti").select(*STATIONS_SCHEMA.names),
        listed.count(),
    )
    old_ids = existing.select("uuid", col("short_id").alias("old_short_id"))
    return listed.unionByName(unlisted).join(old_ids, "uuid", "left")


def _clear_derived_tables(warehouse: Warehouse) -> None:
    """Truncate the derived tables that contain old ids. Their jobs rebuild them from the history."""
    for table in (
        warehouse.wide,
        warehouse.stations_365,
        warehouse.stations_30,
        warehouse.maps,
        warehouse.forecasts,
    ):
        if table.version().parts:
            table.replace(table.read([]))
