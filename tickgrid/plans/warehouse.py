"""Published tables that the jobs share with each other and with the app."""

import uuid
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tickgrid.functions.clock import day_of, week_total
from tickgrid.operators.activity import newest_slot
from tickgrid.operators.dimension import with_labels
from tickgrid.operators.shuffles import repartition_prices
from tickgrid.runtime import run_concurrently, new_scratch_path
from tickgrid.schemas import (
    AREA_MARKERS_SCHEMA,
    FORECASTS_SCHEMA,
    INT,
    LABELLED_STATIONS_SCHEMA,
    LONG,
    MAP_LEGEND_SCHEMA,
    PRICES_SCHEMA,
    STATION_MARKERS_SCHEMA,
    STATIONS_SCHEMA,
    WEEK_LOOKUP_SCHEMA,
    WEEKLY_SCHEMA,
    build_schema,
)
from tickgrid.sources.feather import FeatherTable
from tickgrid.sources.geojson import MapLayers
from tickgrid.sources.published import (
    CsvLookup,
    ParquetTable,
    Partitioning,
    PublishedTable,
)
from tickgrid.sources.wide import WideTable


class NumberingMismatchError(RuntimeError):
    """Raised when a table's station ids use a different numbering than the station dimension."""


def generate_numbering_id() -> str:
    """Generate a unique id for a new station numbering. Every table that uses the numbering is tagged with it."""
    return uuid.uuid4().hex


class Warehouse:
    """All output tables under one root path. Instances are stateless; every call reads from storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

        by_day = Partitioning("day", day_of())
        self.prices = ParquetTable(
            spark,
            f"{root}/prices",
            PRICES_SCHEMA,
            by_day,
            order=["short_id", "day_hours"],
        )
        self.stations = FeatherTable(
            spark, f"{root}/stations", LABELLED_STATIONS_SCHEMA, order=["short_id"]
        )

        self.wide = WideTable(spark, f"{root}/wide")
        self.stations_365 = FeatherTable(
            spark, f"{root}/stations_365", LABELLED_STATIONS_SCHEMA
        )
        self.stations_30 = FeatherTable(
            spark,
            f"{root}/stations_30",
            build_schema(LABELLED_STATIONS_SCHEMA, active_days=INT),
        )

        # n_rows is the number of price rows aggregated into each mean; it is null for imported weeks.
        by_week = Partitioning("week", week_total())
        self.weekly = FeatherTable(
            spark, f"{root}/weekly", build_schema(WEEKLY_SCHEMA, n_rows=LONG), by_week
        )
        self.week_lookup = CsvLookup(
            spark, f"{root}/week_lookup", WEEK_LOOKUP_SCHEMA, order=[desc("week_total")]
        )
        self.maps = MapLayers(
            spark, f"{root}/maps", STATION_MARKERS_SCHEMA, order=["draw_order"]
        )
        self.area_maps = MapLayers(
            spark, f"{root}/area_maps", AREA_MARKERS_SCHEMA, order=["price", "area"]
        )
        self.map_legends = CsvLookup(
            spark,
            f"{root}/map_legends",
            MAP_LEGEND_SCHEMA,
            order=["fuel", "week_total", "bin"],
        )

        self.forecasts = ParquetTable(
            spark,
            f"{root}/forecasts",
            FORECASTS_SCHEMA,
            Partitioning("day", day_of(), gather=False),
        )

        # The id mapping from the latest renumbering, and the rows that renumberings could not match to a station.
        self.id_changes = ParquetTable(
            spark,
            f"{root}/id_changes",
            build_schema(STATIONS_SCHEMA, old_short_id=LONG),
        )
        self.orphan_prices = ParquetTable(spark, f"{root}/orphan_prices", PRICES_SCHEMA)
        self.orphan_weekly = ParquetTable(
            spark, f"{root}/orphan_weekly", self.weekly.schema
        )

    @classmethod
    def scratch(cls, spark: SparkSession, **tables: DataFrame) -> "Warehouse":
        """Create a warehouse in the shared scratch space, seeded with writable copies of any given tables."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        warehouse.import_tables(**tables)
        return warehouse

    def import_tables(
        self,
        prices: DataFrame | None = None,
        stations: DataFrame | None = None,
        weekly: DataFrame | None = None,
    ) -> None:
        """Import externally built tables so that incremental loads can extend them.

        Their station ids must match ``stations`` if given, or the published dimension otherwise.
        """
        writers = []
        numbering = self.numbering() if stations is None else generate_numbering_id()
        if prices is not None:
            writers.append(
                partial(self.prices.prepare_replacement, repartition_prices(prices))
            )
        if stations is not None:
            writers.append(
                partial(self.stations.prepare_replacement, with_labels(stations))
            )
        if weekly is not None:
            writers.append(
                partial(
                    self.weekly.prepare_replacement,
                    weekly.withColumn("n_rows", lit(None)),
                )
            )
        for publish in run_concurrently(
            self.spark, *(partial(writer, numbering=numbering) for writer in writers)
        ):
            publish()

    def tables(self) -> dict[str, PublishedTable]:
        """Return all output tables, keyed by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, PublishedTable)
        }

    def numbering(self, *dependent_tables: PublishedTable) -> str | None:
        """Return the dimension's numbering id. Raises if any non-empty dependent table uses a different one."""
        numbering = self.stations.version().note.get("numbering")
        for table in dependent_tables:
            version = table.version()
            if version.parts and version.note.get("numbering") != numbering:
                raise NumberingMismatchError(
                    f"{table.folder.uri} and the station dimension are numbered differently; "
                    "repeat the full load, import or renumbering that stopped, or rebuild that table"
                )
        return numbering

    def stations_for(self, *dependent_tables: PublishedTable) -> DataFrame:
        """Read the station dimension after validating that ``dependent_tables`` use the same numbering."""
        self.numbering(*dependent_tables)
        return self.stations.read()

    def newest_slot(self) -> datetime | None:
        """Return the latest ``day_hours``, reading only the latest day's partition."""
        return newest_slot(self.recent_prices(0))

    def recent_prices(self, lookback_days: int) -> DataFrame:
        """Read the latest stored day and the ``lookback_days`` before it, without listing files in older partitions."""
        stored_days = [date.fromisoformat(day) for day in self.prices.version().parts]
        start_date = max(stored_days, default=date.max) - timedelta(days=lookback_days)
        return self.prices_of(day for day in stored_days if day >= start_date)

    def prices_of(self, days: Iterable[date]) -> DataFrame:
        """Read the price partitions for the given days."""
        return self.prices.read(map(str, days))
