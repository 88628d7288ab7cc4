"""Maintenance jobs: warehouse cleanup, price store compaction and reprocessing of late-arriving ticks."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    datediff,
    floor,
    lit,
    pmod,
    size,
    when,
)

from tickgrid.functions.clock import DAY, DayRange, day_of, local_day
from tickgrid.functions.prices import nan_to_null
from tickgrid.operators.resample import resample_prices
from tickgrid.operators.shuffles import repartition_by_day, count_rows_per_day
from tickgrid.operators.skew import lookup_join, estimate_task_count
from tickgrid.operators.ticks import has_required_keys
from tickgrid.plans.warehouse import Warehouse
from tickgrid.runtime import materialize, run_concurrently, temporary_steps
from tickgrid.schemas import (
    DATE,
    FLOAT,
    FUELS,
    LONG,
    PRICES_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from tickgrid.sources.published import ParquetTable, Partitioning, PublishedTable

COMPACT_PRICES_SCHEMA = build_schema(
    build_schema(local_day=DATE), PRICES_SCHEMA, n_source_rows=LONG
)
DAY_PRICES_SCHEMA = build_schema(
    station_uuid=STRING, day_hours=TIMESTAMP_NTZ, e5=FLOAT, e10=FLOAT, diesel=FLOAT
)

_STATION_PERIOD_KEY = ["station_uuid", "period"]
_DAYS_PER_PERIOD = 64


def superseded_paths(warehouse: Warehouse) -> list[str]:
    """List the paths superseded by later loads across all tables, without modifying anything."""
    return [
        path for table in warehouse.tables().values() for path in table.superseded()
    ]


def clean_up(warehouse: Warehouse) -> list[str]:
    """Compact each table's small files and delete the superseded files written by this run.

    Returns the superseded paths from earlier runs, which are left to a retention policy. Current
    files are never modified, so an interrupted cleanup is safe and can be rerun.
    """

    def clean_table(table: PublishedTable) -> list[str]:
        table.merge_files()
        return table.expire()

    retained_paths = run_concurrently(
        warehouse.spark,
        *(partial(clean_table, table) for table in warehouse.tables().values())
    )
    return [path for paths in retained_paths for path in paths]


def measure_storage(warehouse: Warehouse) -> DataFrame:
    """Compute row counts and price sums per table and station over all stored files, including superseded ones."""

    def compute_totals(table_name: str) -> DataFrame:
        df = warehouse.tables()[table_name].read_storage()
        prices = array_compact(
            array(*(nan_to_null(f) for f in FUELS if f in df.columns)).cast(
                "array<double>"
            )
        )
        price_sum = when(
            size(prices) > 0,
            aggregate(prices, lit(0.0), lambda acc, price: acc + price),
        )
        # For the wide table, count non-null cells instead of rows.
        row_count = F.sum(size(prices)) if table_name == "wide" else count("*")
        by_station = df.groupBy(lit(table_name).alias("output_name"), "short_id")
        return by_station.agg(
            row_count.alias("n_rows"), F.sum(price_sum).alias("price_sum")
        )

    return reduce(
        DataFrame.union,
        map(
            compute_totals, ("prices", "weekly", "wide", "stations_365", "stations_30")
        ),
    )


def compact(prices: DataFrame, root: str) -> ParquetTable:
    """Publish ``prices`` at ``root``, partitioned by day and averaged to one row per station and slot."""
    source_row_count = (
        col("n_source_rows") if "n_source_rows" in prices.columns else lit(1)
    )
    repartitioned = repartition_by_day(
        prices, day_of(), count_rows_per_day(prices, day_of()), "short_id"
    )
    aggregated = repartitioned.groupBy("share", "short_id", "day_hours").agg(
        *(avg(nan_to_null(fuel)).alias(fuel) for fuel in FUELS),
        F.sum(source_row_count).alias("n_source_rows")
    )
    by_day = Partitioning("day", col("local_day"), gather=False)
    table = ParquetTable(
        prices.sparkSession,
        root,
        COMPACT_PRICES_SCHEMA,
        by_day,
        order=["short_id", "day_hours"],
    )
    table.replace(aggregated.withColumn("local_day", day_of()))
    return table


class RepairablePrices:
    """Half-hourly price table where each station-day depends only on its own ticks and can be rebuilt independently."""

    def __init__(self, spark: SparkSession, root: str):
        by_day = Partitioning("day", day_of())
        self.table = ParquetTable(
            spark, root, DAY_PRICES_SCHEMA, by_day, order=["station_uuid", "day_hours"]
        )

    def build(self, ticks: DataFrame) -> None:
        """Overwrite the table with prices resampled from ``ticks``."""
        with temporary_steps(self.table.spark):
            self.table.replace(resample_prices(ticks, across_days=False))

    def repair(self, late_ticks: DataFrame, all_ticks: DataFrame) -> DataFrame:
        """Rebuild the station-days affected by ``late_ticks`` from ``all_ticks``; other days are not rewritten.

        Returns the stored rows of those station-days after the repair, with ``is_new`` flagging inserted slots.
        """
        late_ticks = late_ticks.filter(has_required_keys())
        tick_day = local_day("tick_time")
        station_days = materialize(
            late_ticks.select("station_uuid", tick_day.alias("local_day")).distinct()
        )
        dates = sorted(
            row.local_day
            for row in station_days.select("local_day").distinct().collect()
        )
        partitions = [str(day) for day in dates]
        bitmap = _StationDayBitmap(station_days, min(dates, default=date.max))
        if dates:
            all_ticks = all_ticks.filter(
                DayRange(dates[0], dates[-1] + DAY).holds_instant()
            )

        def read_partitions() -> DataFrame:
            return bitmap.mark(self.table.read(partitions), day_of(), "day_hours")

        existing = read_partitions()
        is_touched = col("is_touched")
        with temporary_steps(self.table.spark):
            affected_ticks = bitmap.mark(
                all_ticks.filter(has_required_keys()), tick_day, "tick_id"
            ).filter(is_touched)
            unchanged = existing.filter(~is_touched).drop("is_touched")
            self.table.replace_partitions(
                unchanged.unionByName(
                    resample_prices(affected_ticks, across_days=False)
                ),
                cleared=partitions,
            )

        slot_key = ["station_uuid", "day_hours"]
        existing_slots = existing.filter(is_touched).select(
            *slot_key, lit(False).alias("is_new")
        )
        repaired = read_partitions().filter(is_touched).drop("is_touched")
        # Partitioning by station preserves the stored row order, which compresses far better than a join on slot.
        combined = repaired.unionByName(existing_slots, allowMissingColumns=True)
        combined = combined.repartition(
            estimate_task_count(self.table.spark, combined.count()), "station_uuid"
        )
        slots = combined.groupBy(*slot_key).agg(
            *(F.max(fuel).alias(fuel) for fuel in FUELS),
            count("is_new").alias("n_before"),
            count("*").alias("n")
        )
        current_slots = slots.filter(col("n") > col("n_before"))
        return current_slots.select(
            *DAY_PRICES_SCHEMA.names, (col("n_before") == 0).alias("is_new")
        )


class _StationDayBitmap:
    """A set of station-days stored as one bit per day, so it stays broadcastable as long as the station list is."""

    def __init__(self, station_days: DataFrame, start_date: date):
        self.first = lit(start_date.isoformat()).cast("date")
        period, bit_index = self._place(col("local_day"))
        mask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
            "mask"
        )
        self.masks = materialize(
            station_days.groupBy("station_uuid", period.alias("period")).agg(mask)
        )

    def mark(self, df: DataFrame, day: Column, row_id: str) -> DataFrame:
        """Add an ``is_touched`` flag indicating whether the row's station and ``day`` are in the set."""
        period, bit_index = self._place(day)
        with_masks = lookup_join(
            df.withColumn("period", period),
            self.masks,
            _STATION_PERIOD_KEY,
            "left",
            row_id=row_id,
        )
        return with_masks.select(
            *df.columns, bit_get("mask", bit_index).eqNullSafe(1).alias("is_touched")
        )

    def _place(self, day: Column) -> tuple[Column, Column]:
        offset = datediff(day, self.first)
        return floor(offset / _DAYS_PER_PERIOD), pmod(offset, _DAYS_PER_PERIOD)
