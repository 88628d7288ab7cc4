"""Streaming aggregations. Each micro-batch upserts the rows that changed.

No watermarks are used, because late data must always be included. The state is no larger than the
published table.
"""

from abc import ABC

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc, try_divide, window

from tickgrid.analytics.regions import offer_aggregates, get_stations_with_postal_area
from tickgrid.functions.clock import local_day, week_total
from tickgrid.functions.prices import nan_to_null
from tickgrid.operators.fuels import (
    aggregate_by_fuel,
    nullify_non_positive_prices,
    nullify_nan_prices,
)
from tickgrid.operators.skew import lookup_join
from tickgrid.operators.ticks import has_required_keys, last_non_null, with_sort_key
from tickgrid.operators.weeks import weekly_means
from tickgrid.runtime import materialize
from tickgrid.schemas import (
    BOOLEAN,
    DOUBLE,
    FUELS,
    TIMESTAMP,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    WEEKLY_SCHEMA,
    build_schema,
)
from tickgrid.sources.published import ParquetTable, Partitioning
from tickgrid.streaming.job import StreamJob

PRICE_BOARD_SCHEMA = build_schema(
    station_uuid=STRING,
    fuel=STRING,
    price=DOUBLE,
    reported_at=TIMESTAMP,
    tick_id=LONG,
    on_offer=BOOLEAN,
)
AREA_PRICES_SCHEMA = build_schema(
    area=STRING,
    fuel=STRING,
    window_start=TIMESTAMP,
    n_prices=LONG,
    mean_price=DOUBLE,
    min_price=DOUBLE,
    cheapest_short_id=LONG,
)
RUNNING_WEEKLY_SCHEMA = build_schema(
    WEEKLY_SCHEMA,
    newest_slot=TIMESTAMP_NTZ,
    **{f"{fuel}_sum": DOUBLE for fuel in FUELS},
    **{f"{fuel}_count": LONG for fuel in FUELS},
)

_RUNNING_AGGREGATES = {"sum": F.sum, "count": count}


class UpsertJob(StreamJob, ABC):
    """Base class for update-mode jobs that upsert the new state of each changed ``key``."""

    output_mode = "update"

    def __init__(self, root: str, table: ParquetTable, key: list[str]):
        super().__init__(table.spark, root)
        self.table = table
        self.key = key

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.table.has_batch(batch_id):
            # Force evaluation with a no-op write: Spark commits a batch's state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, self.key, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class PriceBoard(UpsertJob):
    """Maintains the latest price per station and fuel. A late tick never overwrites a newer one."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            root,
            ParquetTable(spark, f"{root}/board", PRICE_BOARD_SCHEMA),
            ["station_uuid", "fuel"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        def build_latest_aggs(fuel: str) -> list[Column]:
            column_mapping = {
                "price": fuel,
                "reported_at": "tick_time",
                "tick_id": "tick_id",
            }
            return [
                last_non_null(fuel, source_col).alias(name)
                for name, source_col in column_mapping.items()
            ]

        latest_df = aggregate_by_fuel(
            with_sort_key(nullify_nan_prices(stream_df.filter(has_required_keys()))),
            ["station_uuid"],
            build_latest_aggs,
        )
        return latest_df.filter(col("price").isNotNull()).withColumn(
            "on_offer", col("price") > 0
        )


class AreaPrices(UpsertJob):
    """Aggregates positive prices per postal area over two-hour windows that slide by one hour."""

    def __init__(self, spark: SparkSession, root: str, stations: DataFrame):
        partitioning = Partitioning("month", trunc(local_day("window_start"), "month"))
        table = ParquetTable(spark, f"{root}/areas", AREA_PRICES_SCHEMA, partitioning)
        super().__init__(root, table, ["area", "fuel", "window_start"])
        self.areas = get_stations_with_postal_area(
            stations, col("uuid").alias("station_uuid")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        ticks_df = lookup_join(
            nullify_non_positive_prices(stream_df.filter(has_required_keys())),
            self.areas,
            ["station_uuid"],
        )
        group_keys = ["area", window("tick_time", "2 hours", "1 hour")]
        windowed_df = aggregate_by_fuel(
            ticks_df, group_keys, lambda fuel: offer_aggregates(fuel, "n_prices")
        )
        return windowed_df.filter(col("n_prices") > 0).withColumn(
            "window_start", col("window.start")
        )


class WeeklyMeans(StreamJob):
    """Incrementally updates the weekly price table from appended half-hourly rows.

    Streaming state keyed by station and week would grow without bound. Instead, the table stores each
    mean's running sum and count, and a batch is merged into only the week partitions it affects.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = ParquetTable(
            spark,
            f"{root}/weekly",
            RUNNING_WEEKLY_SCHEMA,
            Partitioning("week", week_total()),
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.table.has_batch(batch_id):
            return
        partial_aggs = (
            agg_fn(nan_to_null(fuel)).alias(f"{fuel}_{name}")
            for fuel in FUELS
            for name, agg_fn in _RUNNING_AGGREGATES.items()
        )
        incoming_df = materialize(
            weekly_means(
                batch_df, F.max("day_hours").alias("newest_slot"), *partial_aggs
            )
        )
        combined_df = incoming_df.unionByName(
            self.table.read(self.table.partitions_of(incoming_df))
        )

        merge_aggs = (
            F.sum(f"{fuel}_{name}").alias(f"{fuel}_{name}")
            for fuel in FUELS
            for name in _RUNNING_AGGREGATES
        )
        merged_df = combined_df.groupBy("short_id", "iso_year", "iso_week").agg(
            F.max("newest_slot").alias("newest_slot"), *merge_aggs
        )
        mean_cols = {fuel: try_divide(f"{fuel}_sum", f"{fuel}_count") for fuel in FUELS}
        self.table.replace_partitions(
            merged_df.withColumns(mean_cols), batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*WEEKLY_SCHEMA.names, "newest_slot")
