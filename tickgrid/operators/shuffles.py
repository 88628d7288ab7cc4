"""Shuffle helpers for full tick and price tables that keep rows narrow and bound the row count per task.

Prices compress so well that a task which Spark sizes by bytes can hold tens of millions of rows.
When nearly every row has a distinct grouping key, map-side aggregation saves nothing and spills.
Such rows are counted, shuffled unaggregated, and grouped afterwards.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from tickgrid.functions.clock import day_of
from tickgrid.operators.skew import (
    BROADCAST_THRESHOLD_BYTES,
    MAX_HOT_KEYS,
    ROWS_PER_TASK,
    fits_broadcast,
    estimate_task_count,
)
from tickgrid.runtime import materialize, run_concurrently
from tickgrid.schemas import PRICES_SCHEMA
from tickgrid.sources.blocks import pack_blocks, unpack_blocks

ROWS_PER_BUCKET = 50_000
# Stations whose ids differ only in this many low bits are co-located, because the wide table reads them together.
NEIGHBOUR_BITS = 6


@dataclass(frozen=True)
class StationCodes:
    """Dictionary encoding of ``station_uuid`` for shuffles, since the string is over half of a tick's bytes.

    If the mapping is too large to broadcast, ``table`` is None and the uuids are left unencoded.
    """

    table: DataFrame | None
    hot: Sequence[int | str]
    """Encoded keys of the stations that have too many rows for one task."""
    tasks: int
    """Recommended number of shuffle partitions."""

    @classmethod
    def of(
        cls,
        df: DataFrame,
        rows_per_task: int = ROWS_PER_TASK,
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ) -> "StationCodes":
        """Count rows per station and assign integer codes. The codes are materialized so a retry cannot change them."""
        counts = materialize(
            df.groupBy("station_uuid")
            .count()
            .withColumn("_code", monotonically_increasing_id())
        )
        mapping = counts.drop("count")
        n_rows, can_broadcast, hot_stations = run_concurrently(
            df.sparkSession,
            lambda: counts.agg(F.sum("count")).first()[0] or 0,
            lambda: fits_broadcast(mapping, broadcast_bytes),
            counts.filter(col("count") > rows_per_task)
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
            .collect,
        )
        key_col = "_code" if can_broadcast else "station_uuid"
        return cls(
            mapping if can_broadcast else None,
            [row[key_col] for row in hot_stations],
            estimate_task_count(df.sparkSession, n_rows),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``station_uuid`` with its integer code. Unknown stations become null."""
        return self._translate(df, "station_uuid", "_code")

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original ``station_uuid`` values of an encoded DataFrame."""
        return self._translate(df, "_code", "station_uuid")

    def if_hot(self, salt: Column) -> Column:
        """Return an extra shuffle key for encoded rows: ``salt`` for hot stations, null for all others."""
        return when(col("station_uuid").isin(list(self.hot)), salt)

    def _translate(self, df: DataFrame, source_col: str, target_col: str) -> DataFrame:
        if self.table is None:
            return df
        mapping = broadcast(
            self.table.select(source_col, target_col).toDF(
                "station_uuid", "_translated"
            )
        )
        translated = df.join(mapping, "station_uuid", "left").withColumn(
            "station_uuid", col("_translated")
        )
        return translated.select(*df.columns)


def count_rows_per_day(df: DataFrame, day: Column) -> dict[str, int]:
    """Return the row count per day, keyed by ISO date string."""
    counts = df.groupBy(day.alias("day")).count().dropna()
    return dict(counts.select(col("day").cast("string"), "count").collect())


def repartition_by_day(
    df: DataFrame, day: Column, day_counts: Mapping[str, int], *keys: Column | str
) -> DataFrame:
    """Repartition ``df`` into balanced partitions of few days each, using the approximate ``day_counts``.

    Small days stay in one partition and large ones are split by ``keys``. The added ``share`` column is the
    partition id, so a single shuffle serves both a groupBy that includes ``share`` and a write with few files per day.
    """
    num_partitions = estimate_task_count(df.sparkSession, sum(day_counts.values()))
    return _assign_partitions(
        df, day, day_counts, num_partitions, keys
    ).repartitionById(num_partitions, "share")


def repartition_prices(
    prices: DataFrame, day_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Repartition price rows for a write partitioned by day. ``day_counts`` is computed if not given.

    Rows are shuffled in compressed blocks. Input that fits in one task is returned as is, for the table to repartition.
    """
    day_counts = (
        count_rows_per_day(prices, day_of()) if day_counts is None else day_counts
    )
    if sum(day_counts.values()) <= ROWS_PER_TASK:
        return prices
    typed = prices.select(
        *(col(f.name).cast(f.dataType).alias(f.name) for f in PRICES_SCHEMA)
    )
    # Include the source partition id in the keys so that even duplicates of one row are distributed.
    keys = shiftright("short_id", NEIGHBOUR_BITS), spark_partition_id()
    num_partitions = estimate_task_count(prices.sparkSession, sum(day_counts.values()))
    blocks = pack_blocks(
        _assign_partitions(typed, day_of(), day_counts, num_partitions, keys), "share"
    ).repartitionById(num_partitions, "share")
    return unpack_blocks(blocks, PRICES_SCHEMA).withColumn(
        "share", spark_partition_id()
    )


def _assign_partitions(
    df: DataFrame,
    day: Column,
    day_counts: Mapping[str, int],
    num_partitions: int,
    keys: Sequence[Column | str],
) -> DataFrame:
    total_rows = max(sum(day_counts.values()), 1)
    num_buckets = ceil(col("_size") / ROWS_PER_BUCKET)
    row_offset = col("_start") + pmod(xxhash64(*keys), num_buckets) * (
        col("_size") / num_buckets
    )
    partition_id = coalesce(
        floor(row_offset * num_partitions / total_rows), lit(0)
    ).cast("int")
    with_offsets = df.join(
        broadcast(_cumulative_day_sizes(df.sparkSession, day_counts)),
        day == col("_day"),
        "left",
    )
    return with_offsets.select(*df.columns, partition_id.alias("share"))


def _cumulative_day_sizes(
    spark: SparkSession, day_counts: Mapping[str, int]
) -> DataFrame:
    """Return each day with its row count and the cumulative row count of all earlier days."""
    days = sorted(day_counts)
    counts = [day_counts[day] for day in days]
    offsets = [0, *accumulate(counts)][:-1]
    columns = (
        pa.array(days, pa.string()),
        pa.array(counts, pa.int64()),
        pa.array(offsets, pa.int64()),
    )
    day_offsets = spark.createDataFrame(
        pa.table(columns, names=["_day", "_size", "_start"])
    )
    return day_offsets.withColumn("_day", col("_day").cast("date"))
