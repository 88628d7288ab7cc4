"""Integrity checks for the stored price table and reconciliation against the raw ticks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    when,
)

from tickgrid.functions.clock import (
    ALL_DAYS,
    DAY,
    DayRange,
    day_of,
    date_sequence,
    local_day,
    slots_between,
)
from tickgrid.operators.dimension import build_station_id_lookup
from tickgrid.operators.fuels import (
    aggregate_by_fuel,
    group_by_slot,
    nullify_nan_prices,
)
from tickgrid.operators.resample import compute_slot_means
from tickgrid.schemas import FUELS, PRICES_SCHEMA

ABSOLUTE_TOLERANCE = 0.001
RELATIVE_TOLERANCE = 0.00001


def audit_prices(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Count rows, stations, duplicate and conflicting keys, missing slots and orphan rows per calendar date."""
    row_count = count("*")
    has_conflict = greatest(
        *(
            (F.min(fuel) < F.max(fuel)) | count(fuel).between(1, row_count - 1)
            for fuel in FUELS
        )
    )
    slots = group_by_slot(nullify_nan_prices(prices)).agg(
        row_count.alias("n"), has_conflict.alias("differs")
    )

    station_days = slots.groupBy("short_id", "local_day").agg(
        F.sum("n").alias("n_rows"),
        count_if(col("n") > 1).alias("n_repeated_keys"),
        count_if("differs").alias("n_conflicting_keys"),
        (slots_between(F.min("day_hours"), F.max("day_hours")) + 1 - count("*")).alias(
            "n_holes"
        ),
    )
    known_stations = stations.select("short_id", lit(True).alias("is_known"))
    daily_stats = (
        station_days.join(known_stations, "short_id", "left")
        .groupBy("local_day")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_stations"),
            *(
                F.sum(name).alias(name)
                for name in ("n_repeated_keys", "n_conflicting_keys", "n_holes")
            ),
            F.sum(when(col("is_known").isNull(), col("n_rows"))).alias("n_orphan_rows"),
        )
    )
    date_spine = prices.agg(
        date_sequence(
            F.min("day_hours").cast("date"), F.max("day_hours").cast("date")
        ).alias("days")
    )
    return (
        date_spine.select(explode("days").alias("local_day"))
        .join(daily_stats, "local_day", "left")
        .fillna(0)
    )


def gaps(prices: DataFrame) -> DataFrame:
    """Find each station's date ranges without rows, from its first date through the latest date in the table."""
    end_date_exclusive = prices.agg(
        date_add(F.max("day_hours").cast("date"), 1)
    ).scalar()
    station_days = prices.select("short_id", day_of().alias("day")).distinct()
    with_next_day = station_days.withColumn(
        "resumed", lead("day").over(Window.partitionBy("short_id").orderBy("day"))
    )
    with_gap_end = with_next_day.withColumn(
        "gap_end", date_sub(coalesce("resumed", end_date_exclusive), 1)
    )
    return with_gap_end.filter(col("gap_end") > col("day")).select(
        "short_id",
        date_add("day", 1).alias("gap_start"),
        "gap_end",
        datediff("gap_end", "day").alias("gap_days"),
        col("resumed").isNull().alias("ongoing"),
    )


def reconcile_prices(
    prices: DataFrame, stations: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Count stored rows that differ from their slot's tick mean per station, day and fuel, skipping slots without ticks."""
    price_date_bounds = prices.agg(F.min(day_of()), F.max(day_of())).first()
    tick_date_bounds = ticks.agg(
        local_day(F.min("tick_time")), local_day(F.max("tick_time"))
    ).first()
    min_dates, max_dates = zip(price_date_bounds, tick_date_bounds)
    overlap = (
        DayRange(max(min_dates), min(max_dates) + DAY) if all(min_dates) else ALL_DAYS
    )

    tick_means = compute_slot_means(ticks.filter(overlap.holds_instant())).join(
        build_station_id_lookup(stations), "station_uuid"
    )
    distinct_prices = (
        nullify_nan_prices(prices.filter(overlap.holds_slot()))
        .groupBy(*PRICES_SCHEMA.names)
        .agg(count("*").alias("copies"))
    )

    def build_metrics(fuel: str) -> list[Column]:
        actual = col(fuel)
        expected = col(f"{fuel}_mean")
        is_close = F.abs(
            actual - expected
        ) <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(expected)
        is_mismatch = ~coalesce(is_close, actual.isNull() & expected.isNull())
        return [
            F.sum("copies").alias("n_compared"),
            F.sum(when(is_mismatch, col("copies")).otherwise(0)).alias("n_mismatched"),
            F.min(when(is_mismatch, col("day_hours"))).alias("first_mismatch"),
        ]

    joined = distinct_prices.join(tick_means, ["short_id", "day_hours"])
    return aggregate_by_fuel(
        joined, ["short_id", day_of().alias("local_day")], build_metrics
    )
