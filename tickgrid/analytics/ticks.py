"""Analytics on raw ticks that depend on the exact timestamp of each price."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    floor,
    greatest,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tickgrid.functions.clock import (
    MICROS_PER_SECOND,
    iso_weekday,
    local_day,
    local_midnight,
    local_minute,
)
from tickgrid.operators.fuels import (
    aggregate_by_fuel,
    unpivot_fuels,
    nullify_non_positive_prices,
    nullify_nan_prices,
)
from tickgrid.operators.sequences import TickSequences
from tickgrid.operators.shuffles import StationCodes
from tickgrid.operators.skew import ROWS_PER_TASK
from tickgrid.operators.ticks import (
    has_required_keys,
    first_non_null,
    last_non_null,
    with_sort_key,
)
from tickgrid.runtime import materialize
from tickgrid.schemas import FUELS

MAX_HOLD_DURATION = timedelta(hours=24)


def compute_daily_ohlc(ticks: DataFrame) -> DataFrame:
    """Compute the open, high, low and close of the positive prices per station, fuel and local day."""
    bars = aggregate_by_fuel(
        with_sort_key(nullify_non_positive_prices(ticks.filter(has_required_keys()))),
        ["station_uuid", local_day("tick_time").alias("local_day")],
        lambda fuel: [
            first_non_null(fuel).alias("open_price"),
            F.max(fuel).alias("high_price"),
            F.min(fuel).alias("low_price"),
            last_non_null(fuel).alias("close_price"),
            count(fuel).alias("n_prices"),
        ],
    ).filter(col("n_prices") > 0)
    previous_close = lag("close_price").over(
        Window.partitionBy("station_uuid", "fuel").orderBy("local_day")
    )
    key_cols = ["station_uuid", "fuel", "local_day"]
    return bars.select(
        *key_cols, *bars.drop(*key_cols).columns, previous_close.alias("previous_close")
    )


def build_price_intervals(
    ticks: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Build validity intervals of constant price per station and fuel. The latest interval is open-ended."""
    valid_ticks = nullify_nan_prices(ticks.filter(has_required_keys())).select(
        "station_uuid", "tick_time", "tick_id", *FUELS
    )
    codes = StationCodes.of(valid_ticks, rows_per_task)
    valid_ticks = codes.encode(valid_ticks)
    sequences = TickSequences.by_time(valid_ticks, rows_per_task)
    last_prices = [
        max_by(fuel, when(col(fuel).isNotNull(), col("tick_id"))).alias(fuel)
        for fuel in FUELS
    ]
    changed_prices = {
        fuel: when(~col(fuel).eqNullSafe(col(f"{fuel}_before")), col(fuel))
        for fuel in FUELS
    }

    def find_changes(subset_sequences: TickSequences, df: DataFrame) -> DataFrame:
        # For non-skewed stations, the aggregation and both window passes share a single shuffle.
        dedup_keys = ["station_uuid", "tick_time"]
        partitioned = df.repartition(
            codes.tasks, *(dedup_keys if subset_sequences.blocks else ["station_uuid"])
        )
        deduplicated = partitioned.groupBy(*dedup_keys).agg(
            F.max("tick_id").alias("tick_id"), *last_prices
        )
        deduplicated = (
            materialize(deduplicated) if subset_sequences.blocks else deduplicated
        )
        with_previous = subset_sequences.previous(
            deduplicated, {f"{fuel}_before": col(fuel) for fuel in FUELS}
        )
        changes = with_previous.withColumns(changed_prices).dropna(
            how="all", subset=list(FUELS)
        )
        changes = materialize(changes) if subset_sequences.blocks else changes
        return subset_sequences.following(
            changes, {f"{fuel}_until": _tick_time_if_reported(fuel) for fuel in FUELS}
        )

    intervals = codes.decode(sequences.apart(valid_ticks, find_changes))

    def interval_columns(fuel: str) -> list[Column]:
        return [
            col("tick_time").alias("valid_from"),
            col(f"{fuel}_until").alias("valid_to"),
            col(fuel).alias("price"),
        ]

    return unpivot_fuels(intervals, ["station_uuid"], interval_columns).filter(
        col("price").isNotNull()
    )


def compute_time_weighted_means(
    ticks: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute the total duration and time-weighted mean of positive prices per station, fuel and local day.

    A price is valid until the next reported price, or for at most 24 hours.
    """
    valid_ticks = nullify_nan_prices(ticks.filter(has_required_keys()))
    sequences = TickSequences.by_time(valid_ticks, rows_per_task)
    intervals = sequences.following(
        valid_ticks,
        {f"{fuel}_until": unix_micros(_tick_time_if_reported(fuel)) for fuel in FUELS},
    )

    # An interval extends into a third day only if the second is shortened by a DST transition.
    start = unix_micros("tick_time")
    day = local_day("tick_time")
    expiry = start + MAX_HOLD_DURATION // timedelta(microseconds=1)
    boundaries = [
        start,
        *(least(unix_micros(local_midnight(date_add(day, i))), expiry) for i in (1, 2)),
        expiry,
    ]
    with_boundaries = intervals.withColumns(
        {
            "first_day": day,
            **{f"cut_{i}": boundary for i, boundary in enumerate(boundaries)},
        }
    )

    def daily_aggregates(fuel: str) -> list[Column]:
        totals = []
        for i in range(len(boundaries) - 1):
            end = least(f"{fuel}_until", f"cut_{i + 1}")
            duration_micros = when(
                col(fuel) > 0, greatest(end - col(f"cut_{i}"), lit(0))
            )
            totals.append(
                struct(
                    F.sum(duration_micros).alias("micros"),
                    F.sum(duration_micros * col(fuel)).alias("weighted"),
                )
            )
        return [array(*totals).alias("days")]

    return (
        aggregate_by_fuel(
            with_boundaries, ["station_uuid", "first_day"], daily_aggregates
        )
        .select("*", posexplode("days").alias("offset", "held"))
        .filter(col("held.micros") > 0)
        .groupBy(
            "station_uuid", "fuel", date_add("first_day", "offset").alias("local_day")
        )
        .agg(
            (F.sum("held.micros") / MICROS_PER_SECOND).alias("held_seconds"),
            (F.sum("held.weighted") / F.sum("held.micros")).alias("mean_price"),
        )
    )


def compute_price_change_stats(
    ticks: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute the count and mean size of price rises and cuts per fuel, local weekday and hour."""
    valid_ticks = nullify_non_positive_prices(ticks.filter(has_required_keys()))
    sequences = TickSequences.by_time(valid_ticks, rows_per_task)
    with_previous = sequences.previous(
        valid_ticks, {f"{fuel}_before": col(fuel) for fuel in FUELS}
    )
    weekday = iso_weekday(local_day("tick_time")).alias("iso_weekday")
    hour = floor(local_minute("tick_time") / 60).cast("int").alias("hour_of_day")

    def change_aggregates(fuel: str) -> list[Column]:
        delta = col(fuel) - col(f"{fuel}_before")
        rise = when(delta > 0, delta)
        cut = when(delta < 0, -delta)
        return [
            count(rise).alias("rises"),
            count(cut).alias("cuts"),
            F.sum(rise).alias("up"),
            F.sum(cut).alias("down"),
        ]

    return (
        aggregate_by_fuel(
            with_previous, ["station_uuid", weekday, hour], change_aggregates
        )
        .filter(col("rises") + col("cuts") > 0)
        .groupBy("fuel", "iso_weekday", "hour_of_day")
        .agg(
            F.sum("rises").alias("n_rises"),
            F.sum("cuts").alias("n_cuts"),
            try_divide(F.sum("up"), F.sum("rises")).alias("mean_rise"),
            try_divide(F.sum("down"), F.sum("cuts")).alias("mean_cut"),
            count("*").alias("n_stations"),
        )
    )


def _tick_time_if_reported(fuel: str) -> Column:
    return when(col(fuel).isNotNull(), col("tick_time"))
