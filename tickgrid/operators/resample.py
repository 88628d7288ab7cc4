"""Resample irregular ticks into regular, gap-filled half-hour prices.

Ticks are aggregated into slots before a hot station's rows are shuffled into one partition. A station then
has at most 48 rows per day regardless of its tick count, so the windows below cannot be skewed. Empty
slots are generated last and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    first,
    greatest,
    hour,
    last,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tickgrid.functions.clock import (
    DAY,
    LOCAL_ZONE,
    SLOT_DURATION,
    day_of,
    local_day,
    local_slot,
    slots_between,
)
from tickgrid.operators.fuels import nullify_nan_prices
from tickgrid.operators.shuffles import StationCodes
from tickgrid.operators.ticks import has_required_keys, last_non_null, with_sort_key
from tickgrid.runtime import materialize
from tickgrid.schemas import FUELS


@dataclass(frozen=True)
class TimeGrid:
    """The time grid of a price table. Ticks before ``opening_hour`` do not count towards opening hours."""

    zone: str = LOCAL_ZONE
    slot: timedelta = SLOT_DURATION
    opening_hour: int = 4


HALF_HOUR_GRID = TimeGrid()


def compute_slot_means(
    ticks: DataFrame, grid: TimeGrid = HALF_HOUR_GRID, *extra_aggs: Column
) -> DataFrame:
    """Compute each fuel's mean, ``extra_aggs`` and ``is_open`` (any mean is positive) per station and observed slot."""
    return _aggregate_means(
        _assign_slots(ticks, grid).groupBy("station_uuid", "day_hours"), *extra_aggs
    )


def _assign_slots(ticks: DataFrame, grid: TimeGrid) -> DataFrame:
    return nullify_nan_prices(ticks.filter(has_required_keys())).withColumn(
        "day_hours", local_slot("tick_time", grid.zone, grid.slot)
    )


def _aggregate_means(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    slots = grouped.agg(
        count("*").alias("n_ticks"),
        *(avg(fuel).alias(f"{fuel}_mean") for fuel in FUELS),
        *extra_aggs,
    )
    max_mean = greatest(*(f"{fuel}_mean" for fuel in FUELS))
    return slots.withColumn("is_open", coalesce(max_mean > 0, lit(False)))


def aggregate_slots(
    ticks: DataFrame, grid: TimeGrid = HALF_HOUR_GRID, codes: StationCodes | None = None
) -> DataFrame:
    """Return the result of :func:`compute_slot_means` plus each fuel's last price in the slot.

    With ``codes``, the output is encoded and partitioned by station, and ticks are shuffled before
    aggregation: most slots have only one or two ticks, which are narrower than the partial aggregates.
    Only the slots of hot stations need a second shuffle.
    """
    last_price_aggs = [last_non_null(fuel).alias(f"{fuel}_last") for fuel in FUELS]
    if codes is None:
        return compute_slot_means(with_sort_key(ticks), grid, *last_price_aggs)

    def aggregate(partitioned_df: DataFrame) -> DataFrame:
        return _aggregate_means(
            with_sort_key(partitioned_df).groupBy("station_uuid", "day_hours"),
            *last_price_aggs,
        )

    def repartition_by_station(df: DataFrame) -> DataFrame:
        return df.repartition(codes.tasks, "station_uuid")

    encoded_df = codes.encode(ticks.filter(has_required_keys()))
    if not codes.hot:
        return aggregate(_assign_slots(repartition_by_station(encoded_df), grid))
    is_hot = codes.if_hot(lit(True)).isNotNull()
    non_hot_df = aggregate(
        _assign_slots(repartition_by_station(encoded_df.filter(~is_hot)), grid)
    )
    hot_df = aggregate(
        _assign_slots(encoded_df.filter(is_hot), grid).repartition(
            codes.tasks, "station_uuid", "day_hours"
        )
    )
    # Both sides are co-partitioned, and the union preserves that partitioning.
    return non_hot_df.unionByName(repartition_by_station(hot_df))


def is_trading_slot(grid: TimeGrid = HALF_HOUR_GRID) -> Column:
    """Return whether a slot marks its station as open: it has a positive price and is not before the opening hour."""
    return col("is_open") & (hour("day_hours") >= grid.opening_hour)


def compute_trading_spans(
    slots: DataFrame, grid: TimeGrid = HALF_HOUR_GRID
) -> DataFrame:
    """Return the first and last trading slot of every station-day that has at least one."""
    daily_spans = (
        slots.filter(is_trading_slot(grid))
        .groupBy("station_uuid", day_of().alias("local_day"))
        .agg(
            F.min("day_hours").alias("open_at"),
            F.max("day_hours").alias("close_at"),
            count("*").cast("int").alias("open_slots"),
        )
    )
    return daily_spans.withColumn(
        "span_slots", slots_between(col("open_at"), col("close_at"), grid.slot) + 1
    )


def infer_opening_spans(slots: DataFrame, grid: TimeGrid = HALF_HOUR_GRID) -> DataFrame:
    """Infer opening hours per station-day. Days with a single trading slot have too little data and are dropped."""
    return compute_trading_spans(slots, grid).filter(col("open_at") < col("close_at"))


def clip_to_opening_spans(
    slots: DataFrame, grid: TimeGrid = HALF_HOUR_GRID
) -> DataFrame:
    """Keep the slots within their station-day's opening hours, regardless of ``is_open``, and add ``local_day``."""
    day_window = _unbounded_window(
        Window.partitionBy("station_uuid", "local_day").orderBy("day_hours")
    )
    trading_slot = when(is_trading_slot(grid), col("day_hours"))
    open_at = col("open_at")
    close_at = col("close_at")
    return (
        slots.withColumn("local_day", day_of())
        .withColumns(
            {
                "open_at": F.min(trading_slot).over(day_window),
                "close_at": F.max(trading_slot).over(day_window),
            }
        )
        .filter((open_at < close_at) & col("day_hours").between(open_at, close_at))
        .drop("open_at", "close_at")
    )


def aggregate_station_slots(
    ticks: DataFrame,
    station_ids: DataFrame | None = None,
    grid: TimeGrid = HALF_HOUR_GRID,
    codes: StationCodes | None = None,
) -> DataFrame:
    """Aggregate slots and partition by station, so one shuffle serves the ``station_ids`` join and all later windows.

    If given, ``station_ids`` must have one row per ``station_uuid``, and unmatched stations are dropped.
    With ``codes``, the station keys in the output are encoded.
    """
    slots = aggregate_slots(ticks, grid, codes)
    slots = slots if codes else slots.repartition("station_uuid")
    if station_ids is None:
        return slots
    if codes:
        # With a shuffle hash join, each task looks up only its own stations. A sort-merge join would re-sort all slots.
        station_ids = (
            materialize(codes.encode(station_ids))
            .repartition(codes.tasks, "station_uuid")
            .hint("shuffle_hash")
        )
    return slots.join(station_ids, "station_uuid")


def fill_opening_hours(
    slots: DataFrame, *, across_days: bool = True, grid: TimeGrid = HALF_HOUR_GRID
) -> DataFrame:
    """Return each station's prices for every slot of its opening hours, keyed by ``short_id`` if present.

    A slot's price is the mean of its ticks. Missing prices are forward-filled with the last price of the
    nearest earlier slot, or else backfilled with that of the nearest later one. Fill values come only from
    slots within opening hours, and only from the same day unless ``across_days`` is set.
    """
    if across_days:
        window = Window.partitionBy("station_uuid").orderBy("local_day", "day_hours")
    else:
        window = Window.partitionBy("station_uuid", "local_day").orderBy("day_hours")
    next_slot = lead("day_hours").over(window)
    gap = when(
        next_slot.cast("date") == col("local_day"),
        slots_between(col("day_hours"), next_slot, grid.slot),
    )

    key_col = "short_id" if "short_id" in slots.columns else "station_uuid"
    filled_df = _expand_slots(
        clip_to_opening_spans(slots, grid),
        [key_col],
        window,
        lit(0),
        coalesce(gap, lit(1)),
        grid,
    )
    return filled_df.select(
        "day_hours", key_col, *(col(fuel).cast("float") for fuel in FUELS)
    )


def resample_prices(
    ticks: DataFrame,
    station_ids: DataFrame | None = None,
    *,
    across_days: bool = True,
    grid: TimeGrid = HALF_HOUR_GRID,
) -> DataFrame:
    """Build the price table from ticks by running :func:`aggregate_station_slots`, then :func:`fill_opening_hours`."""
    codes = StationCodes.of(ticks)
    prices = fill_opening_hours(
        aggregate_station_slots(ticks, station_ids, grid, codes),
        across_days=across_days,
        grid=grid,
    )
    return codes.decode(prices) if "station_uuid" in prices.columns else prices


def estimate_slots_per_day(
    ticks: DataFrame, grid: TimeGrid = HALF_HOUR_GRID
) -> dict[str, int]:
    """Estimate the maximum number of rows :func:`resample_prices` can produce per day, keyed by ISO date string."""
    day = local_day("tick_time", grid.zone).alias("day")
    station_counts = (
        ticks.filter(has_required_keys())
        .groupBy(day)
        .agg(approx_count_distinct("station_uuid", 0.1).alias("n"))
    )
    slots_per_day = (DAY - timedelta(hours=grid.opening_hour)) // grid.slot
    return dict(
        station_counts.select(
            col("day").cast("string"), col("n") * slots_per_day
        ).collect()
    )


def build_dense_prices(ticks: DataFrame, grid: TimeGrid = HALF_HOUR_GRID) -> DataFrame:
    """Return every station's prices for every slot, including nights, from the earliest to the latest tick date."""
    min_day, max_day = (
        local_day(agg_fn("tick_time"), grid.zone) for agg_fn in (F.min, F.max)
    )
    first_day, end_day = (
        ticks.filter(has_required_keys()).agg(min_day, date_add(max_day, 1)).first()
    )
    start, end = (lit(day).cast("timestamp_ntz") for day in (first_day, end_day))

    slot = col("day_hours")
    window = Window.partitionBy("station_uuid").orderBy("day_hours")
    first_step = when(
        row_number().over(window) == 1, slots_between(slot, start, grid.slot)
    ).otherwise(0)
    end_step = slots_between(slot, coalesce(lead(slot).over(window), end), grid.slot)
    return _expand_slots(
        aggregate_slots(ticks, grid),
        ["station_uuid"],
        window,
        first_step,
        end_step,
        grid,
    )


def forward_fill_column(col_name: str, window: WindowSpec) -> Column:
    """Return the column's latest non-null value up to and including the current row."""
    return last(col_name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def forward_backward_fill_column(col_name: str, window: WindowSpec) -> Column:
    """Forward-fill a column and backfill leading nulls with its first non-null value. Both fills share one sort."""
    return coalesce(
        forward_fill_column(col_name, window),
        first(col_name, ignorenulls=True).over(_unbounded_window(window)),
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _expand_slots(
    slots: DataFrame,
    keep_cols: Sequence[str],
    window: WindowSpec,
    first_step: Column,
    end_step: Column,
    grid: TimeGrid,
) -> DataFrame:
    """Explode each observed slot into one row per slot offset, from ``first_step`` up to but excluding ``end_step``."""
    filled_df = slots.select(
        *keep_cols,
        "day_hours",
        first_step.alias("first_step"),
        end_step.alias("end_step"),
        *(f"{fuel}_mean" for fuel in FUELS),
        *(
            forward_backward_fill_column(f"{fuel}_last", window).alias(fuel)
            for fuel in FUELS
        ),
    )
    is_observed = col("step") == 0
    return filled_df.withColumn(
        "step", explode(sequence("first_step", col("end_step") - 1))
    ).select(
        *keep_cols,
        (col("day_hours") + lit(grid.slot) * col("step")).alias("day_hours"),
        is_observed.alias("observed"),
        *(
            coalesce(when(is_observed, col(f"{fuel}_mean")), fuel).alias(fuel)
            for fuel in FUELS
        ),
    )
