"""Approximate monitoring metrics from fixed-size sketches, for when exact aggregation is too expensive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    unix_date,
    when,
)

from tickgrid.functions.clock import day_of, local_day
from tickgrid.operators.fuels import aggregate_by_fuel, nullify_non_positive_prices

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_ACCURACY = 1000
HLL_PRECISION_BITS = 14
ACTIVITY_WINDOWS = (1, 30, 365)
HEAVY_HITTER_SHARE = 0.015


def estimate_price_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate price quantiles per fuel, for each local day and for ``all`` days, with at most 0.1% rank error."""
    cleaned_ticks = nullify_non_positive_prices(
        ticks.filter(col("tick_time").isNotNull())
    )
    exploded = cleaned_ticks.withColumn(
        "day", explode(array(local_day("tick_time"), lit(None)))
    )
    quantiles = aggregate_by_fuel(
        exploded,
        ["day"],
        lambda fuel: [
            count(fuel).alias("n_prices"),
            percentile_approx(fuel, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        ],
    )
    return quantiles.filter(col("n_prices") > 0).select(
        "fuel",
        coalesce(col("day").cast("string"), lit("all")).alias("day_label"),
        "n_prices",
        *(col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_active_stations(
    prices: DataFrame, window_sizes: tuple[int, ...] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Estimate the distinct station count per date over each trailing window of days, with about 1% error.

    Builds one HyperLogLog sketch per date and buckets the dates into periods of the window size, so
    each window is a prefix of one period plus a suffix of the previous one. Two cumulative unions then
    cover all dates, whereas a sliding window frame would merge each sketch hundreds of times.
    """
    daily_sketches = prices.groupBy(day_of().alias("local_day")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("short_id", HLL_PRECISION_BITS).alias("sketch"),
    )
    epoch_day = unix_date("local_day")
    width = col("width")
    is_carried = col("is_carried")
    bucketed = (
        daily_sketches.withColumn("width", explode(lit(list(window_sizes))))
        .withColumn("is_carried", explode(lit([False, True])))
        .withColumns(
            {
                "period": floor(epoch_day / width) + is_carried.cast("int"),
                "offset": pmod(epoch_day, width),
            }
        )
    )
    period_window = Window.partitionBy("width", "period").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_union = hll_union_agg(when(~is_carried, col("sketch"))).over(
        period_window.orderBy("offset")
    )
    suffix_union = hll_union_agg(when(is_carried, col("sketch"))).over(
        period_window.orderBy(desc("offset"), "is_carried")
    )
    has_suffix = F.max(is_carried).over(
        period_window.orderBy(desc("offset"), "is_carried")
    )
    partial_unions = bucketed.withColumns(
        {"head": prefix_union, "tail": suffix_union, "has_tail": has_suffix}
    ).filter(~is_carried)

    estimate = hll_sketch_estimate(
        when(col("has_tail"), hll_union("head", "tail")).otherwise(col("head"))
    )
    return partial_unions.groupBy("local_day", "n_rows").agg(
        *(
            F.max(when(width == n_days, estimate)).alias(f"stations_{n_days}d")
            for n_days in window_sizes
        )
    )


def find_heavy_hitter_stations(
    ticks: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the stations that account for at least ``min_share`` of a daily file's ticks.

    Partial aggregation reduces a hot key to one row per task, so no sketch is needed and the counts are exact.
    """
    valid_ticks = ticks.filter(col("station_uuid").isNotNull())
    station_counts = valid_ticks.groupBy("file_day", "station_uuid").agg(
        count("*").alias("est_ticks")
    )
    daily_totals = station_counts.groupBy("file_day").agg(
        F.sum("est_ticks").alias("file_ticks")
    )
    is_heavy_hitter = col("est_ticks") >= min_share * col("file_ticks")
    heavy_hitters = station_counts.join(broadcast(daily_totals), "file_day").filter(
        is_heavy_hitter
    )
    return heavy_hitters.select("file_day", "station_uuid", "file_ticks", "est_ticks")
