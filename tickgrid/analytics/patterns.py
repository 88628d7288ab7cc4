"""Intraday and day-of-week price patterns per station.

Prices are first aggregated to one row per station and slot or day, so the input to every window
and median is bounded by the date range, regardless of duplicate rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    max_by,
    median,
    weekday,
    when,
)

from tickgrid.functions.clock import MINUTES_PER_DAY, iso_weekday, minute_of_day
from tickgrid.functions.prices import positive_or_null
from tickgrid.operators.fuels import (
    aggregate_by_fuel,
    group_by_slot,
    compute_daily_means,
)
from tickgrid.operators.skew import estimate_task_count
from tickgrid.schemas import FUELS


def half_hour_profile(prices: DataFrame) -> DataFrame:
    """Compute the mean price and its mean ratio to the daily mean, per station, fuel and time of day."""
    num_partitions = estimate_task_count(prices.sparkSession, prices.count())
    slots = group_by_slot(prices, num_partitions).agg(
        *(count(positive_or_null(fuel)).alias(f"{fuel}_n") for fuel in FUELS),
        *(F.sum(positive_or_null(fuel)).alias(f"{fuel}_sum") for fuel in FUELS),
    )
    day_window = Window.partitionBy("short_id", "local_day")
    with_daily_mean = slots.repartition(num_partitions, "short_id").withColumns(
        {
            f"{f}_level": F.sum(f"{f}_sum").over(day_window)
            / F.sum(f"{f}_n").over(day_window)
            for f in FUELS
        }
    )
    profile = aggregate_by_fuel(
        with_daily_mean,
        ["short_id", minute_of_day().alias("minute_of_day")],
        lambda fuel: [
            F.sum(f"{fuel}_n").alias("n_prices"),
            (F.sum(f"{fuel}_sum") / F.sum(f"{fuel}_n")).alias("mean_price"),
            (
                F.sum(col(f"{fuel}_sum") / col(f"{fuel}_level")) / F.sum(f"{fuel}_n")
            ).alias("price_index"),
        ],
    )
    return profile.filter(col("n_prices") > 0).select(
        "short_id", "fuel", "minute_of_day", "n_prices", "mean_price", "price_index"
    )


def compute_day_of_week_profile(prices: DataFrame) -> DataFrame:
    """Compute the mean daily price and its mean ratio to the weekly mean, per station, fuel and weekday.

    Weeks with only one day of data are excluded because they carry no day-of-week signal.
    """
    week_window = Window.partitionBy("short_id", "fuel", "monday")
    return (
        compute_daily_means(prices)
        .withColumn("monday", date_sub("local_day", weekday("local_day")))
        .repartition("short_id")
        .withColumns(
            {
                "week_level": avg("day_mean").over(week_window),
                "days_in_week": count("*").over(week_window),
            }
        )
        .filter(col("days_in_week") >= 2)
        .groupBy("short_id", "fuel", iso_weekday("local_day").alias("iso_weekday"))
        .agg(
            count("*").alias("n_days"),
            avg("day_mean").alias("mean_price"),
            avg(col("day_mean") / col("week_level")).alias("price_index"),
        )
    )


def cheapest_half_hour(prices: DataFrame) -> DataFrame:
    """Find the time of day that most often has the daily low, and the median daily range, per station and fuel."""
    num_partitions = estimate_task_count(prices.sparkSession, prices.count())
    slots = group_by_slot(prices, num_partitions).agg(
        *(F.min(positive_or_null(fuel)).alias(f"{fuel}_low") for fuel in FUELS),
        *(F.max(positive_or_null(fuel)).alias(f"{fuel}_high") for fuel in FUELS),
    )
    day_window = Window.partitionBy("short_id", "local_day")
    slots = slots.repartition(num_partitions, "short_id").withColumn(
        "minute", minute_of_day()
    )
    with_day_range = slots.withColumns(
        {
            fuel: when(
                col(f"{fuel}_low") == F.min(f"{fuel}_low").over(day_window),
                F.max(f"{fuel}_high").over(day_window) - col(f"{fuel}_low"),
            )
            for fuel in FUELS
        }
    )
    cheapest_slots = with_day_range.unpivot(
        ["short_id", "local_day", "minute"], list(FUELS), "fuel", "day_range"
    ).dropna()

    # Several slots can tie for the daily low, so aggregate by day first to count each day's range once.
    series_keys = ["short_id", "fuel"]
    with_counts = cheapest_slots.withColumn(
        "won", count("*").over(Window.partitionBy(*series_keys, "minute"))
    )
    score = col("won") * MINUTES_PER_DAY - col("minute")
    best_slot_aggs = [
        max_by("minute", score).alias("minute"),
        F.max("won").alias("won"),
    ]
    daily = with_counts.groupBy(*series_keys, "local_day").agg(
        F.max("day_range").alias("day_range"), *best_slot_aggs
    )
    summary = daily.groupBy(*series_keys).agg(
        count("*").alias("n_days"),
        *best_slot_aggs,
        median("day_range").alias("median_range"),
    )
    return summary.withColumnsRenamed({"minute": "best_minute", "won": "days_won"})
