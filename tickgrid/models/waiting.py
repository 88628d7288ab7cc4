"""Estimate the probability that a station's price is lower two hours later.

Two features are derived from a station's own history: ``habit``, its historical drop rate at this
time of day, and ``surprise``, how far the price's premium over the day's running mean exceeds the
usual premium. A lookup table fitted on all stations maps the binned features to a probability.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    rint,
    when,
)

from tickgrid.functions.clock import day_of, minute_of_day, timestamp_ntz_lit
from tickgrid.functions.numbers import clamp
from tickgrid.operators.fuels import min_price_per_slot
from tickgrid.runtime import materialize

WAIT_DURATION = timedelta(hours=2)
HABIT_BINS = 12
SURPRISE_STEP = 0.005
SURPRISE_BINS = 8
# Deviations from the day's running mean are clipped to this many euros to limit the effect of mistyped prices.
MAX_PRICE_PREMIUM = 0.16
# Each lookup table cell is smoothed with this many pseudo-observations at the historical drop rate.
PRIOR_SAMPLE_SIZE = 20


def estimate_drop_probabilities(
    prices: DataFrame, start_date: date, fuel: str = "e10"
) -> DataFrame:
    """Return ``drop_probability`` for every slot from ``start_date`` onwards, trained only on earlier data.

    ``dropped`` is the actual outcome, or null if the station has no price two hours later.
    """
    slot = col("day_hours")
    price = col(fuel)
    cutoff = timestamp_ntz_lit(start_date)
    station_window = Window.partitionBy("short_id").orderBy("day_hours")
    wait_seconds = int(WAIT_DURATION.total_seconds())
    samples = (
        min_price_per_slot(prices, [fuel])
        .withColumns(
            {
                "day": day_of(),
                "minute": minute_of_day(),
                "second": (slot - cutoff).cast("long"),
            }
        )
        .withColumn(
            "dropped",
            F.max(fuel).over(
                station_window.orderBy("second").rangeBetween(
                    wait_seconds, wait_seconds
                )
            )
            < price,
        )
        .withColumn(
            "height",
            price - avg(fuel).over(station_window.partitionBy("short_id", "day")),
        )
        .withColumn(
            "lesson",
            when(slot + lit(WAIT_DURATION) < cutoff, col("dropped").cast("int")),
        )
    )

    # Use a leave-one-out drop rate; otherwise target leakage would make the table overfit short histories.
    time_of_day_window = Window.partitionBy("short_id", "minute")
    label = col("lesson")
    other_drops = count_if(label == 1).over(time_of_day_window) - coalesce(
        label, lit(0)
    )
    other_samples = count(label).over(time_of_day_window) - label.isNotNull().cast(
        "int"
    )
    premium = clamp(col("height"), -MAX_PRICE_PREMIUM, MAX_PRICE_PREMIUM)
    excess_premium = premium - coalesce(
        avg(when(slot < cutoff, premium)).over(time_of_day_window), lit(0.0)
    )
    features = samples.select(
        "short_id",
        "day_hours",
        "dropped",
        "lesson",
        ((other_drops + 1) / (other_samples + 2)).alias("habit"),
        rint(clamp(excess_premium / SURPRISE_STEP, -SURPRISE_BINS, SURPRISE_BINS))
        .cast("int")
        .alias("surprise_bin"),
    )
    features = materialize(
        features.withColumn("habit_bin", floor(col("habit") * HABIT_BINS))
    )

    bin_keys = ["habit_bin", "surprise_bin"]
    bin_counts = features.groupBy(*bin_keys).agg(
        count_if(label == 1).alias("drops"), count(label).alias("cases")
    )
    probability = (col("drops") + PRIOR_SAMPLE_SIZE * col("habit")) / (
        col("cases") + PRIOR_SAMPLE_SIZE
    )
    # Safe to broadcast: the number of bins is fixed.
    predictions = features.filter(slot >= cutoff).join(broadcast(bin_counts), bin_keys)
    return predictions.select(
        "short_id", "day_hours", "dropped", probability.alias("drop_probability")
    )
