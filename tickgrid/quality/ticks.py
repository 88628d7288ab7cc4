"""Data quality checks for the raw ticks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from tickgrid.functions.clock import local_day
from tickgrid.functions.prices import positive_or_null
from tickgrid.operators.dimension import build_station_id_lookup
from tickgrid.operators.fuels import unpivot_positive_prices, nullify_nan_prices
from tickgrid.operators.ranking import summarize_distribution
from tickgrid.operators.skew import lookup_join
from tickgrid.operators.ticks import REPORT_COLUMNS, days_late, has_required_keys
from tickgrid.runtime import materialize
from tickgrid.schemas import FUELS

OUTLIER_FACTOR = 2
MIN_PRICES_PER_DAY = 5


def count_tick_issues(ticks: DataFrame) -> DataFrame:
    """Count ticks per file day that lack keys, are late or duplicated, or have null or non-positive prices."""
    ticks = nullify_nan_prices(ticks)
    count_conditions = {
        "n_ticks": lit(True),
        "n_unkeyed": ~has_required_keys(),
        "n_late": days_late() > 0,
        "n_missing_price": greatest(*(col(fuel).isNull() for fuel in FUELS)),
        "n_non_positive": least(*FUELS) <= 0,
    }
    station_counts = ticks.groupBy("file_day", "station_uuid").agg(
        F.max(days_late()).alias("days_late"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    daily_counts = station_counts.groupBy("file_day").agg(
        count("station_uuid").alias("n_stations"),
        greatest(F.max("days_late"), lit(0)).alias("max_days_late"),
        *(F.sum(name).alias(name) for name in count_conditions),
    )

    # Every tick with the required keys is either a first occurrence or a duplicate, so no ranking is needed.
    distinct_reports = (
        ticks.filter(has_required_keys())
        .groupBy(*REPORT_COLUMNS)
        .agg(F.min("file_day").alias("file_day"))
    )
    first_seen_counts = distinct_reports.groupBy("file_day").agg(
        count("*").alias("n_first")
    )
    return daily_counts.join(first_seen_counts, "file_day", "left").select(
        "file_day",
        "n_ticks",
        "n_stations",
        "n_unkeyed",
        "n_late",
        "max_days_late",
        (col("n_ticks") - col("n_unkeyed") - coalesce("n_first", lit(0))).alias(
            "n_resent"
        ),
        "n_missing_price",
        "n_non_positive",
    )


def unlisted(ticks: DataFrame, snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Return ticks whose station is not in their file day's snapshot, adding a ``reason`` and any stored ``short_id``."""
    join_keys = ["station_uuid", "file_day"]
    tick_keys = ticks.select(*join_keys, lit(False).alias("is_listed"))
    snapshot_keys = snapshots.select("uuid", "snapshot_date", lit(True))
    station_days = (
        tick_keys.union(snapshot_keys)
        .dropna()
        .groupBy(*join_keys)
        .agg(bool_or("is_listed").alias("is_listed"))
    )
    reason = (
        when(col("was_listed"), "listed_other_day")
        .when(col("short_id").isNotNull(), "stored_only")
        .otherwise("unknown")
    )
    unmatched_keys = (
        station_days.withColumn(
            "was_listed", bool_or("is_listed").over(Window.partitionBy("station_uuid"))
        )
        .filter(~col("is_listed"))
        .join(build_station_id_lookup(stations), "station_uuid", "left")
        .select(*join_keys, reason.alias("reason"), "short_id")
    )
    null_uuid_ticks = ticks.filter(col("station_uuid").isNull()).withColumn(
        "reason", lit("no_uuid")
    )
    return null_uuid_ticks.unionByName(
        lookup_join(ticks, materialize(unmatched_keys), join_keys),
        allowMissingColumns=True,
    )


def find_price_outliers(
    ticks: DataFrame,
    factor: float = OUTLIER_FACTOR,
    min_prices: int = MIN_PRICES_PER_DAY,
) -> DataFrame:
    """Return positive prices that are more than ``factor`` times above or below their station's daily median.

    The median lies between the daily minimum and maximum, so it is only computed for the few
    station-days whose maximum exceeds ``factor`` times the minimum.
    """
    day_keys = ["station_uuid", "local_day"]
    dated_ticks = ticks.filter(has_required_keys()).withColumn(
        "local_day", local_day("tick_time")
    )
    has_wide_range = {
        fuel: (count(positive_or_null(fuel)) >= min_prices)
        & (F.max(positive_or_null(fuel)) > factor * F.min(positive_or_null(fuel)))
        for fuel in FUELS
    }
    candidate_days = dated_ticks.groupBy(*day_keys).agg(
        *(
            condition.alias(f"{fuel}_suspect")
            for fuel, condition in has_wide_range.items()
        )
    )
    candidate_days = materialize(
        candidate_days.filter(greatest(*(f"{fuel}_suspect" for fuel in FUELS)))
    )

    candidate_ticks = lookup_join(dated_ticks, candidate_days, day_keys).withColumns(
        {fuel: when(col(f"{fuel}_suspect"), col(fuel)) for fuel in FUELS}
    )
    prices = materialize(unpivot_positive_prices(candidate_ticks, "tick_id", *day_keys))
    medians = materialize(
        summarize_distribution(
            prices, [*day_keys, "fuel"], "price", {"day_median": 0.5}
        )
    )
    price = col("price")
    median = col("day_median")
    outliers = lookup_join(prices, medians, [*day_keys, "fuel"]).filter(
        (price > factor * median) | (factor * price < median)
    )
    return outliers.select("tick_id", "fuel", *day_keys, "price", "day_median")
