"""Reshaping and aggregating prices in wide (one column per fuel) and long (one row per fuel) format."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct

from tickgrid.functions.clock import day_of
from tickgrid.functions.prices import is_positive, positive_or_null, nan_to_null
from tickgrid.operators.skew import estimate_task_count
from tickgrid.schemas import FUELS


def nullify_nan_prices(df: DataFrame) -> DataFrame:
    """Replace NaN prices with null."""
    return df.withColumns({fuel: nan_to_null(fuel) for fuel in FUELS})


def nullify_non_positive_prices(df: DataFrame) -> DataFrame:
    """Replace non-positive prices with null."""
    return df.withColumns({fuel: positive_or_null(fuel) for fuel in FUELS})


def unpivot_fuels(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    value_cols: Callable[[str], Sequence[Column]],
) -> DataFrame:
    """Unpivot each row into one row per fuel, with ``id_cols``, ``fuel`` and the columns ``value_cols(fuel)``."""
    fuel_structs = [
        struct(lit(fuel).alias("fuel"), *value_cols(fuel)) for fuel in FUELS
    ]
    return df.select(*id_cols, inline(array(*fuel_structs)))


def unpivot_positive_prices(df: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Unpivot to one row per positive price, with ``id_cols``, ``fuel`` and ``price``."""
    projected = df.select(*id_cols, *FUELS)
    return projected.unpivot(
        projected.columns[: len(id_cols)], list(FUELS), "fuel", "price"
    ).filter(is_positive("price"))


def aggregate_by_fuel(
    df: DataFrame,
    keys: Sequence[Column | str],
    agg_exprs: Callable[[str], Sequence[Column]],
) -> DataFrame:
    """Compute the aggregates ``agg_exprs(fuel)`` per ``keys`` and ``fuel``.

    The fuels are aggregated in wide format and unpivoted afterwards, which shuffles a third as
    many rows as grouping by fuel would.
    """
    aggregated = df.groupBy(*keys).agg(
        *(struct(*agg_exprs(fuel)).alias(fuel) for fuel in FUELS)
    )
    field_names = aggregated.schema[FUELS[0]].dataType.names
    return unpivot_fuels(
        aggregated,
        aggregated.columns[: len(keys)],
        lambda fuel: [col(fuel)[name].alias(name) for name in field_names],
    )


def group_by_slot(prices: DataFrame, num_partitions: int | None = None) -> GroupedData:
    """Group prices by ``short_id``, ``local_day`` and ``day_hours``, with each station-day in one partition.

    Duplicates are rare, so map-side aggregation would only hold a whole file's rows in memory.
    """
    num_partitions = num_partitions or estimate_task_count(
        prices.sparkSession, prices.count()
    )
    partition_keys = ["short_id", "local_day"]
    return (
        prices.withColumn("local_day", day_of())
        .repartition(num_partitions, *partition_keys)
        .groupBy(*partition_keys, "day_hours")
    )


def min_price_per_slot(prices: DataFrame, fuels: Sequence[str] = FUELS) -> DataFrame:
    """Deduplicate to one row per station and slot, keeping the lowest positive price for each fuel."""
    # Repartition first: duplicates are rare, so map-side aggregation would only hold a whole file's rows in memory.
    repartitioned = prices.repartition(
        estimate_task_count(prices.sparkSession, prices.count()),
        "short_id",
        "day_hours",
    )
    min_prices = repartitioned.groupBy("short_id", "day_hours").agg(
        *(F.min(positive_or_null(fuel)).alias(fuel) for fuel in fuels)
    )
    return min_prices.dropna(how="all", subset=list(fuels))


def compute_daily_means(prices: DataFrame) -> DataFrame:
    """Return ``day_mean``, the unweighted mean of the positive prices, per station, ``local_day`` and fuel."""
    keys = ["short_id", day_of().alias("local_day")]
    means = aggregate_by_fuel(
        prices, keys, lambda fuel: [avg(positive_or_null(fuel)).alias("day_mean")]
    )
    return means.filter(col("day_mean").isNotNull())
