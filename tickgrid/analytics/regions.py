"""Price aggregations by postal region, map grid cell and brand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from tickgrid.functions.clock import week_total
from tickgrid.functions.geo import has_valid_coordinates
from tickgrid.functions.prices import positive_or_null
from tickgrid.functions.text import brand_key, display_name, postal_area, postal_zone
from tickgrid.operators.activity import YEAR_DAYS, filter_trailing_days
from tickgrid.operators.fuels import (
    aggregate_by_fuel,
    nullify_non_positive_prices,
    unpivot_positive_prices,
)
from tickgrid.operators.ranking import summarize_distribution
from tickgrid.operators.skew import lookup_join

N_CHEAPEST = 5
CELLS_PER_DEGREE = (1, 4, 16)
POSTAL_ZONES = tuple("0123456789")
UNKNOWN_REGION = "unknown"


def get_stations_with_postal_area(
    stations: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Return ``short_id``, ``area`` and ``extra_cols`` for stations with a well-formed post code."""
    return stations.select("short_id", postal_area().alias("area"), *extra_cols).filter(
        col("area").isNotNull()
    )


def find_cheapest_by_area(
    weekly: DataFrame, stations: DataFrame, top_n: int = N_CHEAPEST
) -> DataFrame:
    """Return the ``top_n`` cheapest stations per postal area, fuel and week, along with the area's mean price."""
    enriched = weekly.join(
        get_stations_with_postal_area(stations, display_name().alias("display_name")),
        "short_id",
    )
    offers = unpivot_positive_prices(
        enriched, "area", week_total().alias("week_total"), "short_id", "display_name"
    )
    group_keys = ["area", "fuel", "week_total"]
    # Spark pushes down the rank limit, so each task shuffles only its top rows per group.
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy("price", "short_id")
    )
    cheapest = offers.withColumn("price_rank", rank).filter(col("price_rank") <= top_n)
    area_means = offers.groupBy(*group_keys).agg(avg("price").alias("area_mean"))
    return cheapest.join(area_means, group_keys).select(
        *group_keys, "price_rank", "short_id", "display_name", "price", "area_mean"
    )


def offer_aggregates(fuel: str, count_alias: str) -> list[Column]:
    """Build aggregates for the count, mean and minimum of a fuel's non-null prices, and the cheapest station.

    Ties for the cheapest station are broken by the smallest id.
    """
    offer = when(col(fuel).isNotNull(), struct(fuel, "short_id"))
    return [
        count(fuel).alias(count_alias),
        avg(fuel).alias("mean_price"),
        F.min(fuel).alias("min_price"),
        min_by("short_id", offer).alias("cheapest_short_id"),
    ]


def aggregate_by_grid_cell(
    weekly: DataFrame,
    stations: DataFrame,
    zoom_levels: tuple[int, ...] = CELLS_PER_DEGREE,
) -> DataFrame:
    """Aggregate weekly prices by map grid cell at each zoom level."""
    locations = stations.filter(has_valid_coordinates()).select(
        "short_id", "latitude", "longitude"
    )
    zoom = col("cells_per_degree")
    exploded = (
        nullify_non_positive_prices(weekly)
        .join(locations, "short_id")
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
    )
    cell_y, cell_x = (
        floor(col(axis) * zoom).cast("int") for axis in ("latitude", "longitude")
    )
    group_keys = [
        zoom,
        cell_y.alias("cell_y"),
        cell_x.alias("cell_x"),
        week_total().alias("week_total"),
    ]
    cell_stats = aggregate_by_fuel(
        exploded, group_keys, lambda fuel: offer_aggregates(fuel, "n_stations")
    )
    return cell_stats.filter(col("n_stations") > 0).select(
        zoom,
        "cell_y",
        "cell_x",
        "fuel",
        "week_total",
        "n_stations",
        "mean_price",
        "min_price",
        "cheapest_short_id",
    )


def rollup_by_region(weekly: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up weekly price level and dispersion by country, postal zone and postal area."""
    regions = stations.select(
        "short_id", postal_zone().alias("zone"), postal_area().alias("area")
    )
    enriched = weekly.join(regions, "short_id", "left").fillna(
        UNKNOWN_REGION, ["zone", "area"]
    )
    offers = unpivot_positive_prices(
        enriched,
        lit("all").alias("country"),
        "zone",
        "area",
        week_total().alias("week_total"),
    )
    region_prices = offers.unpivot(
        ["fuel", "week_total", "price"],
        ["country", "zone", "area"],
        "region_level",
        "region",
    )
    group_keys = ["region_level", "region", "fuel", "week_total"]
    summary = summarize_distribution(
        region_prices, group_keys, "price", {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )
    return summary.withColumnsRenamed({"n": "n_stations", "mean": "mean_price"})


def compute_brand_ratios(weekly: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute, per brand and fuel, the mean ratio of its prices to other brands' in the same area and week.

    The other brands' mean is derived by subtracting the brand's totals from the area's, which avoids a self-join.
    """
    enriched = weekly.join(
        get_stations_with_postal_area(stations, brand_key().alias("brand_key")),
        "short_id",
    )
    offers = unpivot_positive_prices(
        enriched, "area", week_total().alias("week_total"), "brand_key", "short_id"
    )
    market_keys = ["area", "fuel", "week_total"]

    brand_totals = offers.groupBy(*market_keys, "brand_key").agg(
        count("*").alias("n"), F.sum("price").alias("total")
    )
    multi_brand_markets = (
        brand_totals.groupBy(*market_keys)
        .agg(
            count("*").alias("n_brands"),
            F.sum("n").alias("market_n"),
            F.sum("total").alias("market_total"),
        )
        .filter(col("n_brands") > 1)
    )
    competitor_mean = (col("market_total") - col("total")) / (
        col("market_n") - col("n")
    )
    ratios = (
        brand_totals.join(multi_brand_markets, market_keys)
        .groupBy("brand_key", "fuel")
        .agg(
            F.sum("n").alias("n_prices"),
            (F.sum(try_divide("total", competitor_mean)) / F.sum("n")).alias(
                "price_ratio"
            ),
        )
    )
    comparable_offers = offers.join(multi_brand_markets, market_keys, "left_semi")
    station_counts = comparable_offers.groupBy("brand_key", "fuel").agg(
        count_distinct("short_id").alias("n_stations")
    )
    return station_counts.join(ratios, ["brand_key", "fuel"])


def pivot_prices_by_zone(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Pivot the trailing year to one row per slot, with a ``{fuel}_{zone}`` mean-price column per fuel and postal zone."""
    zones = stations.select("short_id", postal_zone().alias("zone")).filter(
        col("zone").isNotNull()
    )
    enriched = lookup_join(
        filter_trailing_days(prices, YEAR_DAYS), zones, ["short_id"], row_id="day_hours"
    )
    fuels = ("diesel", "e10", "e5")
    zone_means = enriched.groupBy("day_hours", "zone").agg(
        *(avg(positive_or_null(fuel)).alias(fuel) for fuel in fuels)
    )
    return zone_means.groupBy("day_hours").agg(
        *(
            F.max(when(col("zone") == zone, col(fuel))).alias(f"{fuel}_{zone}")
            for zone in POSTAL_ZONES
            for fuel in fuels
        )
    )
