"""Entry points that run the analytics queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tickgrid.analytics import (
    competition,
    lineage,
    patterns,
    regions,
    sketches,
    stations,
    ticks,
    trends,
)
from tickgrid.operators.activity import newest_slot
from tickgrid.operators.dimension import extend_dimension
from tickgrid.runtime import materialize_with_cleanup, new_scratch_path
from tickgrid.sources.inputs import InputTables
from tickgrid.sources.published import ParquetTable


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's typical intraday price curve, normalized by the daily mean."""
    return patterns.half_hour_profile(InputTables(spark, data_dir).prices)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's day-of-week price profile, normalized by the weekly mean."""
    return patterns.compute_day_of_week_profile(InputTables(spark, data_dir).prices)


def best_refuel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the half-hour slot that most often has each station's lowest price of the day."""
    return patterns.cheapest_half_hour(InputTables(spark, data_dir).prices)


def market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily market price per fuel, with moving averages."""
    return trends.compute_daily_market_prices(InputTables(spark, data_dir).prices)


def fuel_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily price spreads between fuel grades."""
    return trends.compute_daily_spreads(InputTables(spark, data_dir).prices)


def weekly_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week and year-over-year changes in weekly prices."""
    return trends.compute_weekly_price_ratios(InputTables(spark, data_dir).weekly)


def station_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a long-term linear price trend per station and fuel."""
    return trends.fit_linear_trends(InputTables(spark, data_dir).weekly)


def cheapest_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five cheapest stations per postal area, fuel and week."""
    inputs = InputTables(spark, data_dir)
    return regions.find_cheapest_by_area(inputs.weekly, inputs.stations)


def map_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly prices by grid cell at three zoom levels, for maps too dense to show individual stations."""
    inputs = InputTables(spark, data_dir)
    return regions.aggregate_by_grid_cell(inputs.weekly, inputs.stations)


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly price level and dispersion by country, postal zone and postal area."""
    inputs = InputTables(spark, data_dir)
    return regions.rollup_by_region(inputs.weekly, inputs.stations)


def brand_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's price premium or discount relative to competitors in the same area and week."""
    inputs = InputTables(spark, data_dir)
    return regions.compute_brand_ratios(inputs.weekly, inputs.stations)


def wide_zone_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the last 365 days of prices into one mean-price column per fuel and postal zone."""
    inputs = InputTables(spark, data_dir)
    return regions.pivot_prices_by_zone(inputs.prices, inputs.stations)


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) prices per station and fuel."""
    return ticks.compute_daily_ohlc(InputTables(spark, data_dir).ticks)


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity intervals for point-in-time lookups of each station's price."""
    return ticks.build_price_intervals(InputTables(spark, data_dir).ticks)


def time_weighted_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean prices weighted by how long each price was in effect."""
    return ticks.compute_time_weighted_means(InputTables(spark, data_dir).ticks)


def price_change_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and size of price rises and cuts by weekday and hour."""
    return ticks.compute_price_change_stats(InputTables(spark, data_dir).ticks)


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 station dimension, write it to a scratch path and read it back."""
    versions = stations.build_station_versions(InputTables(spark, data_dir).snapshots)
    table = ParquetTable(spark, new_scratch_path(spark, "history"), versions.schema)
    table.replace(versions)
    return table.read()


def station_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations that were added, were removed or returned between consecutive daily snapshots."""
    return stations.compute_station_churn(InputTables(spark, data_dir).snapshots)


def ticks_with_station_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each tick with its station's brand and post code as of the tick's local day."""
    inputs = InputTables(spark, data_dir)
    enriched = stations.join_attributes_as_of(
        inputs.ticks, inputs.snapshots, ("brand", "post_code")
    )
    return enriched.select(
        "tick_id", "station_uuid", "local_day", "snapshot_date", "brand", "post_code"
    )


def reregistered_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match new uuids to the removed stations they replace, so that price histories can be continued."""
    return stations.find_successions(InputTables(spark, data_dir).snapshots)


def cheapest_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest current competitor offer within 5 km, per station and fuel."""
    inputs = InputTables(spark, data_dir)
    return materialize_with_cleanup(
        spark,
        lambda: competition.find_best_nearby_offers(inputs.ticks, inputs.stations),
    )


def local_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into connected components, linking competitors at most 2 km apart."""
    return materialize_with_cleanup(
        spark, lambda: competition.assign_markets(InputTables(spark, data_dir).stations)
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station's e10 price with those of its three nearest competitors."""
    inputs = InputTables(spark, data_dir)
    return competition.compute_price_correlations(inputs.prices, inputs.stations)


def price_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and how quickly a station's nearest competitors follow its e10 price rises."""
    inputs = InputTables(spark, data_dir)
    return competition.compute_price_follow_stats(inputs.ticks, inputs.stations)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the colour-scale bounds (p05, p95) and median of the raw prices, per day and overall."""
    return sketches.estimate_price_quantiles(InputTables(spark, data_dir).ticks)


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active stations per date and over the trailing 30 and 365 days."""
    return sketches.estimate_active_stations(InputTables(spark, data_dir).prices)


def approx_flooding_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: stations that account for a disproportionate share of a daily file's ticks."""
    return sketches.find_heavy_hitter_stations(InputTables(spark, data_dir).ticks)
