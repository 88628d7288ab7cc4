"""Entry points that fit each model on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickgrid.functions.clock import DAY, local_today
from tickgrid.models import (
    clusters,
    forecast,
    gaps,
    levels,
    price_index,
    regimes,
    waiting,
)
from tickgrid.operators.activity import newest_slot
from tickgrid.plans.warehouse import Warehouse
from tickgrid.runtime import materialize_with_cleanup
from tickgrid.sources.inputs import InputTables

HELD_OUT_DAYS = 7


def _get_latest_date(prices: DataFrame) -> date:
    latest_slot = newest_slot(prices)
    return latest_slot.date() if latest_slot else local_today()


def forecast_day_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the half-hourly forecast for the latest stored date, alongside the held-out actual prices."""
    prices = InputTables(spark, data_dir).prices
    table = Warehouse.scratch(spark).forecasts
    forecast.publish_day_curves(prices, _get_latest_date(prices), table)
    return table.read()


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors of three simple day-ahead forecasts over the full history."""
    return forecast.backtest(InputTables(spark, data_dir).prices)


def wait_or_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that e10 is cheaper two hours later, and the outcome, for the last seven days."""
    prices = InputTables(spark, data_dir).prices
    holdout_start = _get_latest_date(prices) - (HELD_OUT_DAYS - 1) * DAY
    predictions = materialize_with_cleanup(
        spark, lambda: waiting.estimate_drop_probabilities(prices, holdout_start)
    )
    return predictions.filter(col("dropped").isNotNull())


def station_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by the shape of their daily e10 price curve."""
    return clusters.cluster_station_profiles(
        clusters.build_daily_profiles(InputTables(spark, data_dir).prices)
    )


def expected_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced station's observed price level and the level predicted from its brand and location."""
    inputs = InputTables(spark, data_dir)
    predictions = levels.predict_price_levels(
        levels.compute_price_levels(inputs.weekly), inputs.stations
    )
    return predictions.filter(col("price_level").isNotNull())


def pricing_regime_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which a station's price level shifted persistently relative to the market."""
    return regimes.detect_regime_breaks(InputTables(spark, data_dir).weekly)


def weekly_gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed prices for each station's missing weeks and out-of-fold estimates for its observed weeks."""
    return gaps.impute_weekly_prices(InputTables(spark, data_dir).weekly)


def adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weekly price index adjusted for stations joining, leaving or skipping weeks."""
    return price_index.compute_weekly_index(InputTables(spark, data_dir).weekly)
