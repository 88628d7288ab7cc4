"""Daily, weekly and year-over-year price trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_r2, regr_slope, unix_date, when

from tickgrid.functions.clock import (
    MAX_WEEK_NUMBER,
    day_of,
    iso_week_start,
    week_number,
)
from tickgrid.functions.prices import positive_or_null
from tickgrid.operators.fuels import (
    unpivot_fuels,
    compute_daily_means,
    nullify_non_positive_prices,
    unpivot_positive_prices,
)
from tickgrid.operators.ranking import summarize_distribution
from tickgrid.runtime import materialize
from tickgrid.schemas import FUELS

FUEL_PAIRS = (("e5", "e10"), ("e10", "diesel"))
MIN_TREND_WEEKS = 3


def compute_daily_market_prices(prices_df: DataFrame) -> DataFrame:
    """Compute the mean and median across stations per fuel and day, with 7- and 28-calendar-day moving averages."""
    daily_stats_df = summarize_distribution(
        materialize(compute_daily_means(prices_df)),
        ["fuel", "local_day"],
        "day_mean",
        {"median_price": 0.5},
    )
    fuel_window = Window.partitionBy("fuel").orderBy("day_number")
    return daily_stats_df.withColumn("day_number", unix_date("local_day")).select(
        "fuel",
        "local_day",
        col("n").alias("n_stations"),
        col("mean").alias("mean_price"),
        "median_price",
        *(
            avg("mean")
            .over(fuel_window.rangeBetween(1 - n_days, 0))
            .alias(f"mean_{n_days}d")
            for n_days in (7, 28)
        ),
    )


def compute_daily_spreads(prices_df: DataFrame) -> DataFrame:
    """Summarize price spreads per day and fuel pair, comparing prices at the same station and time."""
    spread_cols = {
        f"{high_fuel}-{low_fuel}": positive_or_null(high_fuel)
        - positive_or_null(low_fuel)
        for high_fuel, low_fuel in FUEL_PAIRS
    }
    wide_df = prices_df.withColumns({"local_day": day_of(), **spread_cols})
    spreads_df = wide_df.unpivot("local_day", list(spread_cols), "fuel_pair", "spread")
    percentiles = {"p05_spread": 0.05, "median_spread": 0.5, "p95_spread": 0.95}
    daily_stats_df = summarize_distribution(
        spreads_df,
        ["local_day", "fuel_pair"],
        "spread",
        percentiles,
        {"n_inverted": col("spread") < 0},
    )
    return daily_stats_df.withColumnsRenamed({"n": "n_rows", "mean": "mean_spread"})


def compute_weekly_price_ratios(weekly_df: DataFrame) -> DataFrame:
    """Return each weekly price with its ratios to the prices exactly one week and exactly one year earlier."""
    numbered_df = nullify_non_positive_prices(weekly_df).withColumn(
        "week_number", week_number()
    )
    station_window = Window.partitionBy("short_id").orderBy("week_number")
    lags = {"week_ratio": 1, "year_ratio": MAX_WEEK_NUMBER}
    ratios_df = numbered_df.withColumns(
        {
            f"{fuel}_{name}": col(fuel)
            / F.max(fuel).over(station_window.rangeBetween(-weeks, -weeks))
            for fuel in FUELS
            for name, weeks in lags.items()
        }
    )

    def build_fuel_columns(fuel: str) -> list[Column]:
        return [
            col(fuel).alias("price"),
            *(col(f"{fuel}_{name}").alias(name) for name in lags),
        ]

    unpivoted_df = unpivot_fuels(
        ratios_df, ["short_id", "iso_year", "iso_week"], build_fuel_columns
    ).filter(col("price").isNotNull())
    return unpivoted_df.select(
        "short_id", "fuel", "iso_year", "iso_week", "price", *lags
    )


def fit_linear_trends(weekly_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of price on calendar time per station and fuel. The slope is in euros per week."""
    points_df = unpivot_positive_prices(
        weekly_df, "short_id", (unix_date(iso_week_start()) / 7).alias("week")
    )
    is_flat = F.min("price") == F.max("price")
    slope = when(is_flat, 0.0).otherwise(regr_slope("price", "week"))
    trends_df = points_df.groupBy("short_id", "fuel").agg(
        count("*").alias("n_weeks"),
        slope.alias("slope"),
        (avg("price") + slope * (F.max("week") - avg("week"))).alias("trend_price"),
        when(~is_flat, regr_r2("price", "week")).alias("r_squared"),
    )
    return trends_df.filter(col("n_weeks") >= MIN_TREND_WEEKS)
