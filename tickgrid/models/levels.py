"""Observed and predicted station price levels relative to the market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    floor,
    lit,
    log,
    lower,
    median,
    pmod,
    sequence,
    trim,
    when,
)

from tickgrid.functions.geo import has_valid_coordinates
from tickgrid.functions.numbers import clamp
from tickgrid.functions.text import brand_key, postal_area, postal_zone
from tickgrid.operators.fuels import unpivot_positive_prices
from tickgrid.operators.ranking import summarize_distribution
from tickgrid.runtime import materialize

N_FOLDS = 5
# Residuals are clipped to this bound, in log price, to limit any single station's influence on an effect.
MAX_RESIDUAL = 0.05


def with_market_ratios(prices: DataFrame) -> DataFrame:
    """Add ``ratio``, each weekly price divided by the exact median over all stations for that fuel and week."""
    market_keys = ["fuel", "iso_year", "iso_week"]
    market_medians = summarize_distribution(
        prices, market_keys, "price", {"market": 0.5}
    ).select(*market_keys, "market")
    return prices.join(broadcast(market_medians), market_keys).withColumn(
        "ratio", col("price") / col("market")
    )


def compute_price_levels(weekly: DataFrame, fuel: str = "e10") -> DataFrame:
    """Return each station's ``price_level``, the median of its weekly ratios to the market."""
    prices = unpivot_positive_prices(weekly, "short_id", "iso_year", "iso_week").filter(
        col("fuel") == fuel
    )
    return (
        with_market_ratios(prices)
        .groupBy("short_id")
        .agg(median("ratio").alias("price_level"))
    )


def predict_price_levels(levels: DataFrame, stations: DataFrame) -> DataFrame:
    """Predict each station's ``expected_level`` from brand and location, alongside its ``price_level`` if known.

    The model is additive in the log level, with one effect per feature. Each effect is the mean
    residual after the preceding features, shrunk towards 0 for values with few stations. All folds
    are fitted together, and each station gets an out-of-fold prediction.
    """
    grid_cell = when(
        has_valid_coordinates(),
        concat_ws("/", *(floor(col(axis) * 4) for axis in ("latitude", "longitude"))),
    )
    features = {
        "brand": brand_key(),
        "zone": postal_zone(),
        "area": postal_area(),
        "city": lower(trim("city")),
        "cell": grid_cell,
    }
    # (feature, shrinkage) pairs, where shrinkage is the station count at which an effect gets half weight.
    steps = (
        ("zone", 5),
        ("brand", 4),
        ("city", 2),
        ("area", 6),
        ("cell", 8),
        ("brand", 4),
    )

    df = stations.join(levels, "short_id", "left").select(
        "short_id",
        pmod("short_id", N_FOLDS).cast("int").alias("fold"),
        "price_level",
        *(feature.alias(name) for name, feature in features.items()),
        lit(0.0).alias("fitted"),
        explode(sequence(lit(0), lit(N_FOLDS - 1))).alias("held_out"),
    )
    is_held_out = col("fold") == col("held_out")
    residual = clamp(log("price_level") - col("fitted"), -MAX_RESIDUAL, MAX_RESIDUAL)
    for feature, shrinkage in steps:
        df = materialize(df)
        training = df.filter(~is_held_out & col("price_level").isNotNull())
        effects = training.groupBy("held_out", feature).agg(
            (F.sum(residual) / (count("*") + shrinkage)).alias("effect")
        )
        df = df.join(effects, ["held_out", feature], "left")
        df = df.withColumn("fitted", col("fitted") + coalesce("effect", lit(0.0))).drop(
            "effect"
        )
    return df.filter(is_held_out).select(
        "short_id", "fold", "price_level", exp("fitted").alias("expected_level")
    )
