"""Imputation of missing weeks in a station's price history.

The log price is modelled as the weekly market level plus a station offset. The offset changes
slowly, so it is estimated from the weeks around a gap, while the market level is estimated from
the other stations. All estimates are medians, which are robust to mistyped prices.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    expr,
    last,
    lead,
    lit,
    log,
    median,
    percentile_approx,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from tickgrid.functions.clock import MAX_WEEK_NUMBER, week_number
from tickgrid.functions.numbers import array_median, clamp
from tickgrid.operators.fuels import unpivot_positive_prices
from tickgrid.operators.skew import estimate_task_count
from tickgrid.runtime import materialize

N_FOLDS = 5
WINDOW_RADIUS_WEEKS = 4
# Bound on log prices that keeps exp() from overflowing or underflowing.
MAX_LOG_VALUE = 700.0

_SERIES_KEYS = ["short_id", "fuel", "hidden"]
_MARKET_KEYS = ["fuel", "hidden", "week"]


def impute_weekly_prices(weekly: DataFrame) -> DataFrame:
    """Return an ``estimate`` and a linearly interpolated ``baseline`` for each week from a series' first to last price.

    A week with an ``actual`` price is estimated with its ``fold`` held out across all stations, so
    its error is out-of-sample. Real gaps are estimated from all prices.
    """
    dense_weeks = materialize(_densify_weeks(weekly))
    # Repartition before exploding by fold so each week is shuffled once; size the tasks for the exploded row count.
    expanded = _expand_folds(
        dense_weeks.repartition(
            estimate_task_count(
                weekly.sparkSession, dense_weeks.count() * (N_FOLDS + 1)
            ),
            "short_id",
        )
    )
    series_window = Window.partitionBy(*_SERIES_KEYS)
    log_price = log("known")

    # Missing expensive or cheap stations would bias a plain median, so the market level is fitted in two passes.
    median_offset = median(log_price - col("level")).over(series_window)
    centred = _with_market_level(expanded, expanded, log_price).withColumn(
        "centred", log_price - median_offset
    )
    fitted = _with_market_level(expanded, centred, col("centred")).withColumn(
        "distance", log_price - col("level")
    )

    nearby_offsets = collect_list("distance").over(
        series_window.orderBy("week").rowsBetween(
            -WINDOW_RADIUS_WEEKS, WINDOW_RADIUS_WEEKS
        )
    )
    known_point = when(col("known").isNotNull(), struct("week", "known", "distance"))
    # The week being estimated has a null point, so lead() can skip the current row, which avoids a second sort.
    prev_point = last("point", ignorenulls=True).over(series_window.orderBy("week"))
    next_point = expr(
        f"lead(point) IGNORE NULLS OVER (PARTITION BY {', '.join(_SERIES_KEYS)} ORDER BY week)"
    )
    features = fitted.withColumn("point", known_point).withColumns(
        {"around": nearby_offsets, "earlier": prev_point, "later": next_point}
    )
    target_rows = features.filter(
        col("hidden") == when(col("actual").isNull(), N_FOLDS).otherwise(col("fold"))
    )

    baseline = _interpolate_linear(col("earlier"), col("later"))
    offset = coalesce(
        array_median(col("around")), "earlier.distance", "later.distance", lit(0.0)
    )
    log_estimate = coalesce(col("level") + offset, log(baseline), lit(0.0))
    estimate = exp(clamp(log_estimate, -MAX_LOG_VALUE, MAX_LOG_VALUE))
    key_cols = ["short_id", "fuel", "iso_year", "iso_week"]
    return target_rows.select(
        *key_cols,
        "fold",
        "actual",
        baseline.alias("baseline"),
        estimate.alias("estimate"),
    )


def _densify_weeks(weekly: DataFrame) -> DataFrame:
    prices = unpivot_positive_prices(weekly, "short_id", week_number().alias("priced"))
    next_priced_week = lead("priced").over(
        Window.partitionBy("short_id", "fuel").orderBy("priced")
    )
    spans = prices.withColumn("until", coalesce(next_priced_week - 1, "priced")).filter(
        col("until") >= col("priced")
    )
    week = col("week")
    week_of_year = (week - 1) % MAX_WEEK_NUMBER + 1
    return spans.withColumn("week", explode(sequence("priced", "until"))).select(
        "short_id",
        "fuel",
        week,
        ((week - week_of_year) / MAX_WEEK_NUMBER).cast("int").alias("iso_year"),
        week_of_year.alias("iso_week"),
        pmod(col("short_id") % N_FOLDS + week_of_year, N_FOLDS)
        .cast("int")
        .alias("fold"),
        when(week == col("priced"), col("price")).alias("actual"),
    )


def _expand_folds(weeks: DataFrame) -> DataFrame:
    """Replicate each week once per ``hidden`` fold and once with no holdout; ``known`` is the price unless held out."""
    expanded = weeks.withColumn("hidden", explode(sequence(lit(0), lit(N_FOLDS))))
    return expanded.withColumn(
        "known", when(col("fold") != col("hidden"), col("actual"))
    )


def _with_market_level(
    df: DataFrame, observations: DataFrame, value: Column
) -> DataFrame:
    levels = materialize(
        observations.groupBy(*_MARKET_KEYS).agg(
            percentile_approx(value, 0.5).alias("level")
        )
    )
    # Safe to broadcast: the row count is bounded by the number of calendar weeks.
    return df.join(broadcast(levels), _MARKET_KEYS)


def _interpolate_linear(prev_point: Column, next_point: Column) -> Column:
    fraction = try_divide(
        col("week") - prev_point.week, next_point.week - prev_point.week
    )
    return coalesce(
        prev_point.known + (next_point.known - prev_point.known) * fraction,
        prev_point.known,
        next_point.known,
    )
