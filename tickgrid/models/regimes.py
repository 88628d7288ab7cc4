"""Change point detection for persistent shifts in a station's price level relative to the market.

A station's weekly *level* is the median, across its fuels, of its ratio to the market. For each
week, the eight preceding priced weeks are compared with the eight starting at that week. Medians
make the comparison robust to single outlier weeks and short promotions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    median,
    size,
    struct,
    transform,
)

from tickgrid.functions.clock import week_number
from tickgrid.functions.numbers import array_median
from tickgrid.models.levels import with_market_ratios
from tickgrid.operators.fuels import unpivot_positive_prices

REGIME_WEEKS = 8
MIN_REGIME_WEEKS = 5
MIN_SHIFT = 0.02
MIN_SCORE = 6.0
MIN_NOISE = 0.001

_WEEK_KEYS = ["iso_year", "iso_week"]


def detect_regime_breaks(weekly: DataFrame, min_shift: float = MIN_SHIFT) -> DataFrame:
    """Return the first week of each new regime, with the levels before and after it.

    A break requires a level ``shift`` of at least ``min_shift`` and a ``score`` (the shift divided
    by the noise around the two levels) of at least ``MIN_SCORE``. Among neighbouring candidates,
    the week that best separates the levels is reported. ``is_latest`` flags each station's most
    recent break, where a forecast's training data should start.
    """
    candidates = _find_candidate_breaks(_compute_weekly_levels(weekly), min_shift)
    station_window = Window.partitionBy("short_id")
    neighbour_window = station_window.orderBy(week_number()).rangeBetween(
        1 - REGIME_WEEKS, REGIME_WEEKS - 1
    )
    breaks = candidates.withColumn(
        "best", F.max("merit").over(neighbour_window)
    ).filter(col("merit") == col("best"))
    breaks = breaks.withColumn(
        "is_latest", week_number() == F.max(week_number()).over(station_window)
    )
    return breaks.select(
        "short_id",
        *_WEEK_KEYS,
        "level_before",
        "level_after",
        "shift",
        "score",
        "is_latest",
    )


def _compute_weekly_levels(weekly: DataFrame) -> DataFrame:
    """Return per station and week the median ratio to the market (``level``) and to its own median prices (``own``)."""
    ratios = with_market_ratios(
        unpivot_positive_prices(weekly, "short_id", *_WEEK_KEYS)
    ).repartition("short_id")
    return (
        ratios.withColumn(
            "own",
            col("price") / median("price").over(Window.partitionBy("short_id", "fuel")),
        )
        .groupBy("short_id", *_WEEK_KEYS)
        .agg(median("ratio").alias("level"), median("own").alias("own"))
    )


def _find_candidate_breaks(levels: DataFrame, min_shift: float) -> DataFrame:
    """Return the weeks that qualify as a break. ``merit`` is the error reduction from fitting two levels instead of one."""
    station_window = Window.partitionBy("short_id").orderBy(*_WEEK_KEYS)
    frames = {
        "before": station_window.rowsBetween(-REGIME_WEEKS, -1),
        "after": station_window.rowsBetween(0, REGIME_WEEKS - 1),
    }
    before, after, level_before, level_after = map(
        col, ("before", "after", "level_before", "level_after")
    )
    shifts = (
        levels.withColumns(
            {side: collect_list("level").over(frame) for side, frame in frames.items()}
        )
        .withColumns(
            {
                f"own_{side}": collect_list("own").over(frame)
                for side, frame in frames.items()
            }
        )
        .filter(least(size(before), size(after)) >= MIN_REGIME_WEEKS)
        .withColumns(
            {"level_before": array_median(before), "level_after": array_median(after)}
        )
        .withColumn("shift", level_after - level_before)
        .filter(F.abs("shift") >= min_shift)
        # Exclude stale prices, which drift relative to the market without the station changing anything.
        .filter(array_median(col("own_before")) != array_median(col("own_after")))
    )

    pooled = concat(before, after)
    residuals = concat(
        _absolute_deviations(before, level_before),
        _absolute_deviations(after, level_after),
    )
    is_persistent = (
        least(
            _count_closer_weeks(before, level_before, level_after),
            _count_closer_weeks(after, level_after, level_before),
        )
        >= MIN_REGIME_WEEKS
    )
    score = F.abs("shift") / greatest(array_median(residuals), lit(MIN_NOISE))
    split_gain = struct(
        _array_sum(_absolute_deviations(pooled, array_median(pooled)))
        - _array_sum(residuals),
        *_WEEK_KEYS,
    )
    return shifts.withColumns({"score": score, "merit": split_gain}).filter(
        is_persistent & (col("score") >= MIN_SCORE)
    )


def _absolute_deviations(values: Column, centre: Column) -> Column:
    return transform(values, lambda x: F.abs(x - centre))


def _count_closer_weeks(values: Column, level: Column, other_level: Column) -> Column:
    return size(F.filter(values, lambda x: F.abs(x - level) < F.abs(x - other_level)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
