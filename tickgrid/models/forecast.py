"""Day-ahead price curve forecasts and the naive baselines used to benchmark them."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    inline,
    lit,
    map_from_entries,
    median,
    min_by,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
)

from tickgrid.functions.clock import (
    DAY,
    MINUTES_PER_DAY,
    SLOT_DURATION,
    DayRange,
    day_of,
    minute_of_day,
    timestamp_ntz_lit,
)
from tickgrid.functions.numbers import array_median
from tickgrid.operators.fuels import (
    aggregate_by_fuel,
    min_price_per_slot,
    unpivot_positive_prices,
)
from tickgrid.operators.resample import HALF_HOUR_GRID
from tickgrid.runtime import materialize
from tickgrid.schemas import FORECASTS_SCHEMA, FUELS
from tickgrid.sources.published import PublishedTable

HISTORY_DAYS = 30
# Half-life of the exponential decay that weights past days in a station's price level.
LEVEL_HALF_LIFE_DAYS = 2
# Prices that deviate from their typical level by more than this fraction are treated as data entry errors.
MAX_RATIO_DEVIATION = 0.2

_MINUTE = timedelta(minutes=1)
_SERIES_KEYS = ["short_id", "fuel"]


def forecast_day_curves(prices: DataFrame, target_date: date) -> DataFrame:
    """Forecast each half hour of ``target_date`` from the prior 30 days, for each station and fuel priced in that time.

    The forecast is the product of the expected market level for the day, the station's recent level
    relative to the market, and its typical ratio of price to daily median at that time of day.
    ``baseline`` is the station's latest daily median, and ``actual`` is the observed price, if available.
    """
    day_window = Window.partitionBy("short_id", "age")
    history = (
        min_price_per_slot(
            prices.filter(
                DayRange(target_date - HISTORY_DAYS * DAY, target_date).holds_slot()
            )
        )
        .withColumn("age", datediff(lit(target_date), day_of()))
        .repartition("short_id")
        .withColumns(
            {f"{fuel}_median": median(fuel).over(day_window) for fuel in FUELS}
        )
    )
    intraday_shapes = aggregate_by_fuel(
        history,
        ["short_id", minute_of_day().alias("minute")],
        lambda fuel: [
            avg(_null_if_outlier(col(fuel) / col(f"{fuel}_median"))).alias("shape")
        ],
    )
    daily_medians = aggregate_by_fuel(
        history,
        ["short_id", "age"],
        lambda fuel: [F.max(f"{fuel}_median").alias("median")],
    )

    slot_minutes = sequence(
        lit(HALF_HOUR_GRID.opening_hour * 60),
        lit(MINUTES_PER_DAY - 1),
        lit(SLOT_DURATION // _MINUTE),
    )
    target_prices = min_price_per_slot(
        prices.filter(DayRange(target_date, target_date + DAY).holds_slot())
    )
    actuals = unpivot_positive_prices(
        target_prices, "short_id", "day_hours"
    ).withColumnRenamed("price", "actual")
    return (
        _forecast_levels(materialize(daily_medians.dropna()))
        .withColumn("minute", explode(slot_minutes))
        .join(intraday_shapes, [*_SERIES_KEYS, "minute"], "left")
        .withColumn(
            "day_hours", timestamp_ntz_lit(target_date) + lit(_MINUTE) * col("minute")
        )
        .withColumn("forecast", col("level") * coalesce("shape", lit(1.0)))
        .join(actuals, [*_SERIES_KEYS, "day_hours"], "left")
        .select(*FORECASTS_SCHEMA.names)
    )


def publish_day_curves(
    prices: DataFrame, target_date: date, table: PublishedTable
) -> None:
    """Overwrite the ``target_date`` partition of ``table`` with its forecast curves, leaving other days unchanged."""
    table.replace_partitions(
        forecast_day_curves(prices, target_date), cleared=[str(target_date)]
    )


def backtest(prices: DataFrame) -> DataFrame:
    """Compute MAE and RMSE per date and fuel for three same-slot baselines: previous day, previous week, 7-day mean."""
    baseline_frames = {
        "yesterday": (-1, -1),
        "last_week": (-7, -7),
        "mean_7d": (-7, -1),
    }
    slot_window = Window.partitionBy("short_id", "minute").orderBy("day_number")
    series = min_price_per_slot(prices).withColumns(
        {"minute": minute_of_day(), "day_number": unix_date(day_of())}
    )
    errors = series.withColumns(
        {
            f"{fuel}_{method}": col(fuel)
            - avg(fuel).over(slot_window.rangeBetween(*frame))
            for fuel in FUELS
            for method, frame in baseline_frames.items()
        }
    )

    def compute_metrics(fuel: str, method: str) -> Column:
        error = col(f"{fuel}_{method}")
        return struct(
            lit(method).alias("method"),
            count(error).alias("n_predictions"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        ).alias(method)

    metrics = aggregate_by_fuel(
        errors,
        [day_of().alias("local_day")],
        lambda fuel: [compute_metrics(fuel, m) for m in baseline_frames],
    )
    return metrics.select("local_day", "fuel", inline(array(*baseline_frames))).filter(
        col("n_predictions") > 0
    )


def _null_if_outlier(ratio: Column) -> Column:
    return when(F.abs(ratio - 1) <= MAX_RATIO_DEVIATION, ratio)


def _forecast_levels(daily_medians: DataFrame) -> DataFrame:
    """Compute each series' ``baseline`` and expected median ``level`` at age 0 from daily medians by ``age`` in days."""
    with_series_median = daily_medians.withColumn(
        "usual", median("median").over(Window.partitionBy(*_SERIES_KEYS))
    )
    relative_levels = with_series_median.withColumn(
        "relative", _null_if_outlier(col("median") / col("usual"))
    )
    weight = when(
        col("relative").isNotNull(), F.pow(0.5, col("age") / LEVEL_HALF_LIFE_DAYS)
    )
    market_adjusted_level = F.sum(weight * col("median") * col("market_move")) / F.sum(
        weight
    )
    # The market factors are safe to broadcast: one row per fuel and day of history.
    return (
        relative_levels.join(
            broadcast(_forecast_market_factors(relative_levels)),
            ["fuel", "age"],
            "left",
        )
        .groupBy(*_SERIES_KEYS)
        .agg(
            min_by("median", "age").alias("baseline"),
            coalesce(market_adjusted_level, F.max("usual")).alias("level"),
        )
    )


def _forecast_market_factors(relative_levels: DataFrame) -> DataFrame:
    """Estimate the factor by which the market level changes from each past day to the target date.

    The latest market level is extrapolated using the median change between the same weekdays in previous weeks.
    """
    daily_market = (
        relative_levels.groupBy("fuel", "age")
        .agg(avg("relative").alias("market"))
        .dropna()
    )
    market_history = daily_market.groupBy("fuel").agg(
        map_from_entries(collect_list(struct("age", "market"))).alias("levels"),
        F.min("age").alias("newest"),
    )
    level_by_age = col("levels")
    min_age = col("newest")
    weekday_ratios = array_compact(
        array(
            *(
                level_by_age[age] / level_by_age[min_age + age]
                for age in range(7, HISTORY_DAYS, 7)
            )
        )
    )
    expected_level = level_by_age[min_age] * coalesce(
        array_median(weekday_ratios), lit(1.0)
    )
    daily_levels = market_history.select(
        "fuel",
        expected_level.alias("expected"),
        explode(level_by_age).alias("age", "market"),
    )
    return daily_levels.select(
        "fuel", "age", (col("expected") / col("market")).alias("market_move")
    )
