"""Parsing of declared opening hours and detection of ticks reported outside them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    try_variant_get,
    when,
)

from tickgrid.functions.clock import (
    MINUTES_PER_DAY,
    iso_weekday,
    local_day,
    local_minute,
)
from tickgrid.functions.text import parse_strict_json
from tickgrid.operators.dimension import get_latest_listings
from tickgrid.operators.skew import lookup_join
from tickgrid.operators.ticks import has_required_keys
from tickgrid.runtime import materialize

_CLOCK_TIME_PATTERN = r"\A(([01][0-9]|2[0-3]):[0-5][0-9]|24:00)\z"
_STATION_WEEKDAY_KEY = ["uuid", "iso_weekday"]


def parse_declared_hours(snapshots: DataFrame) -> DataFrame:
    """Parse the latest declared hours into disjoint minute ranges ``[start, end)`` per station and weekday.

    Malformed documents and entries are skipped. A period that crosses midnight continues on the next day.
    """
    latest_listings = get_latest_listings(snapshots, ("openingtimes_json",))
    hours = try_variant_get(
        parse_strict_json(col("openingtimes_json")), "$.hours", "array<variant>"
    )
    opens = col("opens")
    closes = col("closes")
    day = col("day").cast("int")
    entries = (
        latest_listings.select("uuid", explode(hours).alias("entry"))
        .select(
            "uuid",
            _parse_minute_of_day("from").alias("opens"),
            _parse_minute_of_day("to").alias("closes"),
            explode(try_variant_get("entry", "$.days", "array<string>")).alias("day"),
        )
        .dropna()
        .filter(col("day").rlike(r"\A[1-7]\z"))
    )

    def build_period(weekday: Column, start: Column, end: Column) -> Column:
        return struct(
            weekday.alias("iso_weekday"), start.alias("start"), end.alias("end")
        )

    is_overnight = closes <= opens
    same_day = build_period(
        day, opens, when(is_overnight, MINUTES_PER_DAY).otherwise(closes)
    )
    next_day = build_period(
        day % 7 + 1, lit(0), when(is_overnight, closes).otherwise(0)
    )
    periods = entries.select("uuid", inline(array(same_day, next_day)))

    preceding_window = (
        Window.partitionBy(*_STATION_WEEKDAY_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = periods.withColumn(
        "start", greatest("start", F.max("end").over(preceding_window))
    )
    return trimmed.filter(col("start") < col("end"))


def count_ticks_outside_hours(snapshots: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count open minutes, ticks and out-of-hours ticks for all seven weekdays of each station with declared hours."""
    periods = parse_declared_hours(snapshots)
    # Periods are disjoint, so the collected list is bounded by the number of minutes in a day.
    open_days = periods.groupBy(*_STATION_WEEKDAY_KEY).agg(
        F.sum(col("end") - col("start")).cast("int").alias("open_minutes"),
        collect_list(struct("start", "end")).alias("periods"),
    )
    station_weekdays = (
        periods.select("uuid")
        .distinct()
        .withColumn("iso_weekday", explode(sequence(lit(1), lit(7))))
    )
    schedule = materialize(
        station_weekdays.join(open_days, _STATION_WEEKDAY_KEY, "left")
    )

    valid_ticks = ticks.filter(has_required_keys()).select(
        "tick_id",
        col("station_uuid").alias("uuid"),
        iso_weekday(local_day("tick_time")).alias("iso_weekday"),
        local_minute("tick_time").alias("minute"),
    )
    minute = col("minute")
    is_within_hours = exists(
        "periods", lambda period: (period.start <= minute) & (minute < period.end)
    )
    counts = (
        lookup_join(valid_ticks, schedule, _STATION_WEEKDAY_KEY)
        .groupBy(*_STATION_WEEKDAY_KEY)
        .agg(
            count("*").alias("n_ticks"),
            (count("*") - count_if(is_within_hours)).alias("n_outside"),
        )
    )
    return schedule.drop("periods").join(counts, _STATION_WEEKDAY_KEY, "left").fillna(0)


def _parse_minute_of_day(field: str) -> Column:
    text = try_variant_get("entry", f"$.{field}", "string")
    return when(
        text.rlike(_CLOCK_TIME_PATTERN),
        text.substr(1, 2).try_cast("int") * 60 + text.substr(4, 2).try_cast("int"),
    )
