"""Build coloured map markers from weekly prices, with one map per fuel and sampled week."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    percentile,
    struct,
    when,
)

from tickgrid.functions.clock import week_string, week_total
from tickgrid.functions.colours import bin_colour, colour_bin
from tickgrid.functions.geo import has_valid_coordinates
from tickgrid.functions.prices import blended_price
from tickgrid.functions.text import display_name, popup_html, postal_area
from tickgrid.operators.fuels import unpivot_positive_prices
from tickgrid.operators.ranking import summarize_distribution, with_global_row_number
from tickgrid.runtime import materialize
from tickgrid.schemas import FUELS

MAP_KEY = ["fuel", "week_total"]
MAP_WEEKS = 4
SAMPLE_INTERVAL_WEEKS = 13
# Number of most recent weeks that the sample is drawn from.
SAMPLED_SPAN = (MAP_WEEKS - 1) * SAMPLE_INTERVAL_WEEKS + 1
SCALE_PERCENTILES = {"lo": 0.05, "hi": 0.95}
POPUP_FIELDS = {"Name": "display_name", "e10": "e10", "e5": "e5", "diesel": "diesel"}


@dataclass(frozen=True)
class MarkerStyle:
    """A marker's coordinate columns, radius in pixels, and popup and tooltip fields.

    ``popup`` and ``tooltip`` map captions to columns. By default the popup shows all columns and there is no tooltip.
    """

    x: str = "longitude"
    y: str = "latitude"
    radius: int = 5
    popup: Mapping[str, str] | None = None
    tooltip: Mapping[str, str] | None = None

    def columns(self, df: DataFrame) -> dict[str, Column]:
        """Return the columns a map layer needs to render ``df`` in this style."""
        _require_coordinates(df, (self.y, self.x))
        return {
            "x": col(self.x),
            "y": col(self.y),
            "radius": lit(self.radius),
            "popup": popup_html(df.schema, self.popup),
            "tooltip": (
                popup_html(df.schema, self.tooltip)
                if self.tooltip
                else lit(None).cast("string")
            ),
        }


STATION_STYLE = MarkerStyle(popup=POPUP_FIELDS)
AREA_STYLE = MarkerStyle(
    x="centre_x",
    y="centre_y",
    radius=6,
    popup={"area": "area", "price": "price"},
    tooltip={"area": "area", "n_stations": "n_stations"},
)


def _require_coordinates(
    df: DataFrame, axes: Sequence[str] = ("latitude", "longitude")
) -> None:
    missing = [axis for axis in axes if axis not in df.columns]
    if missing:
        raise ValueError(
            f"cannot place markers without {' and '.join(missing)}; found {', '.join(df.columns)}"
        )


def with_station_locations(weekly: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join each station's coordinates and ``display_name`` onto its weekly rows."""
    _require_coordinates(stations)
    locations = stations.select(
        "short_id", "latitude", "longitude", display_name().alias("display_name")
    )
    return weekly.join(locations, "short_id", "left")


def filter_complete_rows(weekly: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep weekly rows with coordinates, a name and all three prices, so that all maps show the same stations."""
    named_rows = with_station_locations(weekly, stations).filter(
        col("display_name").isNotNull()
    )
    return named_rows.dropna(subset=[*FUELS, "latitude", "longitude"])


def with_week_keys(weeks: DataFrame) -> DataFrame:
    """Add ``week_total`` and ``week_string``."""
    return weeks.withColumns({"week_total": week_total(), "week_string": week_string()})


def collect_distinct_weeks(df: DataFrame) -> set[int]:
    """Collect the distinct ``week_total`` values to the driver."""
    return {week for (week,) in df.select(week_total()).distinct().collect()}


def sample_weeks(available_weeks: Iterable[int]) -> list[int]:
    """Return the latest week and every 13th available week before it, up to ``MAP_WEEKS`` in total, latest first."""
    return sorted(available_weeks, reverse=True)[:SAMPLED_SPAN:SAMPLE_INTERVAL_WEEKS]


def build_week_lookup(spark: SparkSession, weeks: Sequence[int]) -> DataFrame:
    """Return one row per week with its ISO year, ISO week and week keys."""
    week = col("week")
    weeks_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(weeks)).cast("array<int>")).alias("week")
    )
    return with_week_keys(
        weeks_df.select(
            (week / 100).cast("int").alias("iso_year"), (week % 100).alias("iso_week")
        )
    )


def build_map_rows(
    weekly: DataFrame, stations: DataFrame, weeks: Sequence[int] | None = None
) -> DataFrame:
    """Return the complete rows for ``weeks`` (the sampled weeks by default), with their blended price."""
    complete_rows = filter_complete_rows(weekly, stations)
    weeks = list(
        sample_weeks(collect_distinct_weeks(complete_rows)) if weeks is None else weeks
    )
    # Only the predicate on the plain iso_week column is pushed down to the scan.
    is_selected_week = col("iso_week").isin(
        [week % 100 for week in weeks]
    ) & week_total().isin(weeks)
    return with_week_keys(complete_rows.filter(is_selected_week)).select(
        "week_total",
        "short_id",
        "week_string",
        "e10",
        "e5",
        "diesel",
        "latitude",
        "longitude",
        "display_name",
        blended_price().alias("blended_price"),
    )


def build_map_points(map_rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot to one row per map and station, with its coordinates and ``price``."""
    _require_coordinates(map_rows)
    return map_rows.unpivot(
        ["week_total", "short_id", "latitude", "longitude", *extra_cols],
        list(FUELS),
        "fuel",
        "price",
    )


def compute_scale_bounds(points: DataFrame) -> DataFrame:
    """Return the ``lo`` and ``hi`` prices of each map's colour scale, using percentiles so outliers do not distort it."""
    return summarize_distribution(points, MAP_KEY, "price", SCALE_PERCENTILES).select(
        *MAP_KEY, *SCALE_PERCENTILES
    )


def build_markers(map_rows: DataFrame, style: MarkerStyle | None = None) -> DataFrame:
    """Return each map's stations with a 1-based ``draw_order`` by ascending price, a colour and any ``style`` columns.

    A single global sort numbers all points, and each scale's bounds are derived from that ordering.
    """
    style_cols = style.columns(map_rows) if style else {}
    points = build_map_points(map_rows.withColumns(style_cols), *style_cols)
    numbered = with_global_row_number(
        points, [*MAP_KEY, "price", "short_id"], "_position"
    )
    scaled = numbered.select("*", _scale_lookup(numbered).alias("_scale")).select(
        "*", "_scale.*"
    )
    ordered = scaled.withColumn(
        "draw_order", (col("_position") - col("_first") + 1).cast("int")
    )
    return _with_colours(ordered.drop("_scale", "_position", "_first"))


def build_area_markers(map_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one coloured marker per map and postal area, with its centroid, station count and median price."""
    areas = (
        stations.filter(has_valid_coordinates())
        .select("short_id", postal_area().alias("area"))
        .dropna()
    )
    rows_with_area = map_rows.join(areas, "short_id")
    prices = materialize(
        unpivot_positive_prices(
            rows_with_area, "week_total", "area", "longitude", "latitude"
        )
    )
    area_keys = [*MAP_KEY, "area"]
    centroids = prices.groupBy(*area_keys).agg(
        avg("longitude").alias("centre_x"), avg("latitude").alias("centre_y")
    )
    medians = summarize_distribution(prices, area_keys, "price", {"price": 0.5}).select(
        *area_keys, col("n").alias("n_stations"), "price"
    )
    # Window partitions stay small: a map has at most 100 areas.
    map_window = Window.partitionBy(*MAP_KEY)
    bounds = {
        name: percentile("price", quantile).over(map_window)
        for name, quantile in SCALE_PERCENTILES.items()
    }
    return _with_colours(centroids.join(medians, area_keys).withColumns(bounds))


def _with_colours(points: DataFrame) -> DataFrame:
    binned = points.withColumn("bin", colour_bin(col("price"), col("lo"), col("hi")))
    return binned.withColumn("colour", bin_colour(col("bin")))


def _scale_lookup(numbered: DataFrame) -> Column:
    """Return a struct of the ``_first`` position and scale bounds of a point's map. Collects only four prices per map."""
    position = col("_position")
    extents = (
        numbered.groupBy(*MAP_KEY)
        .agg(F.min(position), count("*"))
        .drop(*MAP_KEY)
        .collect()
    )
    ranks_by_start = {
        start: {
            name: quantile * (size - 1) for name, quantile in SCALE_PERCENTILES.items()
        }
        for start, size in extents
    }
    required_positions = [
        start + int(rank) + offset
        for start, ranks in ranks_by_start.items()
        for rank in ranks.values()
        for offset in (0, 1)
    ]
    price_by_position = dict(
        numbered.filter(position.isin(required_positions))
        .select(position, "price")
        .collect()
    )

    def interpolate_bound(start: int, rank: float) -> Column:
        lower = price_by_position[start + math.floor(rank)]
        upper = price_by_position[start + math.ceil(rank)]
        fraction = rank % 1
        return lit(
            lower if lower == upper else lower * (1 - fraction) + upper * fraction
        )

    scale = lit(None).cast("struct<_first: bigint, lo: double, hi: double>")
    for start, ranks in sorted(ranks_by_start.items()):
        fields = (
            interpolate_bound(start, rank).alias(name) for name, rank in ranks.items()
        )
        scale = when(
            position >= start, struct(lit(start).alias("_first"), *fields)
        ).otherwise(scale)
    return scale


def build_legend(markers: DataFrame) -> DataFrame:
    """Return each map's legend: the non-empty bins with their colours, marker counts and scale bounds."""
    bin_counts = markers.groupBy(*MAP_KEY, "bin", "colour", "lo", "hi").agg(
        count("*").alias("n_markers")
    )
    return bin_counts.select(*MAP_KEY, "bin", "colour", "n_markers", "lo", "hi")
