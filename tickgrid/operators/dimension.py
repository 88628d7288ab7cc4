"""The station dimension: stable surrogate keys, latest attributes and display labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by, struct, when

from tickgrid.functions.prices import nan_to_null
from tickgrid.functions.text import address_label
from tickgrid.operators.ranking import with_global_row_number
from tickgrid.runtime import materialize
from tickgrid.schemas import STATION_ATTRIBUTES


def clean_listings(snapshots: DataFrame) -> DataFrame:
    """Drop snapshot rows without a ``uuid`` and replace NaN coordinates with null."""
    valid_rows = snapshots.filter(col("uuid").isNotNull())
    return valid_rows.withColumns(
        {axis: nan_to_null(axis) for axis in ("latitude", "longitude")}
    )


def get_daily_listings(snapshots: DataFrame, *attributes: str) -> DataFrame:
    """Deduplicate to one row per station and day, keeping the row with the highest ``snapshot_id``."""
    return (
        clean_listings(snapshots)
        .groupBy("uuid", "snapshot_date")
        .agg(max_by(struct(*attributes), "snapshot_id").alias("listing"))
        .select("uuid", "snapshot_date", "listing.*")
    )


def get_latest_listings(
    snapshots: DataFrame, attributes: tuple[str, ...] = STATION_ATTRIBUTES
) -> DataFrame:
    """Return each station's ``first_date``, ``last_date`` and the attributes of its latest row."""
    return (
        clean_listings(snapshots)
        .groupBy("uuid")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            max_by(struct(*attributes), struct("snapshot_date", "snapshot_id")).alias(
                "listing"
            ),
        )
        .select("first_date", "last_date", "uuid", "listing.*")
    )


def assign_station_ids(
    stations: DataFrame, first_id: int = 0, by_first_date: bool = False
) -> DataFrame:
    """Assign consecutive ids to distinct stations, ordered by uuid (code-point order) or by ``first_date`` then uuid."""
    return with_global_row_number(
        stations,
        ["first_date", "uuid"] if by_first_date else ["uuid"],
        "short_id",
        first_id,
    )


def match_listings(dimension: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return every stored or listed station with its latest attributes, ``is_listed``, and its existing id or null.

    ``first_date`` is null for existing stations if ``dimension`` does not record it.
    """
    state = struct("last_date", *STATION_ATTRIBUTES)
    existing_first_date = (
        col("first_date") if "first_date" in dimension.columns else lit(None)
    )
    existing = dimension.select(
        "uuid",
        "short_id",
        existing_first_date.alias("known_since"),
        state.alias("before"),
    )
    incoming = get_latest_listings(snapshots).select(
        "uuid", "first_date", state.alias("now")
    )
    first_date = when(col("short_id").isNull(), col("first_date")).otherwise(
        col("known_since")
    )
    return (
        existing.join(incoming, "uuid", "full")
        .withColumns({"first_date": first_date, "state": coalesce("now", "before")})
        .select(
            "short_id",
            "uuid",
            "first_date",
            "state.*",
            col("now").isNotNull().alias("is_listed"),
        )
    )


def build_dimension(snapshots: DataFrame) -> DataFrame:
    """Build a new dimension of all stations in ``snapshots``, with ids starting at 0."""
    return assign_station_ids(get_latest_listings(snapshots))


def extend_dimension(
    dimension: DataFrame, snapshots: DataFrame, by_first_date: bool = False
) -> DataFrame:
    """Upsert newer snapshots into the existing dimension.

    Existing stations keep their ids and delisted stations keep their rows, because prices
    reference them. New ids continue from the largest id assigned so far. The upsert is idempotent.
    """
    matched = materialize(match_listings(dimension, snapshots))
    is_new = col("short_id").isNull()
    next_id, has_new_stations = matched.agg(
        coalesce(F.max("short_id") + 1, lit(0)), bool_or(is_new)
    ).first()
    if not has_new_stations:
        return matched
    return matched.filter(~is_new).unionByName(
        assign_station_ids(matched.filter(is_new), next_id, by_first_date)
    )


def with_labels(stations: DataFrame) -> DataFrame:
    """Add the one-line ``label`` and three-line ``label_block`` that users see when looking up a station."""
    return stations.withColumns(
        {"label": address_label(", "), "label_block": address_label(" \n")}
    )


def build_station_id_lookup(stations: DataFrame, *extra_cols: str) -> DataFrame:
    """Return a lookup table for joining to ticks: ``station_uuid``, ``short_id`` and any ``extra_cols``."""
    return stations.select(col("uuid").alias("station_uuid"), "short_id", *extra_cols)
