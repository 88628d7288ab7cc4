"""Change tracking across daily station snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    date_sub,
    explode,
    get,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from tickgrid.functions.clock import local_day
from tickgrid.functions.geo import has_valid_coordinates, site
from tickgrid.operators.dimension import get_daily_listings, clean_listings
from tickgrid.operators.proximity import SPARSE_SITE_THRESHOLD, find_nearest_candidates
from tickgrid.operators.shuffles import StationCodes
from tickgrid.operators.skew import lookup_join
from tickgrid.runtime import materialize
from tickgrid.schemas import STATION_ATTRIBUTES

SAME_LOCATION_KM = 0.1
MAX_DAYS_UNLISTED = 30


def build_station_versions(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 station dimension: one row per version of a station's attributes, with its validity range."""
    station_window = Window.partitionBy("uuid").orderBy("snapshot_date")
    attributes = struct(*STATION_ATTRIBUTES)
    listings = get_daily_listings(snapshots, *STATION_ATTRIBUTES)
    flagged = listings.withColumn(
        "unchanged", attributes.eqNullSafe(lag(attributes).over(station_window))
    )
    return flagged.filter(~col("unchanged")).select(
        "uuid",
        row_number().over(station_window).alias("version_no"),
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(station_window).alias("valid_to"),
        *STATION_ATTRIBUTES,
    )


def compute_station_churn(snapshots: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``returned`` station events between consecutive snapshots."""
    snapshot_date = col("snapshot_date")
    next_snapshot_date = col("next_list")
    all_dates = (
        snapshots.select("snapshot_date")
        .distinct()
        .agg(sort_array(collect_list(snapshot_date)).alias("days"))
    )
    calendar = all_dates.select(
        "days", posexplode("days").alias("list_no", "snapshot_date")
    ).select(
        "snapshot_date", "list_no", get("days", col("list_no") + 1).alias("next_list")
    )

    station_window = Window.partitionBy("uuid").orderBy("snapshot_date")
    # The calendar has one row per day, so it is small enough to broadcast.
    listings = (
        clean_listings(snapshots)
        .select("uuid", snapshot_date)
        .distinct()
        .join(broadcast(calendar), "snapshot_date")
    )
    previous_date = lag(snapshot_date).over(station_window)
    is_added_or_returned = (
        col("list_no") - lag("list_no", default=-1).over(station_window) > 1
    )
    is_removed = next_snapshot_date.isNotNull() & ~next_snapshot_date.eqNullSafe(
        lead(snapshot_date).over(station_window)
    )

    def build_event(
        event_date: Column, change_type: Column, last_listed: Column
    ) -> Column:
        return struct(
            event_date.alias("snapshot_date"),
            "uuid",
            change_type.alias("change_type"),
            last_listed.alias("last_listed"),
        )

    events = array(
        when(
            is_added_or_returned,
            build_event(
                snapshot_date,
                when(previous_date.isNull(), "added").otherwise("returned"),
                previous_date,
            ),
        ),
        when(
            is_removed, build_event(next_snapshot_date, lit("removed"), snapshot_date)
        ),
    )
    return listings.select(events.alias("events")).select(
        inline(array_compact("events"))
    )


def join_attributes_as_of(
    ticks: DataFrame, snapshots: DataFrame, attributes: tuple[str, ...]
) -> DataFrame:
    """Enrich each tick with its ``local_day`` and the attributes of its station's latest listing as of that day.

    The as-of lookup runs once per station and day, so the ticks themselves need only an equi-join.
    """
    join_keys = ["station_uuid", "local_day"]
    codes = StationCodes.of(ticks)
    encoded_ticks = codes.encode(ticks).withColumn("local_day", local_day("tick_time"))
    probes = encoded_ticks.select(*join_keys).dropna().distinct()
    listings = get_daily_listings(snapshots, *attributes).select(
        col("uuid").alias("station_uuid"),
        col("snapshot_date").alias("local_day"),
        struct("snapshot_date", *attributes).alias("listing"),
    )
    as_of_window = Window.partitionBy("station_uuid").orderBy(
        "local_day", "is_question"
    )
    matches = (
        codes.encode(listings)
        .dropna(subset=["station_uuid"])
        .unionByName(probes, allowMissingColumns=True)
        .repartition(codes.tasks, "station_uuid")
        .withColumn("is_question", col("listing").isNull())
        .withColumn("listing", last("listing", ignorenulls=True).over(as_of_window))
        .filter(col("is_question") & col("listing").isNotNull())
    )
    return codes.decode(
        lookup_join(
            encoded_ticks,
            materialize(matches.select(*join_keys, "listing.*")),
            join_keys,
            "left",
        )
    )


def find_successions(
    snapshots: DataFrame, sparse_sites: int = SPARSE_SITE_THRESHOLD
) -> DataFrame:
    """Match each new uuid to the nearest station removed from the same location shortly before it was first listed."""
    location = when(has_valid_coordinates(), site())
    lifespans = materialize(
        clean_listings(snapshots)
        .groupBy("uuid")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            max_by(location, struct(-unix_date("snapshot_date"), "snapshot_id")).alias(
                "first_site"
            ),
            max_by(location, struct("snapshot_date", "snapshot_id")).alias("last_site"),
        )
    )
    new_stations = lifespans.select(
        col("uuid").alias("new_uuid"), "first_date", col("first_site").alias("site")
    ).dropna()
    old_stations = (
        lifespans.groupBy("last_date", col("last_site").alias("other"))
        .agg(F.min("uuid").alias("old_uuid"))
        .dropna()
    )

    # Turn the date range join into an equi-join by exploding the few last dates that can precede each first date.
    lookback_dates = sequence(
        date_sub("first_date", MAX_DAYS_UNLISTED), date_sub("first_date", 1)
    )
    date_pairs = (
        new_stations.select("first_date")
        .distinct()
        .withColumn("last_date", explode(lookback_dates))
    )
    date_pairs = date_pairs.join(
        old_stations.select("last_date").distinct(), "last_date"
    )
    probes = materialize(
        new_stations.select("site", "first_date")
        .distinct()
        .join(broadcast(date_pairs), "first_date")
    )

    origins = probes.drop("first_date").distinct()
    targets = old_stations.select(col("other").alias("site"), "last_date")
    candidates = find_nearest_candidates(
        origins, targets, SAME_LOCATION_KM, 1, ["last_date"], sparse_sites
    )
    sort_key = struct("km", -unix_date("last_date"), "old_uuid", "last_date")
    best_matches = (
        candidates.join(old_stations, ["other", "last_date"])
        .join(probes, ["site", "last_date"])
        .groupBy("site", "first_date")
        .agg(F.min(sort_key).alias("best"))
    )
    return new_stations.join(best_matches, ["site", "first_date"]).select(
        "new_uuid",
        "best.old_uuid",
        col("best.last_date").alias("old_last_date"),
        col("first_date").alias("new_first_date"),
        col("best.km").alias("distance_km"),
    )
