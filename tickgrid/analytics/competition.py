"""Competition analytics for stations and their nearby competitors."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickgrid.functions.clock import MICROS_PER_HOUR, MICROS_PER_SECOND
from tickgrid.functions.geo import has_valid_coordinates
from tickgrid.functions.prices import is_positive
from tickgrid.operators.components import connected_components
from tickgrid.operators.dimension import build_station_id_lookup
from tickgrid.operators.fuels import (
    aggregate_by_fuel,
    min_price_per_slot,
    nullify_nan_prices,
)
from tickgrid.operators.neighbourhoods import (
    SMALL_CELL_THRESHOLD,
    find_patch_links,
    patch_id,
    find_within_radius,
)
from tickgrid.operators.proximity import (
    filter_valid_locations,
    find_nearest_candidates,
    find_nearest_stations,
)
from tickgrid.operators.ranking import top_n_per_group
from tickgrid.operators.sequences import TickSequences
from tickgrid.operators.skew import ROWS_PER_TASK, lookup_join, estimate_task_count
from tickgrid.operators.ticks import has_required_keys, last_non_null, with_sort_key
from tickgrid.runtime import materialize

NEARBY_RADIUS_KM = 5.0
MARKET_LINK_KM = 2.0
N_NEIGHBOURS = 3
OFFER_TTL = timedelta(hours=24)
MIN_SHARED_SLOTS = 48
FOLLOW_WINDOW_MICROS = MICROS_PER_HOUR

_PAIR_KEYS = ["short_id", "neighbour_id"]
_SITE_FUEL_KEYS = ["site", "fuel"]


def get_current_offers(ticks: DataFrame) -> DataFrame:
    """Return the latest ``price`` per station and fuel, if it is positive and from the feed's last 24 hours."""
    latest_micros = ticks.agg(unix_micros(F.max("tick_time"))).first()[0] or 0
    cutoff = timestamp_micros(
        lit(latest_micros - OFFER_TTL // timedelta(microseconds=1))
    )
    recent_ticks = with_sort_key(
        nullify_nan_prices(ticks.filter(col("tick_time") >= cutoff))
    )
    latest_prices = aggregate_by_fuel(
        recent_ticks,
        ["station_uuid"],
        lambda fuel: [last_non_null(fuel).alias("price")],
    )
    return latest_prices.filter(col("price") > 0)


def find_best_nearby_offers(
    ticks: DataFrame,
    stations: DataFrame,
    radius_km: float = NEARBY_RADIUS_KM,
    sparse_sites: int = SMALL_CELL_THRESHOLD,
) -> DataFrame:
    """For each current offer, count the competing offers within the radius and find the cheapest.

    Price ties are broken by distance.
    """
    locations = filter_valid_locations(
        build_station_id_lookup(stations, "latitude", "longitude"),
        "station_uuid",
        "short_id",
    )
    offers = materialize(
        get_current_offers(ticks).join(locations, "station_uuid").drop("station_uuid")
    )
    site_summaries = _summarize_sites(offers, radius_km, sparse_sites)

    # Co-located stations compete with each other. Keep the top two offers, as the best may be the station's own.
    local_offer = struct("price", lit(0.0).alias("km"), "short_id")
    local_offers = top_n_per_group(
        offers, _SITE_FUEL_KEYS, ["price", "short_id"], 2
    ).groupBy(*_SITE_FUEL_KEYS)
    local_offers = local_offers.agg(collect_list(local_offer).alias("local"))
    best_local = array_min(
        F.filter("local", lambda offer: offer.short_id != col("short_id"))
    )

    enriched = offers.join(
        site_summaries.join(local_offers, _SITE_FUEL_KEYS), _SITE_FUEL_KEYS
    )
    enriched = enriched.withColumn("best", least(best_local, "rival"))
    best_cols = (
        col("best")[name].alias(f"best_{name}") for name in ("short_id", "price", "km")
    )
    return enriched.select("short_id", "fuel", "price", "n_nearby", *best_cols)


def _summarize_sites(
    offers: DataFrame, radius_km: float, sparse_sites: int
) -> DataFrame:
    """Compute ``n_nearby`` and ``rival`` (the best offer at any other site within the radius) per site and fuel.

    Counts and minimum prices can be pre-aggregated by cell. A second search then finds the nearest
    site with that minimum price, which avoids a pairwise join even when many sites share a price.
    """
    site_offers = offers.groupBy(*_SITE_FUEL_KEYS).agg(
        count("*").alias("n"),
        F.min("price").alias("price"),
        min_by("short_id", struct("price", "short_id")).alias("short_id"),
    )
    site_offers = materialize(site_offers)
    other_offers = site_offers.withColumnRenamed("site", "other")

    site_fuels = site_offers.groupBy("site").agg(
        collect_list(struct("fuel", "n", "price")).alias("fuels")
    )
    nearby = find_within_radius(materialize(site_fuels), radius_km, sparse_sites)
    fuel_cols = inline("fuels")
    agg_exprs = F.sum("n").alias("n"), F.min("price").alias("price")
    cell_stats = (
        nearby.members.select("cell", fuel_cols).groupBy("cell", "fuel").agg(*agg_exprs)
    )
    block_stats = (
        nearby.blocks.join(cell_stats, "cell")
        .groupBy(col("home").alias("cell"), "fuel")
        .agg(*agg_exprs)
    )
    block_rows = (
        nearby.members.select("site", "cell").join(block_stats, "cell").drop("cell")
    )
    other_price = when(col("site") != col("other"), col("price"))
    pair_rows = nearby.pairs.select("site", "other", fuel_cols).select(
        *_SITE_FUEL_KEYS, "n", other_price.alias("price")
    )
    nearby_stats = materialize(
        pair_rows.unionByName(block_rows).groupBy(*_SITE_FUEL_KEYS).agg(*agg_exprs)
    )

    match_keys = ["fuel", "price"]
    origins, targets = (
        df.select("site", *match_keys).dropna() for df in (nearby_stats, site_offers)
    )
    competitors = (
        find_nearest_candidates(
            origins, targets, radius_km, 2, match_keys, sparse_sites
        )
        .filter(col("site") != col("other"))
        .join(other_offers, ["other", *match_keys])
        .groupBy(*_SITE_FUEL_KEYS)
        .agg(F.min(struct("price", "km", "short_id")).alias("rival"))
    )
    return nearby_stats.select(*_SITE_FUEL_KEYS, (col("n") - 1).alias("n_nearby")).join(
        competitors, _SITE_FUEL_KEYS, "left"
    )


def assign_markets(
    stations: DataFrame,
    link_km: float = MARKET_LINK_KM,
    sparse_sites: int = SMALL_CELL_THRESHOLD,
) -> DataFrame:
    """Assign each station to a market: a connected component of stations linked within ``link_km``.

    The market id is the component's smallest station id. Stations in the same patch are always
    linked, so the graph uses patches rather than stations as nodes.
    """
    located = filter_valid_locations(stations, "short_id")
    components = connected_components(
        find_patch_links(
            materialize(located.select("site").distinct()), link_km, sparse_sites
        )
    )
    with_component = located.withColumn("node", patch_id(col("site"), link_km)).join(
        components, "node", "left"
    )
    members = with_component.select(
        "short_id", coalesce("component", "node").alias("market")
    )
    markets = members.groupBy("market").agg(
        F.min("short_id").alias("market_id"), count("*").alias("market_size")
    )
    unlocated = stations.filter(~has_valid_coordinates()).select(
        "short_id", "short_id", lit(1)
    )
    return members.join(markets, "market").drop("market").union(unlocated)


def compute_price_correlations(
    prices: DataFrame, stations: DataFrame, fuel: str = "e10"
) -> DataFrame:
    """Compute the Pearson correlation of half-hourly prices between each station and its nearest competitors."""
    pairs = materialize(find_nearest_stations(stations, NEARBY_RADIUS_KM, N_NEIGHBOURS))
    pairs = pairs.withColumns(
        {"low_id": least(*_PAIR_KEYS), "high_id": greatest(*_PAIR_KEYS)}
    )
    # Deduplicate symmetric pairs but keep an original direction, as many stations may share the same neighbour.
    unique_pairs = (
        pairs.groupBy("low_id", "high_id")
        .agg(F.min(struct(*_PAIR_KEYS)).alias("pair"))
        .select("pair.*")
    )

    # The date range bounds each station's history, so collect it into one row and join once per pair, not per slot.
    slots = min_price_per_slot(prices, [fuel]).dropna()
    by_station = slots.repartition(
        estimate_task_count(prices.sparkSession, prices.count()), "short_id"
    ).groupBy("short_id")
    series = materialize(
        by_station.agg(
            collect_list("day_hours").alias("slots"), collect_list(fuel).alias(fuel)
        )
    )
    paired_series = series.toDF("short_id", "x_slots", "x").join(
        unique_pairs, "short_id"
    )
    paired_series = paired_series.join(
        series.toDF("neighbour_id", "y_slots", "y"), "neighbour_id"
    )
    paired_series = paired_series.withColumns(
        {"low_id": least(*_PAIR_KEYS), "high_id": greatest(*_PAIR_KEYS)}
    )

    def correlate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_slots, correlations = [], []
            for row in zip(*batch.select(["x_slots", "x", "y_slots", "y"]).columns):
                x_slots, x, y_slots, y = (
                    list_scalar.values.to_numpy() for list_scalar in row
                )
                _, x_idx, y_idx = np.intersect1d(
                    x_slots, y_slots, assume_unique=True, return_indices=True
                )
                x, y = x[x_idx], y[y_idx]
                is_defined = (
                    len(x) >= MIN_SHARED_SLOTS
                    and x.min() < x.max()
                    and y.min() < y.max()
                )
                n_slots.append(len(x))
                correlations.append(np.corrcoef(x, y)[0, 1] if is_defined else None)
            metrics = {
                "n_slots": pa.array(n_slots, pa.int64()),
                "correlation": pa.array(correlations, pa.float64()),
            }
            yield pa.record_batch(
                {"low_id": batch["low_id"], "high_id": batch["high_id"], **metrics}
            )

    pair_stats = paired_series.mapInArrow(
        correlate_batches, "low_id long, high_id long, n_slots long, correlation double"
    )
    return (
        pairs.join(pair_stats, ["low_id", "high_id"], "left")
        .fillna({"n_slots": 0})
        .drop("low_id", "high_id")
    )


def compute_price_follow_stats(
    ticks: DataFrame,
    stations: DataFrame,
    fuel: str = "e10",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute how often and how quickly a station's nearest competitors follow its price rises within an hour."""
    pairs = materialize(find_nearest_stations(stations, NEARBY_RADIUS_KM, N_NEIGHBOURS))
    neighbours = pairs.groupBy("short_id").agg(
        collect_list("neighbour_id").alias("neighbours")
    )

    valid_ticks = ticks.filter(has_required_keys() & is_positive(fuel))
    with_previous = TickSequences.by_time(valid_ticks, rows_per_task).previous(
        valid_ticks, {"before": col(fuel)}
    )
    rise_ticks = with_previous.filter(col(fuel) > col("before")).withColumn(
        "at", unix_micros("tick_time")
    )
    rises = rise_ticks.groupBy("station_uuid", "at").agg(count("*").alias("n"))
    rises = lookup_join(
        rises,
        build_station_id_lookup(stations).join(neighbours, "short_id"),
        ["station_uuid"],
        row_id="at",
    )

    # Forward as-of join, bucketed by station and hour. Each rise emits a probe for every neighbour and a
    # response for its own station. Responses are replicated to the previous hour, whose probes they can also match.
    def build_event(station_id: Column, hours_back: int, is_response: bool) -> Column:
        hour = floor(col("at") / FOLLOW_WINDOW_MICROS) - hours_back
        return struct(
            station_id.alias("neighbour_id"),
            hour.alias("hour"),
            lit(is_response).alias("is_answer"),
        )

    responses = [
        build_event(col("short_id"), hours_back, True) for hours_back in (0, 1)
    ]
    probes = [build_event(get("neighbours", i), 0, False) for i in range(N_NEIGHBOURS)]
    events = rises.select(
        "short_id", "at", "n", inline(array(*responses, *probes))
    ).dropna()

    bucket_window = Window.partitionBy("neighbour_id", "hour").orderBy(
        desc("at"), "is_answer"
    )
    next_response_at = F.min(when(col("is_answer"), col("at"))).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    n_followed = when(col("wait") <= FOLLOW_WINDOW_MICROS, col("n"))
    pair_stats = (
        events.withColumn("wait", next_response_at - col("at"))
        .filter(~col("is_answer"))
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.sum("n").alias("n_rises"),
            F.sum(n_followed).alias("n_followed"),
            (
                F.sum(n_followed * (col("wait") / MICROS_PER_SECOND))
                / F.sum(n_followed)
            ).alias("mean_delay_seconds"),
        )
    )
    return (
        pairs.select(*_PAIR_KEYS)
        .join(pair_stats, _PAIR_KEYS, "left")
        .fillna({"n_rises": 0, "n_followed": 0})
    )
