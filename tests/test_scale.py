"""Check that skew and large-input optimizations match the naive implementations. Low thresholds force them on."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rand, repeat, struct

from tests import rows
from tests.awkward_tables import write_empty_tables
from tests.compare import assert_same_rows, run_sql
from tickgrid.analytics import competition, stations, ticks
from tickgrid.crosscheck import load_sql
from tickgrid.functions.geo import distance_km
from tickgrid.operators import neighbourhoods, proximity, resample
from tickgrid.operators.components import connected_components
from tickgrid.operators.dimension import build_station_id_lookup
from tickgrid.operators.ranking import summarize_distribution, with_global_row_number
from tickgrid.operators.sequences import MIN_IDS_PER_BLOCK, TickSequences
from tickgrid.operators.skew import fits_broadcast, lookup_join
from tickgrid.operators.ticks import has_required_keys
from tickgrid.runtime import materialize
from tickgrid.sources.inputs import InputTables


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Spatially skewed inputs: a dense town centre, 20% of stations at identical coordinates and many tied prices."""
    rng = random.Random(3)
    folder = tmp_path_factory.mktemp("crowded")
    stddevs = [0.0] * 60 + [0.002] * 120 + [0.08] * 120
    coordinates = [
        (52.5 + rng.gauss(0, stddev), 13.4 + rng.gauss(0, stddev)) for stddev in stddevs
    ]
    tick_rows = [
        (
            "2024-01-01 12:00+01",
            f"s{n}",
            1.7,
            rng.choice([1.6, 1.7, None]),
            rng.random(),
        )
        for n in range(len(stddevs))
    ]
    write_empty_tables(folder)
    pq.write_table(
        rows.stations(spark, *rng.sample(coordinates, len(coordinates))).toArrow(),
        folder / "stored_stations.parquet",
    )
    pq.write_table(
        rows.ticks(spark, *tick_rows).toArrow(), folder / "price_ticks.parquet"
    )
    return InputTables(spark, str(folder))


def assert_matches_sql(result_df, query_name, inputs):
    assert_same_rows(result_df.toArrow(), run_sql(load_sql(query_name), inputs.folder))


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("rows_per_task", "blocks"), [(200, ["_hour"]), (2, ["_hour", "_burst"])]
)
def test_splitting_hot_stations_preserves_results(awkward, rows_per_task, blocks):
    assert (
        list(
            TickSequences.by_time(
                awkward.ticks.filter(has_required_keys()), rows_per_task
            ).blocks
        )
        == blocks
    )
    for query_name, result_df in {
        "price_spells": ticks.build_price_intervals(awkward.ticks, rows_per_task),
        "time_weighted_daily_price": ticks.compute_time_weighted_means(
            awkward.ticks, rows_per_task
        ),
        "price_change_cycles": ticks.compute_price_change_stats(
            awkward.ticks, rows_per_task
        ),
        "price_followers": competition.compute_price_follow_stats(
            awkward.ticks, awkward.stations, rows_per_task=rows_per_task
        ),
    }.items():
        assert_matches_sql(result_df, f"analytics/{query_name}", awkward)


def test_burst_with_identical_timestamps_is_split_by_tick_id(spark):
    burst_df = rows.ticks(
        spark,
        *(("2024-01-01 12:00+01", "a", None if n % 5 else float(n)) for n in range(40)),
        first_id=0,
    )
    burst_df = burst_df.withColumn("tick_id", col("tick_id") * (MIN_IDS_PER_BLOCK // 2))
    lagged_df = TickSequences.by_time(burst_df, rows_per_task=10).previous(
        burst_df, {"before": col("e5")}
    )
    assert lagged_df.select("_burst").distinct().count() == 20
    assert [
        previous_price
        for _, previous_price in rows.to_sorted_tuples(lagged_df, "tick_id", "before")
    ] == [None, *(n // 5 * 5 for n in range(39))]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("rows_per_task", [20, 10_000])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(
    awkward, how, rows_per_task, capsys
):
    lookup_df = build_station_id_lookup(awkward.stations)
    joined_df = lookup_join(
        awkward.ticks,
        lookup_df,
        ["station_uuid"],
        how,
        broadcast_bytes=0,
        rows_per_task=rows_per_task,
    )
    assert ("_salt" in get_query_plan(joined_df, capsys)) == (rows_per_task == 20)
    assert_same_rows(
        joined_df.toArrow(),
        awkward.ticks.join(lookup_df, "station_uuid", how).toArrow(),
    )


def test_broadcast_size_counts_bytes_not_rows(spark):
    long_text_df = spark.range(2).select(repeat(lit("ü"), 1000).alias("text"))
    assert fits_broadcast(long_text_df, 5000)
    assert not fits_broadcast(long_text_df, 3000)


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    numbered_df = with_global_row_number(
        session.range(1000).withColumn("tie", col("id") % 3),
        ["tie", "id"],
        "position",
        start=5,
    )
    assert len(numbered_df.inputFiles()) > 4
    assert rows.to_sorted_tuples(numbered_df, "position", "id") == list(
        enumerate(sorted(range(1000), key=lambda n: n % 3), 5)
    )


@pytest.mark.parametrize("band", [1e-9, 0.01, 1e6])
def test_percentiles_are_exact_for_any_band_width(spark, band):
    rng = np.random.default_rng(0)
    groups = {
        "one": [1.5],
        "two": [-1.0, 1e200],
        "tied": rng.choice([0.0, 1.5, 1.6], 200),
        "smooth": rng.normal(0, 0.1, 501),
    }
    values_df = spark.createDataFrame(
        [(k, float(v)) for k in groups for v in [*groups[k], math.nan]]
        + [("one", None)],
        "k string, v double",
    )
    quantiles = {"least": 0.0, "low": 0.05, "middle": 0.5, "most": 1.0}
    stats_by_key = {
        row.k: row
        for row in summarize_distribution(
            values_df, ["k"], "v", quantiles, band=band
        ).collect()
    }
    for key, values in groups.items():
        assert [stats_by_key[key][name] for name in quantiles] == pytest.approx(
            np.quantile(values, list(quantiles.values())), rel=1e-12
        )
        assert (stats_by_key[key].n, stats_by_key[key].mean) == (
            len(values),
            pytest.approx(np.mean(values)),
        )


@pytest.mark.parametrize("links_per_task", [0, 100, 1000])
def test_path_and_star_graphs_each_form_one_connected_component(spark, links_per_task):
    edges = (
        [(n, n + 1) for n in range(299)]
        + [(1000, n) for n in range(1000, 1050)]
        + [(5, 4), (2000, 2000)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task
    )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert rows.to_sorted_tuples(summary_df) == [(0, 299, 300), (1000, 1049, 50)]


def test_dense_cells_match_brute_force_results(crowded):
    assert_matches_sql(
        proximity.find_nearest_stations(crowded.stations, 5.0, 3, 8),
        "operators/three_nearest",
        crowded,
    )
    assert_matches_sql(
        competition.assign_markets(crowded.stations, sparse_sites=8),
        "analytics/local_markets",
        crowded,
    )
    best_offers_df = competition.find_best_nearby_offers(
        crowded.ticks, crowded.stations, sparse_sites=8
    )
    assert_matches_sql(best_offers_df, "analytics/cheapest_nearby", crowded)


def test_radius_search_avoids_pair_explosion_in_dense_cells(crowded):
    sites_df = proximity.filter_valid_locations(crowded.stations).distinct()
    result = neighbourhoods.find_within_radius(sites_df, 5.0, small_cell=8)
    home_cells_df = result.members.select(col("cell").alias("home"))
    total_pairs = (
        result.pairs.count()
        + result.blocks.join(result.members, "cell").join(home_cells_df, "home").count()
    )
    assert (
        total_pairs
        == sites_df.join(
            sites_df.toDF("other"), distance_km(col("site"), col("other")) <= 5.0
        ).count()
    )
    assert result.pairs.count() + result.blocks.count() < total_pairs / 3


def test_edge_count_grows_sublinearly_with_station_density(spark):
    def count_edges(num_stations):
        location = struct(
            (52.5 + rand(1) / 40).alias("latitude"),
            (13.4 + rand(2) / 40).alias("longitude"),
        )
        return neighbourhoods.find_patch_links(
            materialize(spark.range(num_stations).select(location.alias("site"))), 2.0
        ).count()

    assert count_edges(16_000) < 2 * count_edges(2_000)


def test_successions_match_sql_when_all_cells_are_treated_as_dense(awkward):
    assert_matches_sql(
        stations.find_successions(awkward.snapshots, sparse_sites=0),
        "analytics/reregistered_stations",
        awkward,
    )


def test_resample_plan_has_two_shuffles_one_sort_and_no_python_udfs(
    spark, data_root, capsys
):
    inputs = InputTables(spark, str(data_root / "sf0.001"))
    plan = get_query_plan(
        resample.resample_prices(
            inputs.ticks, build_station_id_lookup(inputs.stations)
        ),
        capsys,
    )
    operator_counts = Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))
    assert (
        operator_counts["Exchange"],
        operator_counts["Sort"],
        operator_counts["HashAggregate"],
    ) == (2, 1, 2)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|dieselchange", plan
    )
