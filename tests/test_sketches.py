"""Compare sketch-based estimates with exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, lit

from tests.compare import run_sql
from tickgrid.analytics import queries, sketches
from tickgrid.crosscheck import expand_includes
from tickgrid.sources.inputs import InputTables


@pytest.fixture(params=["ordinary", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_prices = run_sql(
        expand_includes("""
            SELECT fuel, coalesce(local_day::VARCHAR, 'all') AS day_label, list(price) AS prices
            FROM ({{operators/local_ticks}}) UNPIVOT (price FOR fuel IN (e5, e10, diesel))
            WHERE price > 0 AND tick_time IS NOT NULL GROUP BY fuel, ROLLUP (local_day)
        """),
        data_dir,
    )
    prices_by_group = {
        (row["fuel"], row["day_label"]): np.array(row["prices"])
        for row in exact_prices.to_pylist()
    }
    for row in queries.approx_price_quantiles(spark, data_dir).collect():
        prices = prices_by_group.pop((row.fuel, row.day_label))
        assert row.n_prices == len(prices)
        assert row.p05 <= row.p50 <= row.p95
        for name, quantile in sketches.QUANTILES.items():
            assert (prices < row[name]).mean() <= quantile + 0.005
            assert (prices <= row[name]).mean() >= quantile - 0.005
    assert not prices_by_group


def assert_close_to_true_counts(prices_df):
    prices_pdf = (
        prices_df.select(col("day_hours").cast("date").alias("day"), "short_id")
        .toArrow()
        .to_pandas()
    )
    by_day = prices_pdf.groupby("day").short_id
    active_ids_by_day = by_day.apply(set).to_dict()
    row_counts = by_day.size().to_dict()
    estimates = sketches.estimate_active_stations(prices_df).collect()
    assert {row.local_day: row.n_rows for row in estimates} == row_counts
    for row in estimates:
        for window in sketches.ACTIVITY_WINDOWS:
            exact_count = len(
                set().union(
                    *(
                        ids
                        for day, ids in active_ids_by_day.items()
                        if 0 <= (row.local_day - day).days < window
                    )
                )
            )
            assert abs(row[f"stations_{window}d"] - exact_count) <= 0.03 * exact_count


def test_active_station_estimates_are_close_to_exact_counts(spark, data_dir):
    assert_close_to_true_counts(InputTables(spark, data_dir).prices)


def test_rolling_window_boundaries_with_disjoint_stations_per_day(spark):
    day_offsets = lit([0, 1, 29, 30, 31, 59, 200, 364, 365, 366, 395, 730])
    slot = date_add(lit("2020-01-01"), day_offsets[(col("id") % 12).cast("int")]).cast(
        "timestamp_ntz"
    )
    assert_close_to_true_counts(
        spark.range(120_000).select(
            slot.alias("day_hours"), col("id").alias("short_id")
        )
    )
