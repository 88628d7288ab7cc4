from datetime import datetime, timedelta

from pyarrow import feather

from tests import rows
from tests.compare import list_local_files
from tickgrid.operators import activity
from tickgrid.sources.wide import WideTable


def test_shards_share_time_index_and_keep_station_columns_together(spark, tmp_path):
    wide_table = WideTable(spark, str(tmp_path), ids_per_piece=16)
    wide_table.replace(
        rows.prices(
            spark,
            ("2024-01-01 07:00", 10, 1.0, None, float("nan")),
            ("2024-01-01 07:00", 10, 0.0, None, 2.0),
            ("2024-01-01 06:00", 9, 1.5, 1.25, 1.75),
            ("2024-01-01 06:30", 100, None, None, None),
        )
    )
    slots = [datetime(2024, 1, 1, 6) + timedelta(minutes=30 * n) for n in range(3)]
    first_shard, second_shard = (
        list(feather.read_table(file).to_pydict().items())
        for file in list_local_files(wide_table)
    )
    assert first_shard == [
        ("day_hours", slots),
        ("diesel_9", [1.75, None, None]),
        ("e10_9", [1.25, None, None]),
        ("e5_9", [1.5, None, None]),
        ("diesel_10", [None, None, 2.0]),
        ("e10_10", [None, None, None]),
        ("e5_10", [None, None, 0.5]),
    ]
    assert second_shard == [
        ("day_hours", slots),
        *((f"{fuel}_100", [None] * 3) for fuel in ("diesel", "e10", "e5")),
    ]
    assert wide_table.cells().count() == 5

    matrix_df = wide_table.matrix([10, -4])
    assert matrix_df.columns == [
        "day_hours",
        "diesel_-4",
        "e10_-4",
        "e5_-4",
        "diesel_10",
        "e10_10",
        "e5_10",
    ]
    assert rows.to_sorted_tuples(matrix_df) == [
        ("2024-01-01 07:00", None, None, None, 2.0, None, 0.5)
    ]
    assert len(matrix_df.inputFiles()) == 1


def test_coverage_is_relative_to_most_active_id_even_without_matching_station(spark):
    active_days = {99: 30, 0: 20, 1: 19}
    prices_df = rows.prices(
        spark,
        *(
            (f"2024-01-{31 - n:02d} 12:00", short_id)
            for short_id in active_days
            for n in range(active_days[short_id])
            for _ in "12"
        ),
    )
    covered_df = activity.filter_stations_by_coverage(
        rows.stations(spark, (None, None), (None, None)), prices_df
    )
    assert rows.to_sorted_tuples(covered_df, "short_id", "active_days") == [(0, 20)]


def test_recent_prices_reads_only_days_in_lookback_window(spark, warehouse):
    warehouse.import_tables(
        prices=rows.prices(
            spark, *((f"2023-{month:02d}-01 12:00", month) for month in range(1, 7))
        )
    )
    assert rows.to_sorted_tuples(warehouse.recent_prices(0), "short_id") == [(6,)]
    assert rows.to_sorted_tuples(warehouse.recent_prices(60), "short_id") == [
        (5,),
        (6,),
    ]
    assert rows.to_sorted_tuples(warehouse.recent_prices(61), "short_id") == [
        (4,),
        (5,),
        (6,),
    ]
