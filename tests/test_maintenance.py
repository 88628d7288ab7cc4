import pyarrow.parquet as pq

from tests import rows
from tests.compare import list_local_files
from tickgrid.operators.resample import resample_prices
from tickgrid.operators.ticks import days_late
from tickgrid.plans import maintenance


def test_in_place_compaction_is_idempotent_and_partitions_by_day(spark, tmp_path):
    prices_df = rows.prices(
        spark,
        ("2024-01-02 06:00", 1, 1.5, None, None),
        ("2024-01-01 06:00", 2, 1.0, None, float("nan")),
        ("2024-01-01 06:00", 2, 0.0, 1.2, None),
        ("2024-01-01 07:00", 1, 1.1, 1.2, 1.3),
    )
    expected_first_day = [
        ("2024-01-01", "2024-01-01 06:00", 2, 0.5, 1.2, None, 2),
        ("2024-01-01", "2024-01-01 07:00", 1, 1.1, 1.2, 1.3, 1),
    ]
    for _ in range(2):
        table = maintenance.compact(prices_df, str(tmp_path))
        prices_df = table.read()
        assert prices_df.count() == 3
        assert rows.to_sorted_tuples(table.read(["2024-01-01"])) == expected_first_day
        assert [
            pq.read_table(file)["short_id"].to_pylist()
            for file in list_local_files(table)
        ] == [[1, 2], [1]]


def test_repair_matches_full_rebuild_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    on_time_ticks = [
        (f"2024-01-0{day} {time}+01", uuid, 1.5)
        for day, uuid in zip("1123", "abaa")
        for time in ("06:00", "06:30")
    ]
    late_ticks = [
        ("2024-01-01 07:10+01", "a", 1.7, None, None, "2024-01-05"),
        # This tick makes a slot's mean negative, which leaves the 2024-01-03 partition empty.
        ("2024-01-03 06:40+01", "a", -2.0, None, None, "2024-01-05"),
    ]
    ticks_df = rows.ticks(spark, *on_time_ticks, *late_ticks)
    prices = maintenance.RepairablePrices(spark, str(tmp_path))
    prices.build(ticks_df.filter(days_late() == 0))
    unaffected_paths = prices.table.paths(["2024-01-02"])

    for is_first_repair in (True, False):
        repaired_df = prices.repair(ticks_df.filter(days_late() > 0), ticks_df)
        assert rows.to_sorted_tuples(repaired_df, "day_hours", "is_new") == [
            ("2024-01-01 06:00", False),
            ("2024-01-01 06:30", False),
            ("2024-01-01 07:00", is_first_repair),
        ]
        stored_df = prices.table.read()
        assert rows.to_sorted_tuples(stored_df) == rows.to_sorted_tuples(
            resample_prices(ticks_df, across_days=False), *stored_df.columns
        )
        assert prices.table.paths(["2024-01-02"]) == unaffected_paths
