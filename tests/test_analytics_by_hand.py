"""Test analytics queries against hand-computed results on small inputs with ties, boundary values and nulls.

1 January 2024 is a Monday, and 0.01 degrees of latitude is 1.1119 km.
"""

from tests import rows
from tickgrid import schemas
from tickgrid.analytics import queries
from tickgrid.models.queries import forecast_backtest

NAN = float("nan")


def make_e5_prices(spark, *prices):
    """Build January 2024 price rows from ("day hour", id, e5) tuples."""
    return rows.prices(
        spark, *((f"2024-01-{time}:00", short_id, e5) for time, short_id, e5 in prices)
    )


def make_single_week_prices(spark, *e10_prices):
    return rows.weekly(
        spark, *((n, 2024, 2, price) for n, price in enumerate(e10_prices))
    )


def make_stations_with_post_codes(spark, post_codes, brands=None):
    pairs = zip(post_codes, brands or post_codes)
    stations = [
        {"short_id": n, "post_code": code, "brand": brand}
        for n, (code, brand) in enumerate(pairs)
    ]
    return rows.table(spark, schemas.STATIONS_SCHEMA, stations)


def make_stations_on_meridian(spark, *latitudes):
    return rows.stations(spark, *((latitude, 0.0) for latitude in latitudes))


def test_intraday_profile_counts_duplicates_and_skips_zeros(spark, run):
    prices = make_e5_prices(
        spark,
        *[("01 06", 0, 1.0)] * 2,
        ("01 07", 0, 4.0),
        ("02 06", 0, 3.0),
        ("02 07", 0, 0.0),
    )
    assert run(queries.intraday_profile, stored_prices=prices) == [
        (0, "e5", 360, 3, 1.6667, 0.6667),
        (0, "e5", 420, 1, 4.0, 2.0),
    ]


def test_weekday_profile_weights_days_equally_and_requires_two_days_per_week(
    spark, run
):
    first_week = [("01 06", 0, 0.5), ("01 07", 0, 1.5), ("07 06", 0, 3.0)]
    prices = make_e5_prices(spark, *first_week, ("08 06", 0, 9.0), ("09 06", 0, NAN))
    assert run(queries.weekday_profile, stored_prices=prices) == [
        (0, "e5", 1, 1, 1.0, 0.5),
        (0, "e5", 7, 1, 3.0, 1.5),
    ]


def test_best_refuel_time_breaks_ties_by_earliest_slot_and_counts_duplicates_once(
    spark, run
):
    first_day = [
        ("01 06", 0, 2.0),
        ("01 07", 0, 1.0),
        ("01 08", 0, 1.0),
        ("01 08", 0, 1.0),
    ]
    prices = make_e5_prices(
        spark, *first_day, ("02 06", 0, 3.0), ("02 07", 0, 0.0), ("02 09", 0, 1.0)
    )
    assert run(queries.best_refuel_time, stored_prices=prices) == [
        (0, "e5", 2, 420, 1, 1.5)
    ]


def test_moving_averages_span_calendar_days_not_rows(spark, run):
    first_day = [
        ("01 06", 0, 1.0),
        ("01 07", 0, 3.0),
        ("01 06", 1, 1.0),
        ("01 06", 2, 6.0),
    ]
    prices = make_e5_prices(
        spark,
        *first_day,
        ("07 06", 0, 1.0),
        ("07 06", 1, 3.0),
        ("08 06", 0, 7.0),
        ("08 06", 1, 0.0),
    )
    assert run(queries.market_trend, stored_prices=prices) == [
        ("e5", "2024-01-01", 3, 3.0, 2.0, 3.0, 3.0),
        ("e5", "2024-01-07", 2, 2.0, 2.0, 2.5, 2.5),
        ("e5", "2024-01-08", 1, 7.0, 7.0, 4.5, 4.0),
    ]


def test_fuel_spread_requires_two_positive_prices(spark, run):
    fuels = [(2.0, 1.0, 0.0), (1.0, 2.0, NAN), (4.0, 1.0, 0.5)]
    assert run(
        queries.fuel_spreads,
        stored_prices=rows.prices(spark, *(("2024-01-01", 0, *row) for row in fuels)),
    ) == [
        ("2024-01-01", "e10-diesel", 1, 0, 0.5, 0.5, 0.5, 0.5),
        ("2024-01-01", "e5-e10", 3, 1, 1.0, -0.8, 1.0, 2.8),
    ]


def test_weekly_change_is_null_when_comparison_week_is_missing(spark, run):
    weeks = [
        (2023, 1, 1.0),
        (2023, 50, 1.0),
        (2023, 51, 0.0),
        (2023, 52, 2.0),
        (2024, 1, 3.0),
    ]
    weekly = rows.weekly(spark, *((0, *week) for week in weeks))
    assert run(
        queries.weekly_price_changes,
        "iso_year iso_week week_ratio year_ratio",
        stored_weekly=weekly,
    ) == [
        (2023, 1, None, None),
        (2023, 50, None, None),
        (2023, 52, None, None),
        (2024, 1, 1.5, 3.0),
    ]


def test_price_trend_accounts_for_missing_week_53_and_requires_three_prices(spark, run):
    weeks = [
        (2020, 51, 1.0, 1.7, 1.0),
        (2020, 52, 2.0, 1.7, 0.0),
        (2021, 1, 4.0, 1.7, 2.0),
    ]
    assert run(
        queries.station_price_trend,
        stored_weekly=rows.weekly(spark, *((0, *week) for week in weeks)),
    ) == [
        (0, "e10", 3, 1.0, 4.0, 1.0),
        (0, "e5", 3, 0.0, 1.7, None),
    ]


def test_cheapest_by_area_ranks_top_five_by_price_then_id_and_averages_whole_area(
    spark, run
):
    assert run(
        queries.cheapest_by_area,
        "area price_rank short_id area_mean",
        stored_weekly=make_single_week_prices(
            spark, 2.0, 1.0, 1.0, 3.0, 4.0, 7.0, 0.0, 0.5
        ),
        stored_stations=make_stations_with_post_codes(spark, ["01067"] * 7 + ["0106"]),
    ) == [
        ("01", rank, short_id, 3.0) for rank, short_id in enumerate([1, 2, 0, 3, 4], 1)
    ]


def test_grid_cells_floor_coordinates_and_break_price_ties_by_lowest_id(spark, run):
    assert run(
        queries.map_grid_cells,
        "cells_per_degree cell_y cell_x n_stations cheapest_short_id",
        stored_weekly=make_single_week_prices(spark, 2.0, 2.0, 1.0),
        stored_stations=rows.stations(spark, (50.1, -0.1), (50.3, -0.2), (0.0, 0.0)),
    ) == [
        (1, 50, -1, 2, 0),
        (4, 200, -1, 1, 0),
        (4, 201, -1, 1, 1),
        (16, 801, -2, 1, 0),
        (16, 804, -4, 1, 1),
    ]


def test_rollup_keeps_unknown_stations_at_every_level(spark, run):
    assert run(
        queries.regional_rollup,
        "region_level region n_stations mean_price p05 p50 p95",
        stored_weekly=make_single_week_prices(spark, 1.0, 3.0, 8.0),
        stored_stations=make_stations_with_post_codes(spark, ["01067", "02000"]),
    ) == [
        ("area", "01", 1, 1.0, 1.0, 1.0, 1.0),
        ("area", "02", 1, 3.0, 3.0, 3.0, 3.0),
        ("area", "unknown", 1, 8.0, 8.0, 8.0, 8.0),
        ("country", "all", 3, 4.0, 1.2, 3.0, 7.5),
        ("zone", "0", 2, 2.0, 1.1, 2.0, 2.9),
        ("zone", "unknown", 1, 8.0, 8.0, 8.0, 8.0),
    ]


def test_brand_premium_compares_only_with_other_brands_in_same_area(spark, run):
    assert run(
        queries.brand_premium,
        stored_weekly=make_single_week_prices(spark, 1.0, 3.0, 4.0, 9.0),
        stored_stations=make_stations_with_post_codes(
            spark,
            ["01067", "01069", "01099", "02000"],
            ["Ölwerk", " ÖLWERK ", "", "Solo"],
        ),
    ) == [("(none)", "e10", 1, 1, 2.0), ("ölwerk", "e10", 2, 2, 0.5)]


def test_zone_matrix_looks_back_exactly_one_year_and_keeps_null_cells(spark, run):
    older_prices = [
        ("2023-01-01 11:30", 0, 1.0),
        ("2023-01-01 12:00", 0, 0.0),
        ("2023-06-01 12:00", 1, 5.0),
    ]
    assert run(
        queries.wide_zone_matrix,
        "day_hours e5_0 e5_1",
        stored_prices=rows.prices(
            spark,
            *older_prices,
            ("2024-01-01 12:00", 0, 1.0),
            ("2024-01-01 12:00", 0, 2.0),
        ),
        stored_stations=make_stations_with_post_codes(spark, ["01067", "1x067"]),
    ) == [("2023-01-01 12:00", None, None), ("2024-01-01 12:00", 1.5, None)]


def test_daily_bars_use_local_date_and_break_close_ties_by_highest_tick_id(spark, run):
    tick_rows = [
        ("01 10:00", 2.0),
        ("01 10:00", 3.0),
        ("01 00:00", 4.0),
        ("01 11:00", 0.0),
        ("05 10:00", 1.0),
    ]
    ticks = rows.ticks(
        spark, *((f"2024-01-{time}+01", "a", price) for time, price in tick_rows)
    )
    assert run(queries.daily_price_bars, price_ticks=ticks) == [
        ("a", "e5", "2024-01-01", 4.0, 4.0, 2.0, 3.0, 3, None),
        ("a", "e5", "2024-01-05", 1.0, 1.0, 1.0, 1.0, 1, 3.0),
    ]


def test_price_interval_ignores_repeated_prices_and_nan_but_ends_at_zero(spark, run):
    tick_rows = [(6, 9.0), (6, 1.0), (7, 1.0), (8, NAN), (9, 0.0)]
    ticks = rows.ticks(
        spark, *((f"2024-01-01 0{hour}:00+00", "a", price) for hour, price in tick_rows)
    )
    assert run(
        queries.price_spells, "valid_from valid_to price", price_ticks=ticks
    ) == [
        ("2024-01-01 06:00", "2024-01-01 09:00", 1.0),
        ("2024-01-01 09:00", None, 0.0),
    ]


def test_time_weighted_price_handles_25_hour_dst_day_and_expires_after_24_hours(
    spark, run
):
    ticks = rows.ticks(
        spark,
        ("2023-10-29 00:00+02", "a", 1.0, 1.0),
        ("2023-10-29 19:00+01", "a", 2.0, 0.0),
    )
    assert run(queries.time_weighted_daily_price, price_ticks=ticks) == [
        ("a", "e10", "2023-10-29", 20 * 3600, 1.0),
        ("a", "e5", "2023-10-29", 25 * 3600, 1.2),
        ("a", "e5", "2023-10-30", 19 * 3600, 2.0),
    ]


def test_price_changes_are_grouped_by_local_hour_and_skip_zeros(spark, run):
    a_rows = [
        ("22:00", "a", 1.0),
        ("23:10", "a", 1.5),
        ("23:20", "a", 0.0),
        ("23:30", "a", 1.5),
        ("23:40", "a", 1.25),
    ]
    tick_rows = [*a_rows, ("23:00", "b", 1.0), ("23:05", "b", 2.0)]
    ticks = rows.ticks(
        spark, *((f"2023-12-31 {time}+00", *rest) for time, *rest in tick_rows)
    )
    assert run(queries.price_change_cycles, price_ticks=ticks) == [
        ("e5", 1, 0, 2, 1, 0.75, 0.25, 2)
    ]


def test_station_history_uses_last_row_per_day_and_versions_every_change_including_reverts(
    spark, run
):
    data = [
        ("01", "a", "X", NAN),
        ("02", "a", "Z"),
        ("02", "a", "X", None, "{}"),
        ("04", "a", "x"),
        ("05", "a", "X"),
    ]
    snapshots = rows.make_snapshots(spark, "brand latitude openingtimes_json", *data)
    assert run(
        queries.station_history,
        "version_no valid_from valid_to brand",
        station_snapshots=snapshots,
    ) == [
        (1, "2024-01-01", "2024-01-04", "X"),
        (2, "2024-01-04", "2024-01-05", "x"),
        (3, "2024-01-05", None, "X"),
    ]


def test_churn_compares_consecutive_snapshots(spark, run):
    snapshots = rows.snapshots(
        spark, {"2024-01-01": "ab", "2024-01-02": "aac", "2024-01-05": ["a", "b", None]}
    )
    assert run(queries.station_churn, station_snapshots=snapshots) == [
        ("2024-01-02", "b", "removed", "2024-01-01"),
        ("2024-01-02", "c", "added", None),
        ("2024-01-05", "b", "returned", "2024-01-01"),
        ("2024-01-05", "c", "removed", "2024-01-02"),
    ]


def test_asof_join_never_matches_future_snapshot(spark, run):
    times = ["2024-01-01 22:59+00", "2024-01-01 23:00+00", "2024-01-04 10:00+00", None]
    assert run(
        queries.ticks_with_station_asof,
        "tick_id brand",
        price_ticks=rows.ticks(
            spark, *((time, "a", None, None, None, "2024-01-06") for time in times)
        ),
        station_snapshots=rows.snapshots(spark, {"2024-01-02": "a", "2024-01-05": "a"}),
    ) == [(1, None), (2, "a on 2024-01-02"), (3, "a on 2024-01-02"), (4, None)]


def test_reregistered_station_matches_predecessor_by_distance_then_recency_then_uuid(
    spark, run
):
    colocated = [
        (day, uuid, 50.0, 0.0)
        for day, uuids in (("01", "bcd"), ("02", "dc"))
        for uuid in uuids
    ]
    others = [
        ("01", "far", 50.002, 0.0),
        ("31", "new", 50.0005, 0.0),
        ("31", "just", 50.002, 0.0),
    ]
    same_day = [("05", "x", 51.0, 0.0), ("05", "y", 51.0, 0.0)]
    snapshots = rows.make_snapshots(
        spark, "latitude longitude", *colocated, *others, *same_day
    )
    assert run(queries.reregistered_stations, station_snapshots=snapshots) == [
        ("just", "far", "2024-01-01", "2024-01-31", 0.0),
        ("new", "c", "2024-01-02", "2024-01-31", 0.0556),
    ]


def test_cheapest_nearby_ignores_stale_prices_and_breaks_ties_by_distance_then_id(
    spark, run
):
    prices = [
        ("01 12:00:00", 1.0),
        *[("02 12:00:00", 2.0)] * 4,
        ("01 11:59:59", 0.5),
        ("02 12:00:00", 0.5),
    ]
    assert run(
        queries.cheapest_nearby,
        "short_id n_nearby best_short_id best_price best_km",
        price_ticks=rows.ticks(
            spark,
            *(
                (f"2024-01-{time}+01", f"s{n}", e5)
                for n, (time, e5) in enumerate(prices)
            ),
        ),
        stored_stations=make_stations_on_meridian(
            spark, 50.0, 50.02, 50.01, 50.01, 50.5, 50.0, 0.0
        ),
    ) == [
        (0, 3, 2, 2.0, 1.1119),
        (1, 3, 0, 1.0, 2.2239),
        (2, 3, 0, 1.0, 1.1119),
        (3, 3, 0, 1.0, 1.1119),
        (4, 0, None, None, None),
    ]


def test_local_markets_are_transitive_and_do_not_link_placeholder_coordinates(
    spark, run
):
    stations = make_stations_on_meridian(spark, 50.0, 50.034, 50.017, 50.053, 0.0, 0.0)
    assert run(queries.local_markets, stored_stations=stations) == [
        *((short_id, 0, 3) for short_id in (0, 1, 2)),
        *((short_id, short_id, 1) for short_id in (3, 4, 5)),
    ]


def test_correlation_requires_48_overlapping_slots(spark, run):
    slots = [f"2024-01-01 {n // 2:02d}:{n % 2 * 30:02d}" for n in range(48)]
    series = [[1.0, 2.0] * 24, [3.0, 2.0] * 24, [0.0, 2.0] + [1.0, 2.0] * 23]
    prices = [
        (slot, short_id, None, e10)
        for short_id, values in enumerate(series)
        for slot, e10 in zip(slots, values)
    ]
    assert run(
        queries.neighbour_correlation,
        "short_id neighbour_id n_slots correlation",
        stored_prices=rows.prices(spark, *prices, (slots[0], 1, None, 9.0)),
        stored_stations=make_stations_on_meridian(spark, 50.0, 50.01, 50.05),
    ) == [(0, 1, 48, -1.0), (1, 0, 48, -1.0), (1, 2, 47, None), (2, 1, 47, None)]


def test_price_followers_count_only_later_changes_within_one_hour(spark, run):
    times = {"s0": ("09:00", "10:00", "10:30"), "s1": ("09:00", "10:00", "11:00")}
    ticks = [
        (f"2024-01-01 {t}+01", uuid, None, 1.0 + n)
        for uuid in times
        for n, t in enumerate(times[uuid])
    ]
    stations = make_stations_on_meridian(spark, 50.0, 50.01)
    assert run(
        queries.price_followers,
        price_ticks=rows.ticks(spark, *ticks),
        stored_stations=stations,
    ) == [
        (0, 1, 2, 2, 2700.0),
        (1, 0, 2, 1, 1800.0),
    ]


def test_heavy_hitter_threshold_is_two_percent_of_ticks_with_non_null_uuid(spark, run):
    ticks = rows.ticks(
        spark,
        *(
            ("2024-01-01 10:00+01", u)
            for u in [*["big"] * 4, *map(str, range(196)), *[None] * 9]
        ),
    )
    assert run(queries.approx_flooding_stations, price_ticks=ticks) == [
        ("2024-01-01", "big", 200, 4)
    ]


def test_backtest_methods_use_only_their_lookback_dates(spark, run):
    history = [
        ("01 06", 0, 1.0),
        ("01 06", 0, 5.0),
        ("02 06", 0, 2.0),
        ("08 06", 0, 4.0),
        ("07 07", 0, 9.0),
    ]
    assert run(
        forecast_backtest,
        stored_prices=make_e5_prices(
            spark, *history, ("01 06", 1, 1.0), ("02 06", 1, 8.0)
        ),
    ) == [
        ("2024-01-02", "e5", "mean_7d", 2, 4.0, 5.0),
        ("2024-01-02", "e5", "yesterday", 2, 4.0, 5.0),
        ("2024-01-08", "e5", "last_week", 1, 3.0, 3.0),
        ("2024-01-08", "e5", "mean_7d", 1, 2.5, 2.5),
    ]
