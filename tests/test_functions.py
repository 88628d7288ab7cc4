import csv
import io
import random

import pytest
from pyspark.sql.functions import col, lit, struct

from tests import rows
from tickgrid import schemas
from tickgrid.functions import clock, geo, text


def evaluate(spark, expression, values, data_type):
    """Evaluate ``expression`` with each value as column ``x`` and return the results in input order."""
    df = rows.table(
        spark,
        schemas.build_schema(n=schemas.INT, x=data_type),
        [{"n": n, "x": x} for n, x in enumerate(values)],
    )
    return [value for _, value in rows.to_sorted_tuples(df.select("n", expression))]


def test_repeated_dst_hour_maps_to_same_local_slot(spark):
    timestamps = [
        "2023-10-29 02:10+02",
        "2023-10-29 02:10+01",
        "2023-03-26 01:00+00",
        "2023-12-31 23:29:59.9+00",
        None,
    ]
    assert evaluate(spark, clock.local_slot("x"), timestamps, schemas.TIMESTAMP) == [
        "2023-10-29 02:00",
        "2023-10-29 02:00",
        "2023-03-26 03:00",
        "2024-01-01 00:00",
        None,
    ]


def test_weeks_use_iso_year_and_are_capped_at_52(spark):
    week_key = clock.iso_year(col("x")) * 100 + clock.capped_iso_week(col("x"))
    assert evaluate(
        spark, week_key, ["2021-01-03", "2024-12-30", "2024-01-10"], schemas.DATE
    ) == [202052, 202501, 202402]


def test_week_keys_and_start_dates(spark):
    weekly_df = rows.weekly(spark, (0, 2024, 2), (0, 2021, 1), (0, 2020, 52))
    assert rows.to_sorted_tuples(
        weekly_df.select(
            clock.week_total(), clock.week_string(), clock.iso_week_start()
        )
    ) == [
        (202052, "W52/2020", "2020-12-21"),
        (202101, "W01/2021", "2021-01-04"),
        (202402, "W02/2024", "2024-01-08"),
    ]


def test_address_label_keeps_separators_when_fields_are_missing(spark):
    address = {"street": "Weg", "post_code": "01067", "city": "Dresden"}
    stations_df = rows.table(
        spark,
        schemas.STATIONS_SCHEMA,
        [
            {"station_name": "Hof", **address},
            {"brand": "", "station_name": "Hof"},
            address,
        ],
    )
    assert rows.to_sorted_tuples(
        stations_df.select(text.address_label(", "), text.address_label(" \n"))
    ) == [
        (",  ,  ", " \n  \n "),
        ("Hof, Weg , 01067 Dresden", "Hof \nWeg  \n01067 Dresden"),
        (None, None),
    ]


def test_popup_numbers_have_one_to_three_decimals(spark):
    formatted = evaluate(
        spark,
        text.format_three_decimals(col("x")),
        [1.7424, 1.7, 0.0, 1.0625, 1.1875, -0.001, 1e8],
        schemas.DOUBLE,
    )
    assert formatted == [
        "1.742",
        "1.7",
        "0.0",
        "1.062",
        "1.188",
        "-0.001",
        "100000000.0",
    ]


def test_popups_escape_text_and_default_to_all_columns(spark):
    df = rows.table(
        spark,
        schemas.build_schema(name=schemas.STRING, e5=schemas.FLOAT),
        [{"name": '<i>"A&B"', "e5": 1.7}],
    )
    assert rows.to_sorted_tuples(df.select(text.popup_html(df.schema))) == [
        ('<b>name</b>: &lt;i&gt;"A&amp;B"<br><b>e5</b>: 1.7<br>',)
    ]


def test_parse_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('a ",\\ü', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(
            spark,
            text.parse_csv_fields(col("x")),
            buffer.getvalue().splitlines(),
            schemas.STRING,
        )
        == records
    )


def test_one_degree_at_equator_is_111_km_including_across_antimeridian(spark):
    origin = struct(lit(0.0).alias("latitude"), lit(179.5).alias("longitude"))
    distances_df = rows.stations(spark, (0.0, 178.5), (0.0, -179.5)).select(
        geo.distance_km(origin, geo.site())
    )
    assert [row[0] for row in distances_df.collect()] == pytest.approx([111.19493] * 2)
