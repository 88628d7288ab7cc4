"""Small input tables with many edge cases. All content, including the malformed CSV, is synthetic test data.

They cover cases missing from the larger tables: the spring DST transition, fractional seconds,
future-dated ticks, all kinds of ties, very large and negative ids, the antimeridian and the pole.
"""

import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import arrow_table
from tickgrid import schemas

NAN = float("nan")
SCHEMAS = {
    "price_ticks": schemas.TICKS_SCHEMA,
    "station_snapshots": schemas.SNAPSHOTS_SCHEMA,
    "stored_prices": schemas.PRICES_SCHEMA,
    "stored_stations": schemas.STATIONS_SCHEMA,
    "stored_weekly": schemas.WEEKLY_SCHEMA,
    "feed_files": schemas.FEED_FILES_SCHEMA,
    "feed_lines": schemas.FEED_LINES_SCHEMA,
}

FIRST_FILE_DATE = date(2021, 3, 12)
FILE_DATES = [FIRST_FILE_DATE + timedelta(days=n) for n in range(23) if n != 9]

# The last two values sort in opposite order by code point and by UTF-16 code unit.
UUIDS = [
    "hot",
    "a",
    "A",
    " a",
    "",
    "ä",
    "b",
    "c",
    "d",
    "e",
    "f",
    "g",
    "h",
    "i",
    "j",
    "k",
    "～",
    "\U0001f697",
]
IDS = [7, 0, -3, 1, 2, 64, 5, 2**40, 9, 10, 11, 63, 13]
COORDINATES = [
    *[(52.5, 13.4)] * 5,
    (52.51, 13.41),
    (52.523, 13.402),
    (52.54, 13.39),
    (-16.5, 179.995),
    (-16.501, -179.996),
    (89.999, 10.0),
    (89.995, -170.0),
    (0.0, -0.0),
    (NAN, 13.4),
    (95.0, 13.4),
    (52.5004, 13.4),
    (None, None),
    (52.5, 13.4),
]
BRANDS = ["Oktan", "OKTAN ", " oktan", "Ölwerk", "ÖLWERK", "A&B <24>", "", None]
POST_CODES = [
    "01067",
    "01069",
    "01099",
    "10115",
    "10117",
    "01067\n",
    "١٢٣٤٥",
    "1234",
    None,
]
OPENING_HOURS_JSON = [
    '{"hours":[{"days":[1,2,3,4,5],"from":"06:00","to":"22:00"},{"days":[5,5,6],"from":"20:00","to":"02:30"}]}',
    '{"hours":[{"days":[7,0,8],"from":"22:00","to":"22:00"},{"days":[1],"from":"6:00","to":"09:00"}],"note":"x"}',
    '{"hours":[{"days":[2],"from":"24:00","to":"03:00"},{"days":[3],"from":"00:00","to":"24:00"},{"days":[4]},5]}',
    '{"hours":[{"days":[2],"from":"24:00","to":"00:00"},{"days":[1],"from":"07:00","to":"24:01"}]}',
    '{"hours":[{"days":[1],"from":"06:00","to":"22:00"}],"note":"cut o',
    '{"hours":[{"days":[1],"from":"06:00","to":"22:00"}]}}',
    '{"hours":"always"}',
    "[]",
    "",
    None,
]

PRICE_HEADER = "date,station_uuid,diesel,e5,e10,dieselchange,e5change,e10change"
STATION_HEADER = "uuid,name,brand,street,house_number,post_code,city,latitude,longitude,openingtimes_json"
FEED_FILE_LINES = {
    "prices/2021/10/2021-10-30-prices.csv": [
        PRICE_HEADER,
        "2021-10-30 06:05:00+02,a,1.5,1.7,1.6,1,1,1",
        "",
        '"2021-10-30 06:05:00+02","a","1.4","",-0.001,1,1,1',
        "2021-10-30 00:10:00-07,a,0,1.8,,1,1,1",
        "2021-10-30 09:00:00+02, a,1.5,1.7,1.6,1,1,1",
        "2021-02-30 06:05:00+01,a,1.5,1.7,1.6,1,1,1",
        "2021-10-30 24:00:00+02,a,1.5,1.7,1.6,1,1,1",
        "2021-10-30 06:05:00+02:00,a,1.5,1.7,1.6,1,1,1",
        "2021-10-30 06:05:00,a,1.5,1.7,1.6,1,1,1",
        '2021-10-30 06:05:00+02,"",1.5,1.7,1.6,1,1,1',
        *(
            f"2021-10-30 07:00:00+02,a,{invalid_price},1.7,1.6,1,1,1"
            for invalid_price in ('"1,5"', "1e3", "NaN", " 1.5", "+1.5", "-", "1.5d")
        ),
        "2021-10-30 06:05:00+02,a,1.5,1.7,1.6,1,1",
        "2021-10-30 06:05:00+02,a,1.5,1.7,1.6,1,1,1,",
        PRICE_HEADER,
    ],
    "stations/2021/10/2021-10-30-stations.csv": [
        STATION_HEADER,
        'a,"Hof ""Süd"", Tor 1", Oktan ,Weg,,01067,Dresden,51.05,13.74,"'
        + '""x"",' * 5000
        + '"',
        "b,\\N,null,NA,#1,1,\U0001f697,,,",
        ",nameless,,,,,,51,13,{}",
        "c,bad place,,,,,,north,13,{}",
    ],
    "prices/2021/10/2021-10-31-prices.csv": [
        "e5,channel,station_uuid,date",
        '1.75,"till, remote",a,2021-10-30 04:05:00+00',
        "1.71,till,b,2021-10-31 02:30:00+02",
        "1.72,till,b,2021-10-31 04:30:00+01",
        "1.73,till,b,2021-10-31 06:30:00+01",
    ],
    "stations/2021/10/2021-10-31-stations.csv": ["longitude,uuid,zone", "13.4,B,x"],
    "stations/2021/11/2021-11-02-stations.csv": [STATION_HEADER, "0,,,,,,,,,"],
    "prices/2021/11/2021-11-03-prices.csv": [PRICE_HEADER],
    "stations/2021/11/2021-11-03-stations.csv": [STATION_HEADER, "A,,,,,,,,,"],
    **dict.fromkeys(
        [
            "prices/2021/11/2021-11-02-prices.csv.tmp",
            "prices/2021/10/2021-11-01-prices.csv",
            "prices/2021/11/2021-11-31-prices.csv",
            "stations/2021/11/2021-11-01-prices.csv",
            "old/prices/2021/11/2021-11-01-prices.csv",
        ],
        [PRICE_HEADER, "2021-11-01 06:05:00+01,a,1.5,1.7,1.6,1,1,1"],
    ),
}


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, {})


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    lines = [
        (file_id, line)
        for file_id, content in enumerate(FEED_FILE_LINES.values())
        for line in content[1:]
    ]
    tables = {
        "price_ticks": _generate_ticks(rng),
        "station_snapshots": _generate_snapshots(rng),
        "stored_prices": _generate_prices(rng),
        "stored_stations": [
            {"short_id": short_id, "last_date": "2021-03-14", **_random_station(rng, n)}
            for n, short_id in enumerate(IDS)
        ],
        "stored_weekly": _generate_weekly_prices(rng),
        "feed_files": [
            {"file_id": n, "file_path": path, "header_line": FEED_FILE_LINES[path][0]}
            for n, path in enumerate(FEED_FILE_LINES)
        ],
        "feed_lines": [
            {"line_id": 3 * n, "file_id": file_id, "line_text": text}
            for n, (file_id, text) in enumerate(lines)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return _write(output_dir, tables)


def _write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_fuel_prices(rng: random.Random, edge_case_rate: float) -> dict:
    """Return random prices in multiples of 1/16, which sum exactly, so ties hold in any summation order."""

    def random_price():
        return (
            rng.choice([None, None, NAN, 0.0, -1.5, 9.5, 0.125])
            if rng.random() < edge_case_rate
            else rng.randint(22, 26) / 16
        )

    return {fuel: random_price() for fuel in schemas.FUELS}


def _random_station(rng: random.Random, index: int) -> dict:
    return {
        "uuid": UUIDS[index],
        "station_name": rng.choice(['Hof "Süd", Tor 1', "Hof", "Hof", None]),
        "brand": rng.choice(BRANDS),
        "street": rng.choice([" Weg ", "", None]),
        "house_number": rng.choice(["007", None]),
        "post_code": POST_CODES[index % len(POST_CODES)],
        "city": rng.choice(["Dresden", "Görlitz", None]),
        **dict(zip(("latitude", "longitude"), COORDINATES[index])),
    }


def _generate_ticks(rng: random.Random) -> list[dict]:
    rows = []
    for day in FILE_DATES:
        for _ in range(90):
            delay = timedelta(days=rng.choice([0] * 20 + [-1, 1, 1, 2, 3, 16]))
            time_of_day = timedelta(
                minutes=15 * rng.randrange(96),
                microseconds=rng.choice([0, 0, 0, 1, -1]),
            )
            tick = {
                "tick_time": (
                    None
                    if rng.random() < 0.02
                    else datetime.combine(day, time(), UTC) - delay + time_of_day
                ),
                "station_uuid": rng.choice([*UUIDS, *["hot"] * 10, "unlisted", None]),
                **_random_fuel_prices(rng, 0.3),
            }
            is_duplicate = rows and rng.random() < 0.1
            rows.append(
                {**(rng.choice(rows) if is_duplicate else tick), "file_day": day}
            )
    # Ids increase within a daily file but decrease from one day to the next.
    return [
        {**row, "tick_id": 2**50 - row["file_day"].toordinal() * 2**24 + n * 2**10}
        for n, row in enumerate(rows)
    ]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    active_days = {
        "a": range(3),
        "A": range(4),
        " a": range(4),
        "k": range(6, 99),
        "\U0001f697": range(18, 99),
        "h": range(0),
    }
    rows = []
    for index, uuid in enumerate(UUIDS):
        variants = [
            {
                **_random_station(rng, index),
                "openingtimes_json": OPENING_HOURS_JSON[
                    index % len(OPENING_HOURS_JSON)
                ],
            }
            for _ in range(2)
        ]
        for day_index, day in enumerate(FILE_DATES):
            n_copies = (
                rng.choice([0, 1, 1, 1, 1, 1, 2])
                if day_index in active_days.get(uuid, range(99))
                else 0
            )
            rows += [
                {**rng.choices(variants, [5, 1])[0], "snapshot_date": day}
                for _ in range(n_copies)
            ]
    rows += [
        {"uuid": None, "snapshot_date": FIRST_FILE_DATE + timedelta(days=n)}
        for n in (0, 9)
    ]
    return [{**row, "snapshot_id": 2 * n} for n, row in enumerate(rows)]


def _generate_prices(rng: random.Random) -> list[dict]:
    latest_date = date(2021, 3, 14)
    ages_in_days = [
        *range(10),
        29,
        30,
        31,
        69,
        70,
        76,
        77,
        364,
        365,
        366,
        371,
        380,
        401,
    ]
    return [
        {
            "day_hours": datetime.combine(latest_date, time())
            + timedelta(-age, minutes=30 * slot),
            "short_id": short_id,
        }
        | _random_fuel_prices(rng, 0.15)
        for age in ages_in_days
        for index, short_id in enumerate([*IDS, 999])
        if rng.random() > index / 20
        for slot in rng.choices(range(8, 48), k=20)
    ]


def _generate_weekly_prices(rng: random.Random) -> list[dict]:
    weeks = [
        (year, week)
        for year, last_week in ((2020, 52), (2021, 9))
        for week in range(1, last_week + 1)
        if week != 45
    ]
    return [
        {
            "short_id": short_id,
            "iso_year": year,
            "iso_week": week,
            **_random_fuel_prices(rng, 0.1),
        }
        | ({"e5": 1.7} if short_id == 1 else {})
        for year, week in weeks
        for short_id in [*IDS, 999]
        if rng.random() < 0.9
    ]
