"""Helpers for building small input DataFrames and collecting results for assertions."""

from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickgrid import schemas

_PARSERS = {
    "date": date.fromisoformat,
    "timestamp": datetime.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from dicts. Missing columns are null; dates and timestamps may be ISO strings."""

    def parse_value(field, value):
        parser = _PARSERS.get(field.dataType.typeName())
        return parser(value) if parser and isinstance(value, str) else value

    return pa.Table.from_pylist(
        [{f.name: parse_value(f, r.get(f.name)) for f in schema} for r in rows],
        to_arrow_schema(schema),
    )


def table(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def ticks(spark: SparkSession, *rows: tuple, first_id: int = 1) -> DataFrame:
    """Build ticks from (time, uuid, e5, e10, diesel, file_day) tuples; ``file_day`` defaults to the tick's date."""
    columns = ("tick_time", "station_uuid", "e5", "e10", "diesel", "file_day")
    records = [
        {"tick_id": n, "file_day": (r[0] or "")[:10], **dict(zip(columns, r))}
        for n, r in enumerate(rows, first_id)
    ]
    return table(spark, schemas.TICKS_SCHEMA, records)


def snapshots(spark: SparkSession, uuids_by_day: dict[str, str]) -> DataFrame:
    """Build station snapshots from a mapping of snapshot date to single-character UUIDs."""
    pairs = [(day, uuid) for day, uuids in uuids_by_day.items() for uuid in uuids]
    rows = [
        {"snapshot_id": n, "snapshot_date": d, "uuid": u, "brand": f"{u} on {d}"}
        for n, (d, u) in enumerate(pairs)
    ]
    return table(spark, schemas.SNAPSHOTS_SCHEMA, rows)


def make_snapshots(spark: SparkSession, attributes: str, *rows: tuple) -> DataFrame:
    """Build January 2024 snapshots from (day, uuid, *values) tuples; space-separated ``attributes`` name the values."""
    columns = ["snapshot_id", "snapshot_date", "uuid", *attributes.split()]
    records = [
        dict(zip(columns, (n, f"2024-01-{day}", *rest)))
        for n, (day, *rest) in enumerate(rows)
    ]
    return table(spark, schemas.SNAPSHOTS_SCHEMA, records)


def prices(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build price rows from (slot, id, e5, e10, diesel) tuples."""
    return table(
        spark,
        schemas.PRICES_SCHEMA,
        [dict(zip(schemas.PRICES_SCHEMA.names, row)) for row in rows],
    )


def weekly(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build weekly price rows from (id, year, week, e10, e5, diesel) tuples."""
    return table(
        spark,
        schemas.WEEKLY_SCHEMA,
        [dict(zip(schemas.WEEKLY_SCHEMA.names, row)) for row in rows],
    )


def stations(spark: SparkSession, *coordinates: tuple) -> DataFrame:
    """Build stations ``s0``, ``s1``, ... from (latitude, longitude) tuples, with IDs starting at 0."""
    rows = [
        {
            "short_id": n,
            "last_date": "2023-12-31",
            "uuid": f"s{n}",
            "brand": "Oktan",
            "latitude": lat,
            "longitude": lon,
        }
        for n, (lat, lon) in enumerate(coordinates)
    ]
    return table(spark, schemas.STATIONS_SCHEMA, rows)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with floats rounded to four decimals and dates and timestamps as strings."""

    def normalize(value):
        if isinstance(value, float):
            return round(value, 4)
        return str(value)[:16] if isinstance(value, date) else value

    rows = [
        tuple(map(normalize, row.values()))
        for row in df.select(*(columns or ["*"])).toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
