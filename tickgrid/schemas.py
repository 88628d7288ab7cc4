"""Explicit schemas for the tables shared between jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

FUELS = ("e5", "e10", "diesel")

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


_STATION_ATTRIBUTE_TYPES = {
    "station_name": STRING,
    "brand": STRING,
    "street": STRING,
    "house_number": STRING,
    "post_code": STRING,
    "city": STRING,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
}
STATION_ATTRIBUTES = tuple(_STATION_ATTRIBUTE_TYPES)

TICKS_SCHEMA = build_schema(
    tick_id=LONG,
    file_day=DATE,
    tick_time=TIMESTAMP,
    station_uuid=STRING,
    diesel=DOUBLE,
    e5=DOUBLE,
    e10=DOUBLE,
    dieselchange=INT,
    e5change=INT,
    e10change=INT,
)
REJECTED_TICKS_SCHEMA = build_schema(TICKS_SCHEMA, reason=STRING)
SNAPSHOTS_SCHEMA = build_schema(
    snapshot_id=LONG,
    snapshot_date=DATE,
    uuid=STRING,
    **_STATION_ATTRIBUTE_TYPES,
    openingtimes_json=STRING
)

PRICES_SCHEMA = build_schema(
    day_hours=TIMESTAMP_NTZ, short_id=LONG, e5=FLOAT, e10=FLOAT, diesel=FLOAT
)
STATIONS_SCHEMA = build_schema(
    short_id=LONG, last_date=DATE, uuid=STRING, **_STATION_ATTRIBUTE_TYPES
)
LABELLED_STATIONS_SCHEMA = build_schema(
    STATIONS_SCHEMA, label=STRING, label_block=STRING
)
WEEKLY_SCHEMA = build_schema(
    short_id=LONG, iso_year=INT, iso_week=INT, e10=DOUBLE, e5=DOUBLE, diesel=DOUBLE
)
WEEK_LOOKUP_SCHEMA = build_schema(
    iso_year=INT, iso_week=INT, week_total=INT, week_string=STRING
)
MAP_LEGEND_SCHEMA = build_schema(
    fuel=STRING,
    week_total=INT,
    bin=INT,
    colour=STRING,
    n_markers=LONG,
    lo=DOUBLE,
    hi=DOUBLE,
)
STATION_MARKERS_SCHEMA = build_schema(
    fuel=STRING,
    week_total=INT,
    short_id=LONG,
    price=DOUBLE,
    colour=STRING,
    draw_order=INT,
)
AREA_MARKERS_SCHEMA = build_schema(
    fuel=STRING,
    week_total=INT,
    area=STRING,
    n_stations=LONG,
    price=DOUBLE,
    colour=STRING,
)
FORECASTS_SCHEMA = build_schema(
    short_id=LONG,
    fuel=STRING,
    day_hours=TIMESTAMP_NTZ,
    forecast=DOUBLE,
    baseline=DOUBLE,
    actual=DOUBLE,
)

FEED_FILES_SCHEMA = build_schema(file_id=LONG, file_path=STRING, header_line=STRING)
FEED_LINES_SCHEMA = build_schema(line_id=LONG, file_id=LONG, line_text=STRING)
