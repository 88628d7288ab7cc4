"""String expressions for station labels, postal regions, HTML popups, and CSV and JSON parsing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructType

# The ampersand must come first to avoid double-escaping the other two entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}

# Matches one CSV field and its trailing comma. Possessive quantifiers prevent a regex stack overflow on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def display_name() -> Column:
    """Return the station's brand, falling back to the station name."""
    return coalesce("brand", "station_name")


def address_label(separator: str) -> Column:
    """Join the display name, street and city with ``separator``. Return null if the display name is null."""

    def concat_with_space(left: str, right: str) -> Column:
        return concat(coalesce(left, lit("")), lit(" "), coalesce(right, lit("")))

    sep = lit(separator)
    return concat(
        display_name(),
        sep,
        concat_with_space("street", "house_number"),
        sep,
        concat_with_space("post_code", "city"),
    )


def _post_code_prefix(length: int) -> Column:
    return when(
        col("post_code").rlike(r"\A[0-9]{5}\z"), substring("post_code", 1, length)
    )


def postal_zone() -> Column:
    """Return the first digit of the post code, or null if it is malformed."""
    return _post_code_prefix(1)


def postal_area() -> Column:
    """Return the first two digits of the post code, or null if it is malformed."""
    return _post_code_prefix(2)


def brand_key() -> Column:
    """Return the trimmed, lowercased brand, or ``(none)`` for unbranded stations."""
    return coalesce(nullif(lower(trim("brand")), lit("")), lit("(none)"))


def escape_html(text: Column) -> Column:
    """Escape text for use as HTML element content."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def format_three_decimals(number: Column) -> Column:
    """Format a number to three decimals, rounding half to even and trimming trailing zeros: 1.742, 1.7, 0.0."""
    fixed_point = bround(number, 3).try_cast("decimal(38,3)").cast("string")
    return coalesce(regexp_replace(fixed_point, r"0{1,2}\z", ""), number.cast("string"))


def popup_html(schema: StructType, captions: Mapping[str, str] | None = None) -> Column:
    """Render one ``<b>caption</b>: value<br>`` per entry of ``captions``, which maps captions to column names.

    By default, every column in ``schema`` is rendered with its name as the caption.
    """
    fragments = []
    for caption, name in (captions or {name: name for name in schema.names}).items():
        is_float = isinstance(schema[name].dataType, FloatType | DoubleType)
        value = (
            format_three_decimals(col(name))
            if is_float
            else escape_html(col(name).cast("string"))
        )
        fragments += [
            lit("<b>"),
            escape_html(lit(caption)),
            lit("</b>: "),
            value,
            lit("<br>"),
        ]
    return concat_ws("", *fragments)


def parse_csv_fields(line: Column) -> Column:
    """Split an RFC 4180 record into an array of unquoted fields, preserving whitespace.

    Unlike ``from_csv``, this needs no fixed column order and exposes the line's actual field count.
    """

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), F.length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def parse_strict_json(text: Column) -> Column:
    """Parse text as a variant, returning null unless the entire text is a single JSON value.

    Spark's parser stops after the first value, so a sentinel is appended to detect trailing content.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(', "end"]')))
    return when(
        try_variant_get(wrapped, "$[1]", "string") == "end",
        try_variant_get(wrapped, "$[0]", "variant"),
    )
