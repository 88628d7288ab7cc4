"""Pre-load validation of the landing folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    explode,
    lit,
    sort_array,
    split,
    substring_index,
    when,
)

from tickgrid.functions.clock import date_sequence
from tickgrid.functions.text import parse_csv_fields
from tickgrid.sources.landing import FILE_KINDS


def audit_deliveries(inventory: DataFrame) -> DataFrame:
    """Report the file status (``ok``, ``empty`` or ``missing``) and header drift per file kind and calendar day.

    ``inventory`` has ``file_path`` (relative to the landing folder), ``header_line`` and ``n_lines`` (header excluded).
    """
    path = col("file_path")
    day = coalesce(*(kind.day_of(path) for kind in FILE_KINDS.values()))
    files = inventory.filter(day.isNotNull()).withColumns(
        {"kind": substring_index(path, "/", 1), "file_day": day}
    )

    expected_files = (
        files.agg(date_sequence(F.min("file_day"), F.max("file_day")).alias("days"))
        .select(explode("days").alias("file_day"))
        .withColumn("kind", explode(lit(list(FILE_KINDS))))
    )
    expected_header = coalesce(
        *(
            when(col("kind") == name, kind.usual_header)
            for name, kind in FILE_KINDS.items()
        )
    )
    expected_cols = split(expected_header, ",")
    actual_cols = parse_csv_fields(col("header_line"))

    def format_difference(left: Column, right: Column) -> Column:
        return array_join(sort_array(array_except(left, right)), ",")

    return expected_files.join(files, ["kind", "file_day"], "left").select(
        "kind",
        "file_day",
        when(path.isNull(), "missing")
        .when(col("n_lines") == 0, "empty")
        .otherwise("ok")
        .alias("status"),
        "n_lines",
        format_difference(expected_cols, actual_cols).alias("missing_columns"),
        format_difference(actual_cols, expected_cols).alias("extra_columns"),
    )
