"""Helpers for running the cross-check SQL and comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from tickgrid.sources.published import PublishedTable

TABLES = (
    "price_ticks",
    "station_snapshots",
    "stored_prices",
    "stored_stations",
    "stored_weekly",
    "feed_files",
    "feed_lines",
)

RELATIVE_TOLERANCE = {pa.float32(): 1e-6, pa.float64(): 1e-9}


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir`` and return the result."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, comparing floats within a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"

    sort_fields = sorted(
        actual.schema, key=lambda field: field.type in RELATIVE_TOLERANCE
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if field.type in RELATIVE_TOLERANCE:
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                RELATIVE_TOLERANCE[field.type],
                1e-11,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\nexpected\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def list_local_files(table: PublishedTable) -> list[Path]:
    """Return the local data files of a published table, in the order the table lists them."""
    paths = [Path(location.removeprefix("file:")) for location in table.paths()]
    return [
        file
        for path in paths
        for file in (sorted(path.glob("part-*")) if path.is_dir() else [path])
    ]
