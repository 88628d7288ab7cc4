import os
from pathlib import Path

import pytest

from tests import rows
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tickgrid.plans.warehouse import Warehouse
from tickgrid.runtime import build_session
from tickgrid.sources.inputs import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use different DST transitions than the stations: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tickgrid-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the input tables at each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def run(spark, monkeypatch):
    """Run a query on the given input tables (others are empty) and return the space-separated ``columns``."""

    def run_query(query, columns="", **tables):
        def fake_read(_, name, schema):
            return tables[name] if name in tables else rows.table(spark, schema, [])

        monkeypatch.setattr(InputTables, "_read", fake_read)
        return rows.to_sorted_tuples(query(spark, "unused"), *columns.split())

    return run_query
