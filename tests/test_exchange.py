from datetime import date
from itertools import count

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from tests import rows
from tickgrid.plans import maintenance
from tickgrid.sources import folders


@pytest.fixture
def stocked(spark, warehouse):
    """Warehouse with one price row and one weekly row each for s0, s1 and an id with no matching station."""
    warehouse.import_tables(
        prices=rows.prices(
            spark, *(("2024-01-01 06:00", n, 1.0, n + 1.0, 1.0) for n in range(3))
        ),
        stations=rows.stations(spark, (51.0, 13.0), (52.0, 13.0)),
        weekly=rows.weekly(
            spark, *((n, 2023, 50, n + 1.0, 1.0, 1.0) for n in range(3))
        ),
    )
    return warehouse


def write_settings_file(folder, warehouse, section, locations):
    tables = (
        f'[{section}.{name}]\npath = "{location.path}"\nformat = "{location.format}"'
        for name, location in locations.items()
    )
    (folder / "settings.toml").write_text(
        "\n".join([f'warehouse = "{warehouse.root}"', 'tables = "unused"', *tables])
    )
    return str(folder / "settings.toml")


def test_clean_up_deletes_superseded_paths_from_current_run_and_lists_the_rest(
    spark, stocked, monkeypatch
):
    previous_run_dir = stocked.stations.paths()[0].rpartition("/")[0]
    monkeypatch.setattr(folders, "_made_in_this_run", set())
    stocked.stations.replace(stocked.stations.read(), numbering=stocked.numbering())
    stocked.prices.append(
        rows.prices(spark, ("2024-01-02 06:00", 0, 1.0), ("2024-01-03 06:00", 0, 1.0))
    )
    stocked.prices.append(rows.prices(spark, ("2024-01-03 06:30", 0, 1.0)))
    rows_before = rows.to_sorted_tuples(stocked.prices.read())
    assert len(maintenance.superseded_paths(stocked)) == 4

    for _ in range(2):
        remaining_paths = maintenance.clean_up(stocked)
        assert (
            previous_run_dir in remaining_paths
            and len(remaining_paths) == 3
            and remaining_paths == maintenance.superseded_paths(stocked)
        )
        assert (
            rows.to_sorted_tuples(stocked.prices.read())
            == rows.to_sorted_tuples(stocked.prices.read_storage())
            == rows_before
        )
        assert len(stocked.prices.paths(["2024-01-03"])) == 1
