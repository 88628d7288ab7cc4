"""Landing folder tests. All CSV data, including the malformed lines, is synthetic."""

from datetime import date

import pytest

from tests import rows
from tests.awkward_tables import FEED_FILE_LINES
from tickgrid import schemas
from tickgrid.quality import deliveries
from tickgrid.sources.archive import build_archive_inventory, restore_landing_folder
from tickgrid.sources.inputs import InputTables


@pytest.fixture(scope="module")
def landing(spark, awkward_dir, tmp_path_factory):
    inputs = InputTables(spark, awkward_dir)
    return restore_landing_folder(
        inputs.feed_files, inputs.feed_lines, str(tmp_path_factory.mktemp("lan ding"))
    )


def test_archive_is_restored_byte_for_byte(landing):
    assert {path: landing.folder.read_text(path) for path in FEED_FILE_LINES} == {
        path: "\n".join(FEED_FILE_LINES[path]) + "\n" for path in FEED_FILE_LINES
    }


def test_ignores_misnamed_files_and_rejects_unknown_file_kind(landing):
    assert landing.days("prices") == [
        date(2021, 10, 30),
        date(2021, 10, 31),
        date(2021, 11, 3),
    ]
    with pytest.raises(ValueError, match="unknown file kind 'fuels'"):
        landing.scan("fuels")


def test_landing_folder_audit_matches_archive_audit(spark, landing, awkward_dir):
    inputs = InputTables(spark, awkward_dir)
    archive_audit_df = deliveries.audit_deliveries(
        build_archive_inventory(inputs.feed_files, inputs.feed_lines)
    )
    assert rows.to_sorted_tuples(
        deliveries.audit_deliveries(landing.inventory())
    ) == rows.to_sorted_tuples(archive_audit_df)


def test_restore_rejects_path_traversal(spark, tmp_path):
    files_df = rows.table(
        spark,
        schemas.FEED_FILES_SCHEMA,
        [{"file_id": 1, "file_path": "../outside.csv", "header_line": "a"}],
    )
    with pytest.raises(Exception, match="leaves the landing folder"):
        restore_landing_folder(
            files_df,
            rows.table(spark, schemas.FEED_LINES_SCHEMA, []),
            str(tmp_path / "landing"),
        )
    assert not list(tmp_path.iterdir())


def test_restore_rejects_non_empty_folder(spark, tmp_path):
    (tmp_path / "prices").mkdir()
    files_df, lines_df = (
        rows.table(spark, schema, [])
        for schema in (schemas.FEED_FILES_SCHEMA, schemas.FEED_LINES_SCHEMA)
    )
    with pytest.raises(FileExistsError, match="not empty"):
        restore_landing_folder(files_df, lines_df, str(tmp_path))
