from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow import feather
from pyspark.sql.functions import col, raise_error, when

from tests import rows
from tests.compare import assert_same_rows, list_local_files
from tickgrid import schemas
from tickgrid.runtime import (
    materialize,
    run_concurrently,
    get_shared_folder,
    temporary_steps,
)
from tickgrid.sources.feather import FeatherTable, read_feather
from tickgrid.sources.inputs import InputTables
from tickgrid.sources.published import ParquetTable, Partitioning
from tickgrid.sources.task_files import coalesce_batches, group_sorted_batches


@pytest.fixture(params=[ParquetTable, FeatherTable])
def table(request, spark, tmp_path):
    weekly_table = request.param(
        spark,
        str(tmp_path / "weeks"),
        schemas.WEEKLY_SCHEMA,
        Partitioning("year", col("iso_year")),
    )
    weekly_table.replace(
        rows.weekly(spark, (1, 2023, 5, 1.0), (2, 2023, 5, 2.0), (1, 2024, 5, 3.0)),
        source="first",
    )
    return weekly_table


def content(df):
    return rows.to_sorted_tuples(df, "iso_year", "short_id", "e10")


def test_unwritten_table_reads_as_empty_with_schema(spark, tmp_path):
    df = ParquetTable(spark, str(tmp_path / "none"), schemas.PRICES_SCHEMA).read()
    assert (df.schema, df.count()) == (schemas.PRICES_SCHEMA, 0)


def test_append_preserves_existing_files_and_metadata(spark, table):
    paths_before = table.paths()
    table.append(rows.weekly(spark, (3, 2024, 5, 4.0)), batch=1)
    assert content(table.read(["2024", "1999"])) == [(2024, 1, 3.0), (2024, 3, 4.0)]
    assert set(paths_before) < set(table.paths())
    assert table.version().note == {"source": "first", "batch": 1}


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_paths = table.paths(["2024"])
    table.upsert(
        rows.weekly(spark, (2, 2023, 5, 9.0), (3, 2023, 5, None)),
        ["short_id", "iso_year"],
    )
    assert content(table.read()) == [
        (2023, 1, 1.0),
        (2023, 2, 9.0),
        (2023, 3, None),
        (2024, 1, 3.0),
    ]
    assert table.paths(["2024"]) == unaffected_paths


def test_replace_partitions_can_clear_partition(spark, table):
    table.replace_partitions(rows.weekly(spark), cleared=["2023"])
    assert content(table.read()) == [(2024, 1, 3.0)]


def test_overwriting_table_from_itself_does_not_affect_existing_readers(table):
    snapshot_df = table.read()
    assert table.superseded() == []
    table.replace(snapshot_df.filter("short_id = 2"))
    assert content(table.read()) == [(2023, 2, 2.0)]
    assert snapshot_df.count() == 3
    old_data_dir, old_manifest_path = table.superseded()
    assert not any(path.startswith(old_data_dir) for path in table.paths())
    assert old_manifest_path.endswith("/0000000001.json")


def test_merge_files_preserves_rows_batch_ids_and_already_compacted_partitions(
    spark, table
):
    table.append(rows.weekly(spark, (3, 2024, 5, 4.0)), batch_id="stream:7")
    rows_before = content(table.read())
    compacted_paths = table.paths(["2023"])
    for _ in range(2):
        table.merge_files()
        assert (content(table.read()), table.paths(["2023"])) == (
            rows_before,
            compacted_paths,
        )
        assert table.has_batch("stream:7") and table.version().number == 3


def test_current_version_is_highest_numbered_manifest(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), schemas.WEEKLY_SCHEMA)
    for _ in range(30):
        table._publish(table.version(), {}, {})
    assert table.version().number == 30


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = content(table.read())
    failing_df = rows.weekly(spark, (1, 2025, 1), (2, 2026, 1)).withColumn(
        "e10", when(col("short_id") == 2, raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert content(table.read()) == rows_before


def test_concurrent_write_conflict_fails_later_commit(spark, table):
    commit = table.prepare_replacement(rows.weekly(spark))
    table.append(rows.weekly(spark, (3, 2024, 5)))
    with pytest.raises(FileExistsError):
        commit()
    assert table.read().count() == 4


def test_feather_files_are_readable_by_pyarrow_and_orphan_files_are_ignored(
    spark, awkward_dir, tmp_path
):
    stations_df = InputTables(spark, awkward_dir).stations
    feather_table = FeatherTable(spark, str(tmp_path), schemas.STATIONS_SCHEMA)
    feather_table.replace(stations_df.repartition(3))
    files = list_local_files(feather_table)
    files[0].with_name("part-stray.feather").write_bytes(files[0].read_bytes())

    assert len(files) == 3
    assert_same_rows(
        pa.concat_tables(map(feather.read_table, files)), stations_df.toArrow()
    )
    assert_same_rows(feather_table.read().toArrow(), stations_df.toArrow())


def test_external_feather_files_are_read_by_column_name(spark, tmp_path):
    feather.write_feather(
        pa.table({"e5": [1.5], "other": ["x"], "short_id": pa.array([4], pa.int32())}),
        tmp_path / "a.ftr",
    )
    read_schema = schemas.build_schema(short_id=schemas.LONG, e5=schemas.DOUBLE)
    assert rows.to_sorted_tuples(
        read_feather(spark, [str(tmp_path / "a.ftr")], read_schema)
    ) == [(4, 1.5)]


def test_large_partitions_are_split_into_multiple_files():
    batches = [
        pa.record_batch({"key": keys, "value": [1, 2]})
        for keys in (["a", "a"], ["a", "a"], ["a", "b"])
    ]
    row_counts = {
        key: [len(chunk) for chunk in coalesce_batches(group, size=32)]
        for key, group in group_sorted_batches(batches, "key")
    }
    assert row_counts == {"a": [4, 1], "b": [1]}


def test_materialize_writes_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        Path(file.removeprefix("file://")).is_relative_to(checkpoint_dir)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_steps_deletes_only_files_materialized_in_scope(spark):
    def materialize_and_list_files():
        return [
            Path(file.removeprefix("file://"))
            for file in materialize(spark.range(3)).inputFiles()
        ]

    existing_files = materialize_and_list_files()
    with temporary_steps(spark):
        scoped_files = (
            materialize_and_list_files()
            + run_concurrently(spark, materialize_and_list_files)[0]
        )
        assert all(file.exists() for file in scoped_files)
    assert not any(file.parent.exists() for file in scoped_files)
    assert all(file.exists() for file in existing_files + materialize_and_list_files())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
