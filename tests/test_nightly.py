from datetime import date

import pytest
from tests.compare import assert_same_rows, run_sql
from tickgrid import cli
from tickgrid.crosscheck import load_sql
from tickgrid.sources.inputs import InputTables

SATURDAY = date(2024, 1, 6)
SUNDAY = date(2024, 1, 7)


@pytest.fixture
def settings_file(tmp_path, warehouse):
    """Settings file for a synthetic landing folder with one station and two ticks per day on 4-6 January."""
    for day in ("2024-01-04", "2024-01-05", "2024-01-06"):
        csv_by_kind = {
            "stations": "uuid,brand,latitude,longitude\na,Oktan,51.0,13.0\n",
            "prices": f"date,station_uuid,diesel,e5,e10\n{day} 06:00:00+01,a,1,1,1\n{day} 07:00:00+01,a,2,2,2\n",
        }
        for kind, content in csv_by_kind.items():
            csv_path = tmp_path / f"landing/{kind}/2024/01/{day}-{kind}.csv"
            csv_path.parent.mkdir(parents=True, exist_ok=True)
            csv_path.write_text(content)
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f'warehouse = "{warehouse.root}"\nlanding = "{tmp_path}/landing"\n'
    )
    return str(settings_path)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('landing = "in"', "lack the warehouse"),
        ('warehouse = "out"', "either a landing folder or a tables folder"),
        (
            'warehouse = "out"\nlanding = "in"\ntables = "in"',
            "either a landing folder or a tables folder",
        ),
        ('warehouse = "out"\nlanding = 3', "landing must be a str"),
        ('warehouse = "out"\nlandnig = "in"', "unknown settings .*: landnig"),
    ],
)
def test_invalid_settings_are_rejected_before_any_job_runs(
    tmp_path, content, complaint
):
    (tmp_path / "settings.toml").write_text(content)
    with pytest.raises(ValueError, match=complaint):
        cli.main([str(tmp_path / "settings.toml"), "nightly"])


def test_cli_commands_build_warehouse_step_by_step(
    spark, settings_file, warehouse, capsys
):
    for command in (
        "audit-landing",
        "full-load --start 2024-01-04 --end 2024-01-05",
        "delta-load --end 2024-01-06",
        "catch-up --batch-days 1",
        "wide",
        "weekly --full",
        "backfill-weeks",
        "maps",
        "forecast --day 2024-01-07",
    ):
        cli.main([settings_file, *command.split()])

    assert capsys.readouterr().out.count(" ok ") == 6
    tables = (
        warehouse.prices,
        warehouse.wide,
        warehouse.weekly,
        warehouse.maps,
        warehouse.forecasts,
    )
    assert [table.read().count() for table in tables] == [9, 9, 1, 3, 120]


def test_stored_tables_can_be_imported(spark, settings_file, warehouse, awkward_dir):
    cli.main([settings_file, "import-tables", "--folder", awkward_dir])
    inputs = InputTables(spark, awkward_dir)
    for table, source_df in (
        (warehouse.prices, inputs.prices),
        (warehouse.stations, inputs.stations),
        (warehouse.weekly, inputs.weekly),
    ):
        assert_same_rows(
            table.read().select(*source_df.columns).toArrow(), source_df.toArrow()
        )


def test_query_command_publishes_report(spark, tmp_path, awkward_dir, capsys):
    (tmp_path / "settings.toml").write_text(
        f'warehouse = "{tmp_path}"\ntables = "{awkward_dir}"'
    )
    cli.main(
        [str(tmp_path / "settings.toml"), "query", "--name", "quality.coverage_gaps"]
    )
    report_df = spark.read.parquet(*capsys.readouterr().out.splitlines())
    assert_same_rows(
        report_df.toArrow(), run_sql(load_sql("quality/coverage_gaps"), awkward_dir)
    )
