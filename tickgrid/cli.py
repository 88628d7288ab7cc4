"""The command line: one command per job, for a scheduler to call."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from typing import Any

from pyspark.sql import SparkSession

from tickgrid.functions.clock import ALL_DAYS, local_today
from tickgrid.models.forecast import publish_day_curves
from tickgrid.operators.markers import AREA_STYLE, STATION_STYLE, MarkerStyle
from tickgrid.plans import (
    daily,
    exchange,
    maintenance,
    nightly,
    renumbering,
    weekly,
    wide,
)
from tickgrid.plans.settings import Settings
from tickgrid.plans.warehouse import Warehouse
from tickgrid.quality import deliveries
from tickgrid.runtime import build_session, temporary_steps
from tickgrid.sources.external import ExternalTable
from tickgrid.sources.landing import LandingFolder
from tickgrid.sources.published import ParquetTable


class Commands:
    """The jobs, bound to one session and one set of settings."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.warehouse = Warehouse(spark, settings.warehouse)

    def import_tables(self, folder: str | None) -> None:
        """Start the warehouse from the imports in the settings, or from a folder of stored Parquet tables."""
        stored = {
            name: ExternalTable(f"{folder}/stored_{name}.parquet", "parquet", {})
            for name in exchange.IMPORTED
        }
        exchange.import_tables(
            stored if folder else self.settings.imports, self.warehouse
        )

    def export(self) -> None:
        """Deliver the app's tables to the fixed paths of the exports in the settings."""
        exchange.export_tables(self.warehouse, self.settings.exports)

    def clean_up(self, dry_run: bool) -> None:
        """Merge small files, and print the superseded paths for a retention policy."""
        for path in (maintenance.superseded_paths if dry_run else maintenance.clean_up)(
            self.warehouse
        ):
            print(path)

    def renumber(self) -> None:
        """Number the stations as a full load of the whole feed would, and move the history onto those ids."""
        renumbering.renumber(
            self.settings.feed(self.spark).fetch(ALL_DAYS).snapshots, self.warehouse
        )

    def audit_landing(self) -> None:
        """Print the missing days, empty files and changed headers of the landing folder."""
        if not self.settings.landing:
            raise ValueError("the settings name no landing folder")
        report = deliveries.audit_deliveries(
            LandingFolder(self.spark, self.settings.landing).inventory()
        )
        print(report.orderBy("file_day", "kind").toPandas().to_string(index=False))

    def full_load(self, start: date, end: date | None) -> None:
        """Replace the prices and stations with those of a range of days."""
        daily.full_load(self.settings.feed(self.spark), self.warehouse, start, end)

    def delta_load(self, end: date | None) -> None:
        """Add the days that the price table lacks, by default through the newest price file."""
        feed = self.settings.feed(self.spark)
        daily.delta_load(feed, self.warehouse, end or (feed.span() or ALL_DAYS).end)

    def catch_up(self, end: date | None, batch_days: int) -> None:
        """Add a long backlog of days in batches."""
        daily.catch_up(self.settings.feed(self.spark), self.warehouse, end, batch_days)

    def wide(self) -> None:
        """Rebuild the wide table and the lists of active stations."""
        wide.refresh(self.warehouse)

    def weekly(self, full: bool) -> None:
        """Recompute the recent weeks and the week lookup."""
        load = weekly.full_load if full else weekly.delta_load
        load(
            weekly.due_prices(self.warehouse),
            self.warehouse.stations.read(),
            self.warehouse,
        )

    def backfill_weeks(self) -> None:
        """Recompute all weeks and the week lookup."""
        weekly.backfill(self.warehouse.prices.read(), self.warehouse)
        weekly.refresh_week_lookup(self.warehouse.stations.read(), self.warehouse)

    def maps(self, **style: Any) -> None:
        """Replace the station maps of the weeks in the lookup, and their legends."""
        weekly.publish_maps(
            weekly.sampled_rows(self.warehouse), self.warehouse, MarkerStyle(**style)
        )

    def area_maps(self, **style: Any) -> None:
        """Replace the overview maps of those weeks, which have one marker per postal area."""
        rows = weekly.sampled_rows(self.warehouse)
        stations = self.warehouse.stations.read()
        weekly.publish_area_maps(rows, stations, self.warehouse, MarkerStyle(**style))

    def forecast(self, day: date | None) -> None:
        """Publish every active station's price curve for a day."""
        self.warehouse.numbering(self.warehouse.prices)
        publish_day_curves(
            self.warehouse.prices.read(), day or local_today(), self.warehouse.forecasts
        )

    def nightly(self, day: date | None) -> None:
        """Run the whole nightly chain and print its control totals."""
        run_date = day or local_today()
        nightly.measure_outputs(
            nightly.run(self.spark, self.settings, run_date), run_date
        ).show()

    def query(self, name: str) -> None:
        """Run a query such as analytics.market_trend on the tables folder, and publish it below reports."""
        if not self.settings.tables:
            raise ValueError("the settings name no tables folder")
        package, _, function = name.partition(".")
        rows = getattr(import_module(f"tickgrid.{package}.queries"), function)(
            self.spark, self.settings.tables
        )
        report = ParquetTable(
            self.spark, f"{self.warehouse.root}/reports/{function}", rows.schema
        )
        report.replace(rows)
        print(*report.paths(), sep="\n")


def _style_options(default: MarkerStyle) -> dict[str, dict]:
    def columns(names: str) -> dict[str, str]:
        return {name: name for name in names.split(",")}

    return {
        "x": {"default": default.x, "help": "the column with the longitude"},
        "y": {"default": default.y, "help": "the column with the latitude"},
        "radius": {"type": int, "default": default.radius, "help": "in pixels"},
        "popup": {
            "type": columns,
            "default": default.popup,
            "help": "columns, separated by commas",
        },
        "tooltip": {
            "type": columns,
            "default": default.tooltip,
            "help": "columns, separated by commas",
        },
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickgrid", description="Fuel-price loads on Spark. Days are YYYY-MM-DD."
    )
    parser.add_argument(
        "settings", help="the TOML file that names the warehouse and the feed"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[..., None], **options: dict) -> None:
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, option in options.items():
            subparser.add_argument(f"--{name.replace('_', '-')}", **option)

    end = {"type": date.fromisoformat, "help": "the first day that is not loaded"}
    day = {"type": date.fromisoformat, "help": "today, if not given"}
    add(Commands.import_tables, folder={})
    add(Commands.export)
    add(
        Commands.clean_up,
        dry_run={"action": "store_true", "help": "only print the paths"},
    )
    add(Commands.renumber)
    add(Commands.audit_landing)
    add(
        Commands.full_load,
        start={"type": date.fromisoformat, "required": True},
        end=end,
    )
    add(Commands.delta_load, end=end)
    add(
        Commands.catch_up,
        end=end,
        batch_days={"type": int, "default": daily.BATCH_DAYS},
    )
    add(Commands.wide)
    add(
        Commands.weekly,
        full={
            "action": "store_true",
            "help": "replace the weekly table instead of updating it",
        },
    )
    add(Commands.backfill_weeks)
    add(Commands.maps, **_style_options(STATION_STYLE))
    add(Commands.area_maps, **_style_options(AREA_STYLE))
    add(Commands.forecast, day=day)
    add(Commands.nightly, day=day)
    add(Commands.query, name={"required": True})
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. The settings are checked before Spark starts."""
    options = vars(_build_parser().parse_args(arguments))
    settings = Settings.from_file(options.pop("settings"))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickgrid").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_steps(spark):
        command(Commands(spark, settings), **options)
