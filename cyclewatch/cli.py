"""Load, publish and analyse economic time series."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.functions.dates import timestamp_ntz_literal
from cyclewatch.indicators import standard_catalog
from cyclewatch.operators import reports
from cyclewatch.operators.feed import HISTORY_START
from cyclewatch.plans.directory import job_summary, discover_jobs
from cyclewatch.session import build_session
from cyclewatch.sources.csv_files import export_csv
from cyclewatch.sources.inputs import FEED_FORMATS, Inputs, read_input
from cyclewatch.warehouse.load import LoadSettings, run_load, run_refresh
from cyclewatch.warehouse.outputs import publish_sheets
from cyclewatch.warehouse.store import Warehouse

PREVIEW_ROWS = 50

_OPTIONS = {
    "warehouse": {"help": "folder of the warehouse"},
    "catalog": {"help": "Parquet table of the tracked series"},
    "data": {"help": "folder that holds the input tables as <name>.parquet"},
    "feed": {"help": "landed raw observations"},
    "feed-format": {"choices": FEED_FORMATS, "default": "parquet"},
    "series-info": {"help": "Parquet table of the source's series attributes"},
    "exports": {"help": "folder for the two CSV exports"},
    "output": {"help": "where to write the result"},
    "folder": {"help": "lasting folder for a stream, export or quarantine job"},
    "database": {"help": "SQL database that names the warehouse's tables and views"},
    "sheets": {"help": "folder for the two display sheets"},
    "series": {"nargs": "*", "help": "series ids; all series if not given"},
    "first": {"type": date.fromisoformat, "help": "first date to show"},
    "last": {"type": date.fromisoformat, "help": "last date to show"},
    "failed": {"action": "store_true", "help": "only the series that failed"},
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "time of the run, which is stamped on new rows",
    },
    "since": {
        "type": date.fromisoformat,
        "default": HISTORY_START,
        "help": "first date to load",
    },
}


def _read_catalog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_input(spark, "series_catalog", options.catalog)


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(PREVIEW_ROWS, truncate=False)


def starter_catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a catalog of the thirteen standard indicators."""
    standard_catalog(spark).write.parquet(options.output)


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start the warehouse afresh: empty, or from the stored tables of a data folder."""
    warehouse = Warehouse(spark, options.warehouse, options.database)
    if options.data:
        inputs = Inputs(spark, options.data)
        warehouse.create(inputs.metadata, inputs.observations)
    else:
        warehouse.create()
    if options.database:
        warehouse.declare(options.catalog)


def _build_load_settings(options: argparse.Namespace) -> LoadSettings:
    return LoadSettings(
        **{field.name: getattr(options, field.name) for field in fields(LoadSettings)}
    )


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate the feed, upsert it and refresh the CSV exports."""
    print(run_load(spark, _build_load_settings(options)))


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the feed, and then publish the two display sheets."""
    counts, sheets = run_refresh(spark, _build_load_settings(options), options.sheets)
    print(
        counts,
        *(f"{sheet.row_count} rows in {name}" for name, sheet in sheets.items()),
        sep="\n",
    )


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the two display sheets from the stored warehouse."""
    publish_sheets(
        Warehouse(spark, options.warehouse),
        _read_catalog(spark, options),
        options.output,
    )


def journal(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show what the loads did with each series, the latest run first."""
    entries = Warehouse(spark, options.warehouse).journal.read()
    if options.run_time:
        entries = entries.filter(
            entries["run_time"] == timestamp_ntz_literal(options.run_time)
        )
    if options.failed:
        entries = entries.filter(entries["status"] == "failed")
    _write_or_show(entries.orderBy(entries["run_time"].desc(), "series_id"), options)


def lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the stored metrics of chosen series between two dates."""
    rows = Warehouse(spark, options.warehouse).lookup(
        options.series, options.first, options.last
    )
    _write_or_show(rows.orderBy("series_id", "observation_date"), options)


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a standard report from the stored warehouse, or write it as CSV."""
    warehouse = Warehouse(spark, options.warehouse)
    series = (
        warehouse.metadata.read()
        if options.name == "snapshot"
        else _read_catalog(spark, options)
    )
    rows = getattr(reports, options.name)(warehouse.metrics.read(), series)
    headed = reports.rename_to_headings(rows, options.name)
    if options.output:
        export_csv(headed, options.output, f"report_{options.name}")
    else:
        headed.show(PREVIEW_ROWS, truncate=False)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Declare the warehouse's tables and views, and run a query on them."""
    warehouse = Warehouse(spark, options.warehouse, options.database)
    warehouse.declare(options.catalog)
    spark.catalog.setCurrentDatabase(warehouse.database)
    _write_or_show(spark.sql(options.query), options)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fold each table's upserts into one set of files, which makes reading it faster."""
    warehouse = Warehouse(spark, options.warehouse, options.database)
    for table in (*warehouse.tables.values(), warehouse.journal):
        table.compact()


def unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List superseded and abandoned writes, which may be removed while no job is running."""
    warehouse = Warehouse(spark, options.warehouse)
    for table in (*warehouse.tables.values(), warehouse.journal):
        for folder in table.unused_folders():
            print(folder)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job on a data folder, and show the result or write it as Parquet."""
    lasting = {"folder": options.folder} if options.folder else {}
    _write_or_show(
        discover_jobs()[options.job](spark, options.data, **lasting), options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cyclewatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(action: Callable, required: Sequence[str], optional: Sequence[str] = ()):
        command = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(action=action)
        for name in (*required, *optional):
            command.add_argument(
                f"--{name}", required=name in required, **_OPTIONS[name]
            )
        return command

    stored = ["warehouse", "catalog"]
    add(starter_catalog, ["output"])
    add(rebuild, ["warehouse"], ["data", "database", "catalog"])
    batch = [*stored, "feed", "series-info", "exports", "run-time"]
    tuning = ["feed-format", "since", "database"]
    add(load, batch, tuning)
    add(refresh, [*batch, "sheets"], tuning)
    add(journal, ["warehouse"], ["run-time", "failed", "output"])
    add(lookup, ["warehouse"], ["series", "first", "last", "output"])
    add(publish, [*stored, "output"])
    add(report, stored, ["output"]).add_argument("name", choices=reports.HEADINGS)
    querier = add(sql, stored, ["database", "output"])
    querier.add_argument("query")
    querier.set_defaults(database="cyclewatch")
    add(compact, ["warehouse"], ["database"])
    add(unused, ["warehouse"])
    runner = add(run, ["data"], ["output", "folder"])
    runner.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="one of the jobs below"
    )
    runner.epilog = "\n".join(
        f"{name:30}{job_summary(job)}" for name, job in discover_jobs().items()
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.action is rebuild and bool(options.database) != bool(options.catalog):
        parser.error("rebuild takes --database and --catalog together")
    if options.action is run and options.folder:
        if "folder" not in inspect.signature(discover_jobs()[options.job]).parameters:
            parser.error(f"{options.job} keeps no folder; use --output for its result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.action(spark or build_session(), options)
    except (FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
