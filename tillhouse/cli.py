"""The command line: ``python -m tillhouse --help``. A failure exits with a status other than 0."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.functions.times import utc_now
from tillhouse.history.snapshots import Tracking, record_snapshot
from tillhouse.ingestion.extracts import IngestError, load_report, load_tables
from tillhouse.ingestion.json_exports import read_exports
from tillhouse.ingestion.source_database import seed_database
from tillhouse.ingestion.table_list import TRANSACTIONS, TableSpec, read_table_list
from tillhouse.jobs import Job, all_jobs
from tillhouse.plans.backfill import backfill_days
from tillhouse.plans.compaction import compact_files
from tillhouse.plans.layers import LAYER_RUNS, run_layer
from tillhouse.plans.refresh import rebuild_models, refresh
from tillhouse.plans.rollback import roll_back_ingestion_day
from tillhouse.quality.checks import (
    WAREHOUSE_CHECKS,
    read_checks,
    run_checks,
    read_models,
)
from tillhouse.reports.dashboard import publish_dashboard
from tillhouse.session import get_session
from tillhouse.sources.database import Database
from tillhouse.sources.files import Files
from tillhouse.sources.inputs import SOURCE_TABLE, Source, folder_source
from tillhouse.sources.scratch import tidy_scratch
from tillhouse.sources.warehouse import LAYERS, Schemas, Warehouse

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50
_OPTION_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    bool: lambda text: bool(("false", "true").index(text)),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    with tidy_scratch():
        return options.command(options) or 0


def seed_command(options: argparse.Namespace) -> None:
    """Replace a database table with the records of JSON export files."""
    spark = get_session()
    exports = read_exports(spark, options.exports, lines=options.lines)
    settings = {"lines": options.lines, "infer": options.infer, "allow_empty": False}
    seed_database(_create_database(spark, options), options.table, exports, **settings)


def ingest_command(options: argparse.Namespace) -> int:
    """Append an extract of every listed table to the raw layer."""
    spark = get_session()
    tables = _load_table_specs(spark, options)
    try:
        loads = load_tables(
            _create_warehouse(spark, options),
            _create_source(spark, options, tables),
            tables,
        )
    except IngestError as error:
        log.error("%s", error)
        loads = error.loads
    load_report(spark, loads).show(len(loads), truncate=False)
    return int(any(load.status == "failed" for load in loads))


def refresh_command(options: argparse.Namespace) -> None:
    """Run the nightly refresh, or resume the one with the given time."""
    spark = get_session()
    warehouse = _create_warehouse(spark, options)
    tables = _load_table_specs(spark, options)
    run_at = options.run_at or utc_now()
    log.info("if this run fails, resume it with --run-at %s", run_at.isoformat())
    source = _create_source(spark, options, tables)
    summary = refresh(warehouse, source, run_at, tables, quarantine=options.quarantine)
    if options.dashboard:
        publish_dashboard(warehouse, summary).show(truncate=False)


def layer_command(options: argparse.Namespace) -> None:
    """Run one layer of the refresh alone. All but ingest read only the warehouse's own tables."""
    spark = get_session()
    has_source = options.jdbc_url or options.data_dir
    source = _create_source(spark, options, [TRANSACTIONS]) if has_source else None
    run_layer(
        _create_warehouse(spark, options),
        options.layer,
        options.run_at or utc_now(),
        source,
    )


def history_command(options: argparse.Namespace) -> None:
    """Record a snapshot of any silver table in a type 2 history of it, named scd_<table>."""
    warehouse = _create_warehouse(get_session(), options)
    columns = (tuple(names) for names in (options.key, options.track, options.carry))
    tracking = Tracking(*columns, close_missing=not options.keep_missing)
    rows = warehouse.table("silver", options.table).read()
    history = warehouse.table("silver", f"scd_{options.table}", "closed_month")
    record_snapshot(history, rows, options.run_at or utc_now(), tracking)


def rollback_command(options: argparse.Namespace) -> None:
    """Withdraw an ingestion day from the raw log, and repair staging, dimensions and fact."""
    report = roll_back_ingestion_day(
        _create_warehouse(get_session(), options), options.day
    )
    report.filter("withdrawn_rows > 0").show(_MAX_DISPLAY_ROWS)


def rebuild_command(options: argparse.Namespace) -> None:
    """Compute staging, the dimensions and the fact afresh from a warehouse's whole raw log."""
    rebuild_models(_create_warehouse(get_session(), options))


def backfill_command(options: argparse.Namespace) -> None:
    """Reload a range of sale days in the fact from the source, which removes voided lines."""
    spark = get_session()
    rows = _create_source(spark, options, [TRANSACTIONS])(SOURCE_TABLE)
    report = backfill_days(
        _create_warehouse(spark, options), rows, options.first_day, options.last_day
    )
    report.filter(report.sale_day.between(options.first_day, options.last_day)).show(
        _MAX_DISPLAY_ROWS
    )


def check_command(options: argparse.Namespace) -> int:
    """Run the declared data checks on a warehouse."""
    spark = get_session()
    checks = read_checks(spark, options.checks) if options.checks else WAREHOUSE_CHECKS
    report = run_checks(spark, read_models(_create_warehouse(spark, options)), checks)
    report.show(len(checks), truncate=False)
    return int(options.must_pass and not report.filter("status != 'pass'").isEmpty())


def compact_command(options: argparse.Namespace) -> None:
    """Merge the small files of a warehouse's fact table and restore its clustering."""
    report = compact_files(_create_warehouse(get_session(), options).fact)
    report.filter("compacted").show(_MAX_DISPLAY_ROWS)


def retired_command(options: argparse.Namespace) -> None:
    """List the folders that no table of a warehouse uses any more."""
    for folder in _create_warehouse(get_session(), options).retired_folders():
        print(folder)


def jobs_command(_: argparse.Namespace) -> None:
    """List the jobs that the run command knows."""
    for name, function in all_jobs().items():
        print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")


def run_command(options: argparse.Namespace) -> None:
    """Run one job over a folder of input tables, and show or store its result."""
    function = all_jobs().get(options.job)
    if function is None:
        raise SystemExit(f"there is no job {options.job!r}; see the jobs command")
    parameters = _parse_job_parameters(function, options.set)
    spark = get_session()
    if options.location:
        if "warehouse" not in inspect.signature(function).parameters:
            raise SystemExit(
                f"{options.job} keeps no tables; use --output to store its result"
            )
        parameters["warehouse"] = _create_warehouse(spark, options)
    result = function(spark, options.data_dir, **parameters)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse")
    subparsers = parser.add_subparsers(required=True)

    def add(
        command: Callable[[argparse.Namespace], int | None],
    ) -> argparse.ArgumentParser:
        name = command.__name__.removesuffix("_command")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    seed = add(seed_command)
    seed.add_argument("exports", help="file, folder or pattern of JSON documents")
    seed.add_argument(
        "--lines", action="store_true", help="the files hold an object per line"
    )
    seed.add_argument(
        "--infer", action="store_true", help="keep all fields, with their own types"
    )
    seed.add_argument("--table", default=SOURCE_TABLE, help="the table to replace")
    _add_source_options(seed, folders=False)

    ingest = add(ingest_command)
    nightly = add(refresh_command)
    backfill = add(backfill_command)
    for command in (ingest, nightly, backfill):
        _add_warehouse_options(command)
        _add_source_options(command)
    for command in (ingest, nightly):
        command.add_argument(
            "--tables", help="JSON table list; by default only the transactions"
        )
    nightly.add_argument(
        "--quarantine", action="store_true", help="set unreadable rows aside"
    )
    nightly.add_argument(
        "--dashboard", action="store_true", help="also publish its data sets"
    )
    backfill.add_argument("first_day", type=date.fromisoformat)
    backfill.add_argument("last_day", type=date.fromisoformat)

    layer = add(layer_command)
    history = add(history_command)
    rollback = add(rollback_command)
    layer.add_argument("layer", choices=LAYER_RUNS)
    _add_source_options(layer, required=False)
    history.add_argument(
        "table", help="an undivided silver table, such as dim_products"
    )
    history.add_argument(
        "--key", nargs="+", required=True, help="the columns that identify a row"
    )
    history.add_argument(
        "--track", nargs="+", required=True, help="a change opens a version"
    )
    history.add_argument(
        "--carry", nargs="+", default=[], help="stored, but not tracked"
    )
    history.add_argument(
        "--keep-missing", action="store_true", help="absence closes no version"
    )
    rollback.add_argument("day", type=date.fromisoformat)
    for command in (nightly, layer, history):
        command.add_argument(
            "--run-at", type=datetime.fromisoformat, help="UTC; by default now"
        )
    for command in (layer, history, rollback):
        _add_warehouse_options(command)

    check = add(check_command)
    check.add_argument(
        "--checks", help="JSON list of checks, in place of the built-in ones"
    )
    check.add_argument(
        "--must-pass", action="store_true", help="fail unless every check passes"
    )
    for command in (
        check,
        add(rebuild_command),
        add(compact_command),
        add(retired_command),
    ):
        _add_warehouse_options(command)

    add(jobs_command)
    run = add(run_command)
    run.add_argument("job")
    run.add_argument("data_dir", help="a folder of NAME.parquet input tables")
    run.add_argument("--output", help="a new folder for the whole result, as Parquet")
    run.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    _add_warehouse_options(run, required=False)
    return parser


def _add_warehouse_options(
    command: argparse.ArgumentParser, *, required: bool = True
) -> None:
    command.add_argument("--location", required=required, help="the warehouse's folder")
    for layer in LAYERS:
        command.add_argument(
            f"--{layer}", default=layer, help=f"catalog schema of {layer} tables"
        )


def _add_source_options(
    command: argparse.ArgumentParser, *, folders: bool = True, required: bool = True
) -> None:
    source = command.add_mutually_exclusive_group(required=required)
    source.add_argument("--jdbc-url", help="the source database")
    if folders:
        source.add_argument("--data-dir", help="a folder of NAME.parquet source tables")
    command.add_argument(
        "--jdbc-properties", help="JSON file with user, password and the like"
    )


def _parse_job_parameters(function: Job, assignments: Sequence[str]) -> dict[str, Any]:
    known = inspect.signature(function).parameters
    parameters = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in known:
            raise SystemExit(f"{function.__name__} has no parameter {name!r}")
        try:
            parameters[name] = _OPTION_PARSERS.get(known[name].annotation, str)(text)
        except ValueError:
            raise SystemExit(f"{text!r} is not a valid {name}") from None
    return parameters


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, options.location, Schemas(options.bronze, options.silver, options.gold)
    )


def _load_table_specs(
    spark: SparkSession, options: argparse.Namespace
) -> list[TableSpec]:
    return read_table_list(spark, options.tables) if options.tables else [TRANSACTIONS]


def _create_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    path = options.jdbc_properties
    return Database(
        spark, options.jdbc_url, Files(spark).read_json(path) if path else {}
    )


def _create_source(
    spark: SparkSession, options: argparse.Namespace, tables: list[TableSpec]
) -> Source:
    if options.jdbc_url:
        split_by = {table.src: table.split_by for table in tables if table.split_by}
        return replace(_create_database(spark, options), split_by=split_by).extract
    return folder_source(spark, options.data_dir, {table.src for table in tables})
