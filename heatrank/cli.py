"""Load weather files, rank cities by their hot days, and query the results."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from heatrank.functions.dates import as_date
from heatrank.jobs import nightly, workflow
from heatrank.jobs.exports import export_tables
from heatrank.jobs.ingest import READINGS
from heatrank.jobs.publish import lookup_city_rank
from heatrank.jobs.tables import CITY_RANK, CITY_STATIONS, DAILY_BASELINE
from heatrank.reports import REPORTS
from heatrank.rules import DEFAULT_AS_OF, DEFAULT_YEARS
from heatrank.session import get_or_create_session
from heatrank.sinks.database import Database
from heatrank.sinks.releases import Release
from heatrank.sinks.sql_script import run_statements
from heatrank.sinks.warehouse import Warehouse
from heatrank.sources.lines import ENCODINGS

RESULT_TABLES = (CITY_STATIONS, READINGS, DAILY_BASELINE, CITY_RANK)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given on the command line."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("heatrank").setLevel(logging.INFO)
    try:
        options.command(options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"heatrank: {error}\n")


def _run_command(options: argparse.Namespace) -> None:
    job = workflow.RankingJob(
        options.gazetteer,
        options.stations,
        options.observations,
        options.target,
        tuple(options.years),
        options.as_of,
        options.encoding,
        options.gazetteer_delimiter,
        options.observation_delimiter,
    )
    job_run = workflow.start_run(get_or_create_session(), job)
    if options.resume:
        job_run.resume()
    elif options.task:
        job_run.run(options.task)
    else:
        job_run.run_all()
    job_run.report().show(len(job_run.tasks), truncate=False)


def _refresh_command(options: argparse.Namespace) -> None:
    snapshot = nightly.refresh(
        get_or_create_session(), options.data, options.target, options.as_of
    )
    snapshot.orderBy("hotness", ascending=False).show(truncate=False)


def _lookup_command(options: argparse.Namespace) -> None:
    warehouse = Warehouse(get_or_create_session(), options.target)
    release = Release(warehouse)
    tables = release if release.number else warehouse
    lookup_city_rank(tables, options.city, options.as_of).show(truncate=False)


def _sql_command(options: argparse.Namespace) -> None:
    warehouse = Warehouse(get_or_create_session(), options.target)
    for name, df in _read_result_tables(warehouse).items():
        df.createOrReplaceTempView(name)
    result = run_statements(
        warehouse.spark, options.file or options.script, dict(options.set)
    )
    if result is not None:
        result.show(options.rows, truncate=False)


def _read_result_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    if Release(warehouse).number:
        return nightly.read_published_tables(warehouse.spark, warehouse.root)
    return {
        table.name: warehouse.read(table)
        for table in filter(warehouse.exists, RESULT_TABLES)
    }


def _parse_parameter(assignment: str) -> tuple[str, object]:
    """Parse ``name=value``; the value is a JSON number, boolean or string, or else plain text."""
    name, value = assignment.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _export_command(options: argparse.Namespace) -> None:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    spark = get_or_create_session()
    tables = _read_result_tables(Warehouse(spark, options.target))
    if missing := [table.name for table in RESULT_TABLES if table.name not in tables]:
        raise FileNotFoundError(f"{options.target} lacks {', '.join(missing)}")
    export_tables(tables, Database(spark, options.url, properties, options.batch_size))


def _report_command(options: argparse.Namespace) -> None:
    query = REPORTS[options.name]
    kwargs = {
        name: value for name in ("as_of", "target") if (value := getattr(options, name))
    }
    if unsupported := sorted(set(kwargs) - set(inspect.signature(query).parameters)):
        raise ValueError(f"{options.name} does not take {' or '.join(unsupported)}")
    result = query(get_or_create_session(), options.data, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _list_reports_command(_options: argparse.Namespace) -> None:
    summaries = (
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in REPORTS.items()
    )
    print("\n".join(summaries).replace("``", ""))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="heatrank", description=__doc__)
    commands = parser.add_subparsers(required=True)
    target_help = "the folder of the stored tables"

    run = commands.add_parser("run", help="go from raw files to the stored ranking")
    run.add_argument(
        "--gazetteer", required=True, help="path, glob or URL of the places"
    )
    run.add_argument(
        "--stations", required=True, help="path, glob or URL of the station list"
    )
    run.add_argument(
        "--observations", required=True, help="path, glob or URL with {year} in it"
    )
    run.add_argument("--target", required=True, help=target_help)
    run.add_argument("--years", type=int, nargs="+", default=DEFAULT_YEARS)
    run.add_argument("--as-of", type=as_date, default=DEFAULT_AS_OF)
    run.add_argument(
        "--encoding", choices=ENCODINGS, default=workflow.RankingJob.encoding
    )
    run.add_argument(
        "--gazetteer-delimiter", default=workflow.RankingJob.gazetteer_delimiter
    )
    run.add_argument(
        "--observation-delimiter", default=workflow.RankingJob.observation_delimiter
    )
    run_mode = run.add_mutually_exclusive_group()
    run_mode.add_argument(
        "--task", help="run only this task, for example readings_2020"
    )
    run_mode.add_argument(
        "--resume", action="store_true", help="run only the unfinished tasks"
    )
    run.set_defaults(command=_run_command)

    refresh = commands.add_parser(
        "refresh", help="carry a day's new input into all tables at once"
    )
    refresh.add_argument("--data", required=True, help="the folder of the input tables")
    refresh.add_argument("--target", required=True, help=target_help)
    refresh.add_argument(
        "--as-of", type=as_date, required=True, help="the last complete day"
    )
    refresh.set_defaults(command=_refresh_command)

    lookup = commands.add_parser("lookup", help="show a city's stored rank on a date")
    lookup.add_argument("city")
    lookup.add_argument("--target", required=True, help=target_help)
    lookup.add_argument("--as-of", type=as_date, default=DEFAULT_AS_OF)
    lookup.set_defaults(command=_lookup_command)

    sql = commands.add_parser(
        "sql", help="run SQL on the stored tables and show the last result"
    )
    source = sql.add_mutually_exclusive_group(required=True)
    source.add_argument("script", nargs="?", help="statements, separated by semicolons")
    source.add_argument("--file", type=Path, help="a file of such statements")
    sql.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    sql.add_argument("--target", required=True, help=target_help)
    sql.add_argument("--rows", type=int, default=50, help="the most rows to show")
    sql.set_defaults(command=_sql_command)

    export = commands.add_parser(
        "export", help="copy the stored tables into a database"
    )
    export.add_argument("--target", required=True, help=target_help)
    export.add_argument("--url", required=True, help="the JDBC url")
    export.add_argument(
        "--properties", type=Path, help="JSON file with user, password and so on"
    )
    export.add_argument("--batch-size", type=int, default=Database.batch_size)
    export.set_defaults(command=_export_command)

    report = commands.add_parser(
        "report", help="run one query over a folder of Parquet tables"
    )
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="see: heatrank reports"
    )
    report.add_argument("--data", required=True, help="the folder of the input tables")
    report.add_argument(
        "--output", help="a new folder for the result; else it is shown in part"
    )
    report.add_argument("--target", help=f"{target_help}, for queries that store some")
    report.add_argument("--as-of", type=as_date)
    report.set_defaults(command=_report_command)

    commands.add_parser("reports", help="list the queries").set_defaults(
        command=_list_reports_command
    )
    return parser
