"""Command-line interface: ``python -m tillstar COMMAND`` or ``spark-submit tillstar/__main__.py COMMAND``."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tillstar.catalog import Job, jobs
from tillstar.plans.console import Console
from tillstar.plans.database_load import append_star, control_totals, read_database_star
from tillstar.plans.loads import merge_lines
from tillstar.plans.profiling import profile_csv_file
from tillstar.plans.refresh import clean_staging, refresh, stage_export
from tillstar.schema import ExportError
from tillstar.session import build_session
from tillstar.sources.database import Database, DatabaseError
from tillstar.sources.run_log import run_status
from tillstar.sources.tables import read_star
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.customer_history import start_customer_history
from tillstar.streaming.dashboards import (
    start_current_stock,
    start_daily_revenue,
    start_refund_alerts,
)
from tillstar.streaming.feed import Feed
from tillstar.streaming.landing import watch_landing_folder
from tillstar.streaming.lines import start_clean_lines
from tillstar.streaming.star_append import start_star_append
from tillstar.streaming.upload_intake import start_upload_intake

# How long a long-running command retains superseded files, so in-flight queries can finish reading them.
READER_GRACE_SECONDS = 600
STREAMS = {
    "clean-lines": start_clean_lines,
    "star-append": start_star_append,
    "customer-history": start_customer_history,
    "upload-intake": start_upload_intake,
    "daily-revenue": start_daily_revenue,
    "current-stock": start_current_stock,
    "refund-alerts": start_refund_alerts,
}


class CommandError(Exception):
    """An expected command failure, reported to the user without a stack trace."""


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (CommandError, DatabaseError, ExportError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _refresh(arguments: Namespace) -> None:
    """Rebuild the warehouse's star schema from a CSV export."""
    options = {
        "date_spellings": arguments.date_spelling,
        "grace_seconds": arguments.grace_seconds,
    }
    refresh(_get_spark(), arguments.export, arguments.warehouse, **options)


def _merge(arguments: Namespace) -> None:
    """Merge a CSV export into the warehouse, preserving all existing keys."""
    stage_export(_get_spark(), arguments.export, arguments.warehouse)
    lines_df = clean_staging(_get_spark(), arguments.warehouse, arguments.date_spelling)
    _print_json(merge_lines(_open_warehouse(arguments), lines_df, arguments.load_id))


def _watch(arguments: Namespace) -> None:
    """Refresh the warehouse from each CSV export that arrives in a folder."""
    options = {
        "poll_seconds": arguments.poll_seconds,
        "date_spellings": arguments.date_spelling,
    }
    watch_landing_folder(
        arguments.folder, _open_warehouse(arguments), **options
    ).awaitTermination()


def _stream(arguments: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    STREAMS[arguments.job](
        Feed(arguments.folder, arguments.poll_seconds), _open_warehouse(arguments)
    ).awaitTermination()


def _status(arguments: Namespace) -> None:
    """Show the progress, counts and log of the latest refresh."""
    _print_json(run_status(_open_warehouse(arguments)))


def _query(arguments: Namespace) -> None:
    """Run a SELECT on the star schema, report the row count, and preview or save the result."""
    console = Console(_get_spark(), arguments.warehouse)
    sql = arguments.sql
    result = (
        console.save(sql, arguments.output)
        if arguments.output
        else console.fetch(sql, arguments.max_rows)
    )
    if "error" in result:
        raise CommandError(result["error"])
    _print_json(result)


def _profile(arguments: Namespace) -> None:
    """Show the column types and summary statistics of a CSV file with any header."""
    profile_df = profile_csv_file(_get_spark(), arguments.export)
    profile_df.orderBy("column_no").show(profile_df.count(), truncate=False)


def _to_database(arguments: Namespace) -> None:
    """Append the star schema tables to a database over JDBC and show its control totals."""
    password = (
        arguments.password_file.read_text().rstrip("\n")
        if arguments.password_file
        else None
    )
    database = Database(
        arguments.url,
        arguments.user,
        password,
        arguments.max_connections,
        arguments.test_query,
    )
    append_star(database, read_star(_get_spark(), arguments.warehouse))
    control_totals(read_database_star(_get_spark(), database)).show()


def _compact(arguments: Namespace) -> None:
    """Compact a table into one folder and list the warehouse's superseded folders."""
    warehouse = _open_warehouse(arguments)
    with warehouse.publishing() as publication:
        publication.rewrite(arguments.table, publication.table(arguments.table))
    print(*warehouse.superseded_paths(), sep="\n")


def _run(arguments: Namespace) -> None:
    """Run a job by name and preview or save its result."""
    if arguments.job not in jobs():
        raise CommandError(
            f"There is no job {arguments.job}; the jobs command lists them"
        )
    job = jobs()[arguments.job]
    result_df = job(
        _get_spark(),
        arguments.data_dir,
        **dict(_parse_job_parameter(job, assignment) for assignment in arguments.set),
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)


def _jobs(_arguments: Namespace) -> None:
    """List the jobs that can be run by name."""
    for name, job in sorted(jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillstar",
        description="Build and query a retail sales warehouse on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *positionals: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, grace_seconds=READER_GRACE_SECONDS)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    merge_parser = add_command("merge", _merge, "export", "warehouse")
    watch_parser = add_command("watch", _watch, "folder", "warehouse")
    merge_parser.add_argument(
        "--load-id", help="what a retry is recognised by, instead of the export's lines"
    )
    for subparser in (
        add_command("refresh", _refresh, "export", "warehouse"),
        merge_parser,
        watch_parser,
    ):
        subparser.add_argument(
            "--date-spelling",
            action="append",
            default=[],
            help="one more, such as 'd/M/yyyy h:mm a'",
        )
    add_command("status", _status, "warehouse")
    add_command("compact", _compact, "warehouse", "table")
    add_command("profile", _profile, "export")
    query_parser = add_command("query", _query, "warehouse", "sql")
    query_parser.add_argument(
        "--max-rows", type=int, default=1000, help="how many rows to show"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )

    stream_parser = add_command("stream", _stream, "folder", "warehouse")
    stream_parser.add_argument("--job", choices=STREAMS, required=True)
    for subparser in (watch_parser, stream_parser):
        subparser.add_argument(
            "--grace-seconds",
            type=float,
            help="how long replaced files stay for their readers",
        )
        subparser.add_argument(
            "--poll-seconds",
            type=int,
            help="keep watching instead of stopping when caught up",
        )

    database_parser = add_command("to-database", _to_database, "warehouse", "url")
    database_parser.add_argument("--user")
    database_parser.add_argument("--password-file", type=Path)
    database_parser.add_argument(
        "--max-connections", type=int, default=Database.max_connections
    )
    database_parser.add_argument("--test-query", default=Database.test_query)

    add_command("jobs", _jobs)
    run_parser = add_command("run", _run, "job", "data_dir")
    run_parser.add_argument("--output", help="a new folder for the result as Parquet")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser


def _parse_job_parameter(job: Job, assignment: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, converting the value to the type of the parameter's default."""
    name, _, raw_value = assignment.partition("=")
    parameter = inspect.signature(job).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty:
        raise CommandError(f"{job.__name__} has no parameter {name}")
    converters = {
        int: int,
        float: float,
        date: date.fromisoformat,
        tuple: lambda items: tuple(items.split(",")),
    }
    return name, converters.get(type(parameter.default), str)(raw_value)


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(_get_spark(), arguments.warehouse, arguments.grace_seconds)


def _print_json(value: dict) -> None:
    print(json.dumps(value, ensure_ascii=False))
