"""Run the daily refresh, the delivery report, a query or a stream. Dates default to today (UTC)."""

import argparse
import inspect
import logging
import os
import types
import typing
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tallyhouse.catalog import STREAMS, Query, discover_queries
from tallyhouse.plans.shop.extract import Shop
from tallyhouse.plans.warehouse.daily import (
    ATTEMPTS,
    PAUSE_SECONDS,
    Warehouse,
    with_retries,
)
from tallyhouse.plans.warehouse.workbooks import stage_workbooks, read_staged_shop
from tallyhouse.plans.workforce.deliveries import report_on_deliveries
from tallyhouse.session import build_session
from tallyhouse.sources.database import Database, JdbcPartitioning
from tallyhouse.sources.packed_sheets import read_exported_cells

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except Exception:
        logger.exception("The command %s failed", arguments.command)
        return 1
    return 0


def now() -> datetime:
    """Return the current UTC time as a naive datetime. Only the CLI reads the system clock."""
    return datetime.now(UTC).replace(tzinfo=None)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    today = now().date()

    def add_command(name: str, handler: typing.Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command("refresh", _run_refresh)
    refresh.add_argument(
        "--date", type=date.fromisoformat, default=today, help="of the report"
    )
    refresh.add_argument(
        "--warehouse", required=True, help="folder of histories and reports"
    )
    source = refresh.add_mutually_exclusive_group(required=True)
    source.add_argument("--data-dir", help="folder of Parquet source tables")
    source.add_argument("--jdbc-url", help="database with the source tables")
    source.add_argument("--workbooks", help="folder of packed sheets saved as text")
    refresh.add_argument(
        "--run-time", type=datetime.fromisoformat, help="default: when it runs"
    )
    refresh.add_argument(
        "--strict", action="store_true", help="fail on a bad amount or time"
    )
    refresh.add_argument("--attempts", type=int, default=ATTEMPTS)
    refresh.add_argument(
        "--pause", type=float, default=PAUSE_SECONDS, help="seconds between them"
    )
    refresh.add_argument("--csv", help="new folder for a CSV copy of the report")
    _add_database_arguments(refresh)

    deliveries = add_command("deliveries", _run_deliveries)
    deliveries.add_argument("--input", required=True, help="folder of CSV deliveries")
    deliveries.add_argument(
        "--reports", required=True, help="folder of reports and loaded tables"
    )
    deliveries.add_argument("--as-of", type=date.fromisoformat, default=today)
    deliveries.add_argument("--csv", help="new folder for a CSV copy of the report")

    query = add_command("query", _run_query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "--data-dir", required=True, help="folder of Parquet source tables"
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="PARAMETER=VALUE",
    )
    query.add_argument(
        "--output", help="new Parquet folder; without it, the first rows are shown"
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=STREAMS, metavar="name")
    stream.add_argument(
        "--inbox", required=True, help="folder in which the tables grow"
    )
    stream.add_argument(
        "--target", required=True, help="folder of the tables and the checkpoint"
    )
    stream.add_argument("--data-dir", help="folder of the tables that do not stream")
    stream.add_argument(
        "--every", help='such as "5 minutes"; without it, stop when caught up'
    )
    stream.add_argument(
        "--max-files", type=int, help="most files of a table in one batch"
    )

    add_command("list", _run_list)
    return parser


def _add_database_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("with --jdbc-url")
    repeatable_options = {
        "--jdbc-option": ("OPTION=VALUE", "such as user=etl"),
        "--jdbc-option-env": (
            "OPTION=VARIABLE",
            "taken from the environment, as for a password",
        ),
        "--table": (
            "TABLE=NAME",
            "the database's name for a table, such as shop_users=users",
        ),
        "--split": (
            "TABLE=COLUMN[:CUT,...]",
            "read in ranges of a whole number, or of any column at the cuts, or in one task if no "
            "column is given; default: row_pos",
        ),
    }
    for flag, (metavar, help_text) in repeatable_options.items():
        group.add_argument(
            flag,
            action="append",
            default=[],
            type=_parse_key_value,
            metavar=metavar,
            help=help_text,
        )
    group.add_argument("--connections", type=int, default=Database.connections)
    group.add_argument(
        "--quote", default=Database.quote, help="the mark around identifiers"
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _run_refresh(arguments: argparse.Namespace) -> None:
    """Load today's profiles and tier summary into the warehouse, and write the dated report."""
    warehouse = Warehouse(_session(), arguments.warehouse)

    def attempt_refresh() -> None:
        # The sources may change between retries, so each attempt gets its own run time.
        run_time = arguments.run_time or now()
        warehouse.refresh(
            _load_shop(arguments), arguments.date, run_time, arguments.strict
        )

    with_retries(attempt_refresh, arguments.attempts, arguments.pause)
    if arguments.csv:
        warehouse.report(arguments.date).export_csv(arguments.csv)


def _run_deliveries(arguments: argparse.Namespace) -> None:
    """Validate and load workforce CSV files, and run the four standard report queries."""
    report = report_on_deliveries(
        _session(), arguments.input, arguments.reports, arguments.as_of
    )
    if arguments.csv:
        report.export_csv(arguments.csv)


def _run_query(arguments: argparse.Namespace) -> None:
    """Run one query."""
    query = discover_queries()[arguments.name]
    result_df = query(
        _session(), arguments.data_dir, **_parse_query_parameters(query, arguments.set)
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _run_stream(arguments: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAMS[arguments.name](
        _session(),
        arguments.inbox,
        arguments.target,
        arguments.max_files,
        arguments.data_dir,
    )
    job.start(arguments.every).awaitTermination()


def _run_list(_: argparse.Namespace) -> None:
    """Describe all queries, with their parameters, and all streams."""
    for name, query in discover_queries().items():
        parameters = ", ".join(list(inspect.signature(query).parameters)[2:])
        print(f"query {name}({parameters})\n    {query.__doc__.splitlines()[0]}")
    for name, job in STREAMS.items():
        print(f"stream {name}\n    {job.__doc__.splitlines()[0]}")


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_shop(arguments: argparse.Namespace) -> Shop:
    spark = _session()
    if arguments.jdbc_url:
        options = {
            name: os.environ[env_var] for name, env_var in arguments.jdbc_option_env
        }
        options |= arguments.jdbc_option
        database = Database(
            arguments.jdbc_url, options, arguments.connections, arguments.quote
        )
        partitioning = {table: _split(spec) for table, spec in arguments.split}
        return Shop.from_database(spark, database, dict(arguments.table), partitioning)
    if arguments.workbooks:
        cells = read_exported_cells(spark, arguments.workbooks)
        return read_staged_shop(
            stage_workbooks(cells, f"{arguments.warehouse}/staging")
        )
    return Shop.read(spark, arguments.data_dir)


def _split(text: str) -> JdbcPartitioning:
    column, _, boundaries = text.partition(":")
    return JdbcPartitioning(
        column or None, tuple(boundaries.split(",")) if boundaries else ()
    )


def _parse_query_parameters(
    query: Query, settings: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Parse settings using the type annotations of the query's keyword-only parameters."""
    param_types = {
        name: parameter.annotation
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }
    raw_values = dict(settings)
    if "as_of" in param_types:
        raw_values.setdefault("as_of", now().date().isoformat())
    if unknown := raw_values.keys() - param_types.keys():
        raise ValueError(
            f"Unknown parameters {sorted(unknown)}; the query takes {list(param_types)}"
        )
    return {
        name: _parse_value(text, param_types[name]) for name, text in raw_values.items()
    }


def _parse_value(text: str, kind: type) -> object:
    if typing.get_origin(kind) is tuple:
        return tuple(
            _parse_value(item, typing.get_args(kind)[0]) for item in text.split(",")
        )
    if isinstance(kind, types.UnionType):
        return _parse_value(text, typing.get_args(kind)[0])
    if kind is bool:
        return {"true": True, "false": False}[text.lower()]
    return date.fromisoformat(text) if kind is date else kind(text)
