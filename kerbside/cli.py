"""The command line. `python -m kerbside --help` lists the commands."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from kerbside.catalogue import STREAM_JOBS, Query, get_all_queries
from kerbside.plans.ingest import daily_run, ledger, table_setup
from kerbside.plans.serving import by_key, event_table, requests
from kerbside.schemas import VALIDATED_TABLES
from kerbside.session import build_session
from kerbside.sources.tables import FleetTables
from kerbside.sources.warehouse import MissingTable, Warehouse
from kerbside.streaming.inbox import Inbox

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def create(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Create a warehouse's tables anew, empty or from stored history, and audit them."""
    warehouse = Warehouse(spark, options.warehouse)
    if warehouse.snapshot().version and not options.replace:
        raise SystemExit(
            f"{warehouse.root} holds tables already; pass --replace to start anew."
        )
    content = (
        FleetTables(spark, options.history).as_found
        if options.history
        else partial(table_setup.no_rows, spark)
    )
    table_setup.create_tables(
        warehouse, {table: content(table) for table in VALIDATED_TABLES}
    )
    return table_setup.audit_tables(warehouse.snapshot())


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the CSV deliveries that are due and rebuild the lookup table. Fails if any file is refused."""
    finished = daily_run.run_load(spark, options.config, options.day, options.again)
    n_accepted = sum(run.accepted for run in finished)
    print(f"Loaded {n_accepted} of {len(finished)} deliveries.")
    if n_accepted < len(finished):
        raise SystemExit(
            f"The faults of the refused ones are in the table {daily_run.REFUSED_LINES}."
        )


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the lookup table and the dashboard's event table up to date, building them if they are missing."""
    n_lookups, n_events = daily_run.run_refresh(
        Warehouse(spark, options.warehouse), options.despite_refusals
    )
    print(f"Changed {n_lookups} lookup rows and {n_events} dashboard events.")


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a streaming job on an inbox folder."""
    job = STREAM_JOBS[options.job](
        Inbox(spark, options.inbox),
        FleetTables(spark, options.tables or options.warehouse),
    )
    job.start(Warehouse(spark, options.warehouse), options.every).awaitTermination()


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite tables that many commits have split up, and list the folders that no table uses any more."""
    warehouse = Warehouse(spark, options.warehouse)
    with warehouse.transaction() as tables:
        for table in options.tables:
            tables.compact(table)
    print("\n".join(warehouse.unused_folders()))


def runs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the finished deliveries, newest first, with the violation of each refused one."""
    history = ledger.read_run_history(Warehouse(spark, options.warehouse).snapshot())
    return history.orderBy("batch_date", "run_id", ascending=False)


def lookup(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show what both endpoints answer for one key: their statuses, the JSON body and the link to the dashboard."""
    return by_key.resolve_key(
        Warehouse(spark, options.warehouse).snapshot(),
        options.key,
        options.dashboard_url,
    )


def events(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show a vehicle's dashboard events, newest first."""
    return event_table.get_vehicle_events(
        Warehouse(spark, options.warehouse).snapshot(), options.vehicle_id
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on a warehouse's tables."""
    Warehouse(spark, options.warehouse).snapshot().register_views()
    return spark.sql(options.statement)


def _instant(text: str) -> datetime:
    """An ISO time, in UTC unless it names an offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_PARSERS = {datetime: _instant, date: date.fromisoformat}


def _load_config(path: str) -> daily_run.LoadConfig:
    try:
        return daily_run.LoadConfig.from_json(Path(path).read_text())
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write all rows as Parquet to this new folder instead of showing some",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show (default: %(default)s)",
    )


def _add_query_options(parser: argparse.ArgumentParser, query: Query) -> None:
    """A query's parameters after the session and the folder become its options."""
    parameters = list(inspect.signature(query).parameters.values())[2:]
    parser.add_argument("folder", help="a warehouse, or a folder of <table>.parquet")
    for parameter in parameters:
        kind = next(iter(get_args(parameter.annotation)), parameter.annotation)
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, type=_PARSERS.get(kind, kind), default=parameter.default
        )

    def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
        return query(
            spark,
            options.folder,
            *(getattr(options, parameter.name) for parameter in parameters),
        )

    parser.set_defaults(run=run)
    _add_output_options(parser)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbside",
        description="Load, serve and analyse a fleet's events on Spark.",
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting as name=value",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def on_warehouse(run: Command) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.add_argument("warehouse", help="the warehouse's root folder")
        command.set_defaults(run=run)
        if inspect.signature(run).return_annotation is DataFrame:
            _add_output_options(command)
        return command

    command = on_warehouse(create)
    command.add_argument("--history", help="a folder of <table>.parquet to copy in")
    command.add_argument(
        "--replace",
        action="store_true",
        help="drop the tables that the warehouse holds",
    )

    command = commands.add_parser("load", help=load.__doc__, description=load.__doc__)
    command.add_argument(
        "config",
        type=_load_config,
        help="a JSON file with the warehouse and each feed's source",
    )
    command.add_argument(
        "--day", type=date.fromisoformat, help="load only this day's deliveries"
    )
    command.add_argument(
        "--again", action="store_true", help="also load deliveries that are finished"
    )
    command.set_defaults(run=load)

    command = on_warehouse(stream)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument("inbox", help="the folder to watch")
    command.add_argument(
        "--every",
        help="keep watching at an interval such as '1 minute'; else stop when caught up",
    )
    command.add_argument(
        "--tables", help="where the stored tables are, if not in the warehouse"
    )

    command = on_warehouse(lookup)
    command.add_argument("key", help="a vehicle id or QR code")
    command.add_argument(
        "--dashboard-url",
        default=requests.DEFAULT_DASHBOARD_URL,
        help="what the link starts with",
    )

    command = on_warehouse(refresh)
    command.add_argument(
        "--despite-refusals",
        action="store_true",
        help="also publish a half-loaded newest day",
    )

    on_warehouse(compact).add_argument("tables", nargs="*")
    on_warehouse(runs)
    on_warehouse(events).add_argument("vehicle_id")
    on_warehouse(sql).add_argument("statement")

    command = commands.add_parser(
        "query", help="Run one of the named queries on a folder of tables."
    )
    names = command.add_subparsers(required=True, metavar="name")
    for name, query in get_all_queries().items():
        _add_query_options(
            names.add_parser(name, help=query.__doc__, description=query.__doc__), query
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    try:
        rows = options.run(build_session(options.master, dict(options.conf)), options)
    except (MissingTable, table_setup.SchemaMismatch, daily_run.HalfLoadedDay) as error:
        raise SystemExit(str(error)) from error
    if rows is not None and options.output:
        rows.write.parquet(options.output)
    elif rows is not None:
        rows.show(options.rows, truncate=False)
