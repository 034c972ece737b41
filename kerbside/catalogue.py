"""Registry of queries and streaming jobs by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from kerbside.sources.tables import FleetTables
from kerbside.streaming import alerts, cycles, ingestion, requests, sessions, vehicles
from kerbside.streaming.inbox import Inbox
from kerbside.streaming.job import StreamJob

PACKAGES = (
    "kerbside.plans.ingest",
    "kerbside.plans.serving",
    "kerbside.plans.dashboard",
    "kerbside.plans.operations",
    "kerbside.plans.exploration",
    "kerbside.plans.quality",
    "kerbside.plans.estimates",
    "kerbside.plans.models",
    "kerbside.streaming",
)

STREAM_JOBS: dict[str, Callable[[Inbox, FleetTables], StreamJob]] = {
    "csv_load": lambda inbox, tables: ingestion.csv_load_job(inbox),
    "new_rides": lambda inbox, tables: ingestion.new_rides_job(inbox, tables.rides),
    "hourly_revenue": lambda inbox, tables: ingestion.hourly_revenue_job(inbox),
    "lookup_table": lambda inbox, tables: vehicles.lookup_table_job(inbox),
    "status": lambda inbox, tables: vehicles.status_job(inbox),
    "cycle_totals": lambda inbox, tables: cycles.cycle_totals_job(inbox),
    "pickup_alerts": lambda inbox, tables: alerts.pickup_alerts_job(inbox),
    "sessions": lambda inbox, tables: sessions.sessions_job(inbox),
    "answers": requests.answers_job,
    "rates": lambda inbox, tables: requests.rates_job(inbox),
}

Query = Callable[..., DataFrame]


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's `queries` module. Each takes a session and a table directory."""
    module = import_module(f"{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
