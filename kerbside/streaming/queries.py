"""Queries that replay a folder of tables through a streaming job in `waves` and return its final output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.ingest.loading import clone_warehouse
from kerbside.plans.serving.lookup_table import LOOKUP_TABLE
from kerbside.schemas import (
    COORDINATES,
    CSV_LINES,
    DEPLOYMENT_FEED,
    FEEDS,
    PICKUP_FEED,
    REQUEST_LOG,
    RIDE_FEED,
    Feed,
)
from kerbside.sources.tables import FleetTables
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming import alerts, cycles, ingestion, requests, sessions, vehicles
from kerbside.streaming.inbox import Inbox
from kerbside.streaming.job import StreamJob
from kerbside.streaming.replay import (
    DEFAULT_WAVES,
    split_by_delivery,
    split_by_hash,
    replay,
)

JobFactory = Callable[[Inbox], StreamJob]


def _replay_records(
    fleet: FleetTables,
    job_factory: JobFactory,
    waves: int,
    *feeds: Feed,
    routes: bool = False
) -> Warehouse:
    """Replay the feeds' stored records. Coordinates are half of a ride's size, so copy them only if `routes` is set."""
    unused_columns = () if routes else COORDINATES
    tables = {
        feed.table.name: fleet.stored(feed.table).drop(*unused_columns)
        for feed in feeds
    }
    return replay(
        Warehouse.scratch(fleet.spark, "stream"),
        job_factory,
        split_by_hash(tables, waves),
    )


def _replay_staged_rides(
    fleet: FleetTables, job_factory: JobFactory, waves: int
) -> Warehouse:
    deliveries = split_by_delivery(
        RIDE_FEED.staging_name, fleet.staged(RIDE_FEED), waves
    )
    return replay(Warehouse.scratch(fleet.spark, "stream"), job_factory, deliveries)


def _replay_requests(
    fleet: FleetTables, job_factory: JobFactory, waves: int
) -> Warehouse:
    return replay(
        Warehouse.scratch(fleet.spark, "stream"),
        job_factory,
        split_by_hash({REQUEST_LOG: fleet.requests}, waves),
    )


def stream_ingest_csv(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Load CSV files as they land in a folder and return the records that were inserted or logged as duplicates."""
    fleet = FleetTables(spark, folder)
    deliveries = split_by_delivery(CSV_LINES, fleet.csv_lines, waves)
    return ingestion.get_ingested_records(
        replay(
            clone_warehouse(fleet, "stream"), ingestion.csv_load_job, deliveries
        ).snapshot()
    )


def stream_dedup_rides(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Emit each new valid ride exactly once from a feed containing duplicate and corrupt records."""
    fleet = FleetTables(spark, folder)
    warehouse = _replay_staged_rides(
        fleet, partial(ingestion.new_rides_job, stored_rides=fleet.rides), waves
    )
    new_rides = warehouse.read(ingestion.NEW_RIDES)
    return new_rides.select(
        "ride_id",
        "line_id",
        "batch_date",
        "vehicle_id",
        *RIDE_FEED.times,
        "gross_amount"
    )


def stream_hourly_revenue(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Aggregate hourly ride counts and revenue from the ride stream, counting late rides separately."""
    warehouse = _replay_staged_rides(
        FleetTables(spark, folder), ingestion.hourly_revenue_job, waves
    )
    return warehouse.read(ingestion.HOURLY_REVENUE)


def stream_performance_mart(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Maintain the lookup table as rides, deployments and pickups arrive in any order."""
    warehouse = _replay_records(
        FleetTables(spark, folder),
        vehicles.lookup_table_job,
        waves,
        *FEEDS,
        routes=True
    )
    return warehouse.read(LOOKUP_TABLE)


def stream_vehicle_status(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Maintain each vehicle's current service status from the deployment and pickup streams."""
    warehouse = _replay_records(
        FleetTables(spark, folder),
        vehicles.status_job,
        waves,
        DEPLOYMENT_FEED,
        PICKUP_FEED,
    )
    return warehouse.read(vehicles.VEHICLE_STATUS)


def stream_cycle_totals(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Maintain ride and revenue totals per deployment, even when a deployment arrives after its rides."""
    warehouse = _replay_records(
        FleetTables(spark, folder),
        cycles.cycle_totals_job,
        waves,
        RIDE_FEED,
        DEPLOYMENT_FEED,
    )
    return warehouse.read(cycles.CYCLE_TOTALS).drop("cycle_start")


def stream_rides_during_pickup(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Raise an alert for each ride that starts while its vehicle has an open pickup task."""
    warehouse = _replay_records(
        FleetTables(spark, folder),
        alerts.pickup_alerts_job,
        waves,
        RIDE_FEED,
        PICKUP_FEED,
    )
    return warehouse.read(alerts.PICKUP_ALERTS)


def stream_ride_sessions(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Sessionise the ride stream by vehicle, merging sessions when a late ride bridges the gap between them."""
    return _replay_records(
        FleetTables(spark, folder), sessions.sessions_job, waves, RIDE_FEED
    ).read(sessions.SESSIONS)


def stream_resolve_requests(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Deduplicate the stream of requests to both endpoints and resolve them against the stored tables."""
    fleet = FleetTables(spark, folder)
    return _replay_requests(
        fleet, partial(requests.answers_job, stored=fleet), waves
    ).read(requests.ANSWERS)


def stream_request_rates(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Monitor each endpoint's request rate and invalid key count over a five-minute sliding window."""
    return requests.get_request_rates(
        _replay_requests(
            FleetTables(spark, folder), requests.rates_job, waves
        ).snapshot()
    )
