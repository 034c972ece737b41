"""Serving jobs that run on a folder of tables. The folder is read-only; all writes go to a working copy."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.events import last_service
from kerbside.plans.ingest.loading import load_feeds, clone_warehouse
from kerbside.plans.serving import (
    answer_history,
    by_key,
    event_table,
    lookup_table,
    recent_events,
    requests,
    traffic,
)
from kerbside.schemas import COORDINATES, DEPLOYMENT_FEED, QR_CODES, RIDE_FEED
from kerbside.session import run_concurrently
from kerbside.sources.tables import FleetTables
from kerbside.sources.warehouse import Warehouse


def vehicle_last_service(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vehicle's latest deployment and pickup, and whether its current cycle is still open."""
    fleet = FleetTables(spark, folder)
    return last_service(fleet.deployments, fleet.pickups)


def last_cycle_rides(spark: SparkSession, folder: str) -> DataFrame:
    """List the rides in each vehicle's current deployment cycle, ranked by revenue."""
    fleet = FleetTables(spark, folder)
    return recent_events.rank_current_cycle_rides(
        fleet.deployments, fleet.pickups, fleet.rides
    )


def last_deployments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's five most recently created deployments."""
    return recent_events.get_latest_deployments(FleetTables(spark, folder).deployments)


def last_events_top5(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's five latest events among its top-revenue current-cycle rides and latest deployments."""
    fleet = FleetTables(spark, folder)
    return recent_events.get_latest_events(
        fleet.deployments, fleet.pickups, fleet.rides
    ).drop(*COORDINATES)


def build_performance_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lookup table, which holds each vehicle's JSON response keyed by its id and QR codes."""
    fleet = FleetTables(spark, folder)
    with Warehouse.scratch(spark, "lookups").transaction() as tables:
        return lookup_table.publish_lookup_table(
            tables, fleet.deployments, fleet.pickups, fleet.rides
        )


def refresh_performance_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lookup table, load the staged feeds, upsert the affected vehicles and return the changes."""
    fleet = FleetTables(spark, folder)
    warehouse = clone_warehouse(fleet, "lookup-refresh")
    with warehouse.transaction() as tables:
        lookup_table.publish_lookup_table(
            tables, fleet.deployments, fleet.pickups, fleet.rides
        )
    load_feeds(warehouse, fleet.staged_feeds)
    with warehouse.transaction() as tables:
        changes = lookup_table.refresh_lookup_table(tables)
    return changes.select(
        "lookup", "vehicle_id", "change_type", "old_event_ids", "event_ids"
    )


def backfill_lookup_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill each vehicle's daily response history as validity intervals (SCD Type 2)."""
    fleet = FleetTables(spark, folder)
    with Warehouse.scratch(spark, "answer-history").transaction() as tables:
        return answer_history.publish_answer_history(
            tables, fleet.deployments, fleet.pickups, fleet.rides
        )


def build_bi_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard event table: all rides and deployments, tagged with the vehicle's last deployment."""
    fleet = FleetTables(spark, folder)
    with Warehouse.scratch(spark, "events").transaction() as tables:
        return event_table.publish_event_table(tables, fleet.rides, fleet.deployments)


def refresh_bi_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the event table, load the staged feeds, upsert new and re-tagged events and return the changes."""
    fleet = FleetTables(spark, folder)
    warehouse = clone_warehouse(fleet, "event-refresh")
    with warehouse.transaction() as tables:
        event_table.publish_event_table(tables, fleet.rides, fleet.deployments)
    load_feeds(
        warehouse, {feed: fleet.staged(feed) for feed in (RIDE_FEED, DEPLOYMENT_FEED)}
    )
    with warehouse.transaction() as tables:
        changes = event_table.refresh_event_table(tables)
    return changes.select(
        "event_type",
        "event_id",
        "vehicle_id",
        "ts",
        "change_type",
        "old_deployment_id",
        "last_deployment_id",
    )


def resolve_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lookup table, then resolve every logged JSON endpoint request against it."""
    return requests.answer_lookups(
        FleetTables(spark, folder).requests, build_performance_mart(spark, folder)
    )


def resolve_reports(
    spark: SparkSession,
    folder: str,
    dashboard_url: str = requests.DEFAULT_DASHBOARD_URL,
) -> DataFrame:
    """Resolve every logged report request to a vehicle and its dashboard URL."""
    fleet = FleetTables(spark, folder)
    return requests.answer_reports(fleet.requests, fleet.qr_codes, dashboard_url)


def serve_by_key(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Publish the serving tables, then return both responses and dashboard data for `key` or all requested keys."""
    fleet = FleetTables(spark, folder)
    warehouse = Warehouse.scratch(spark, "serving")
    with warehouse.transaction() as tables:
        run_concurrently(
            spark,
            lambda: lookup_table.publish_lookup_table(
                tables, fleet.deployments, fleet.pickups, fleet.rides
            ),
            lambda: event_table.publish_event_table(
                tables, fleet.rides, fleet.deployments
            ),
            lambda: tables.replace(QR_CODES.name, fleet.qr_codes.orderBy(QR_CODES.key)),
        )
    snapshot = warehouse.snapshot()
    responses = (
        by_key.serve_keys(snapshot, fleet.requests)
        if key is None
        else by_key.serve_key(snapshot, key)
    )
    return responses.drop("body")


def _get_known_keys(fleet: FleetTables) -> DataFrame:
    return requests.build_endpoint_matches(
        lookup_table.build_lookup_keys(fleet.deployments, fleet.pickups), fleet.qr_codes
    )


def request_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Report each endpoint's daily request volume, peak rates and breakdown by known, unknown and invalid keys."""
    fleet = FleetTables(spark, folder)
    return traffic.compute_daily_traffic(fleet.requests, _get_known_keys(fleet))


def report_request_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the dashboard metrics for each report request from the vehicle's rides in the preceding week."""
    fleet = FleetTables(spark, folder)
    return traffic.compute_dashboard_metrics(
        fleet.requests, fleet.qr_codes, fleet.rides
    )


def lookup_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Find failed lookups on either endpoint that differ from a known key only by surrounding whitespace or case."""
    fleet = FleetTables(spark, folder)
    return traffic.find_near_misses(fleet.requests, _get_known_keys(fleet))
