"""Dashboard event table: all rides and deployments, tagged with the vehicle's last deployment.

Each ride is assigned to its vehicle's latest deployment resolved at or before the ride's start. Ties are broken by
the highest deployment id. Pickups are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, isnotnull, lit, when

from kerbside.functions.geo import distance_meters
from kerbside.functions.times import ride_hours
from kerbside.operators.frames import scalar_aggregate, union_by_name
from kerbside.operators.sizing import is_small, materialise_if_large
from kerbside.operators.skew import lookup_join
from kerbside.operators.timeline import WindowColumn, latest
from kerbside.plans.events import (
    to_deployment_points,
    to_ride_points,
    build_vehicle_timeline,
)
from kerbside.schemas import COORDINATES, DEPLOYMENTS, RIDES
from kerbside.sources.scratch import materialise
from kerbside.sources.tables import get_target_table
from kerbside.sources.warehouse import Snapshot, Transaction

EVENT_TABLE = "dashboard_events"

# Type and id uniquely identify an event. Including vehicle_id lets a filter on it also prune pending upserts.
EVENT_KEY = ("vehicle_id", "event_type", "event_id")

# Timeline tie-break order: a ride starting at the same timestamp as a deployment is assigned to that deployment.
DEPLOYMENT, RIDE = 0, 1

_RIDE_DETAILS = (*COORDINATES, "gross_amount", "duration_hours")


def build_cycle_timeline(
    rides: DataFrame, deployments: DataFrame, *ride_columns: Column | str
) -> DataFrame:
    """Union deployments and rides into one timeline that can be scanned with `last_deployment`."""
    ride_points = to_ride_points(rides, *ride_columns, precedence=RIDE)
    return union_by_name(
        to_deployment_points(deployments, precedence=DEPLOYMENT), ride_points
    )


def is_deployment() -> Column:
    return col("precedence") == DEPLOYMENT


def last_deployment() -> WindowColumn:
    """Return the latest deployment id as of each `build_cycle_timeline` row. A deployment gets its own id."""
    return latest(when(is_deployment(), col("record_id")))


def build_tagged_timeline(
    rides: DataFrame,
    deployments: DataFrame,
    *ride_columns: Column | str,
    **window_columns: WindowColumn
) -> DataFrame:
    """The `cycle_points` with their `last_deployment_id`, null before a vehicle's first, and `more` running columns."""
    points = build_cycle_timeline(rides, deployments, *ride_columns)
    return build_vehicle_timeline(points).scan(
        points, last_deployment_id=last_deployment(), **window_columns
    )


def _ride_detail_columns() -> list[Column | str]:
    return [*COORDINATES, "gross_amount", ride_hours().alias("duration_hours")]


def _select_event_columns(tagged: DataFrame, *extra_columns: Column | str) -> DataFrame:
    event_type = (
        when(is_deployment(), "deployment").otherwise("ride").alias("event_type")
    )
    event_id = col("record_id").alias("event_id")
    # Compute the expensive distance last: Spark evaluates a range shuffle's input twice, first to sample its bounds.
    detail_columns = [
        *_RIDE_DETAILS,
        floor(distance_meters() + 0.5).alias("distance_meters"),
    ]
    return tagged.select(
        event_type,
        event_id,
        "vehicle_id",
        "last_deployment_id",
        "ts",
        *detail_columns,
        *extra_columns
    )


def build_event_rows(rides: DataFrame, deployments: DataFrame) -> DataFrame:
    """Build the event table rows, range-partitioned and sorted by vehicle so that each vehicle spans few files.

    When the result is used as a view, a filter on `vehicle_id` is pushed down to both scans.
    """
    points = build_cycle_timeline(rides, deployments, *_ride_detail_columns())
    tagged = build_vehicle_timeline(points, in_ranges=True).scan(
        points, last_deployment_id=last_deployment()
    )
    return _select_event_columns(tagged).sortWithinPartitions("vehicle_id")


def publish_event_table(
    tables: Transaction, rides: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Overwrite the event table. Readers see the previous version until the transaction commits."""
    tables.bookmarks[EVENT_TABLE] = tables.version
    return tables.replace(EVENT_TABLE, build_event_rows(rides, deployments))


def get_affected_timeline_rows(
    rides: DataFrame, deployments: DataFrame, new: DataFrame
) -> DataFrame:
    """For vehicles in `new`, return their existing deployments and the rides that may be reassigned to a new one.

    The ride table is laid out by time, so the scan skips rides that predate the earliest new deployment.
    """
    first_redeployed_at = F.min(when(is_deployment(), col("ts"))).alias("redeployed")
    affected_vehicles = materialise_if_large(
        new.groupBy("vehicle_id").agg(first_redeployed_at)
    )
    recent_rides = rides.filter(
        col("time_ride_start")
        >= scalar_aggregate(affected_vehicles, F.min("redeployed"))
    )
    existing_points = lookup_join(
        build_cycle_timeline(recent_rides, deployments, *_ride_detail_columns()),
        affected_vehicles,
        "vehicle_id",
        spread_by="record_id",
    )
    return existing_points.filter(
        is_deployment() | (col("ts") >= col("redeployed"))
    ).drop("redeployed")


def refresh_event_table(tables: Transaction) -> DataFrame:
    """Upsert the rides and deployments loaded since the last refresh, and re-tag the rides they affect.

    The event table itself is not read. It is fully rebuilt if it is missing or its source tables were replaced.
    Returns the changed rows with their `change_type` and `old_deployment_id`.
    """
    source_tables = [
        get_target_table(tables, table.name) for table in (RIDES, DEPLOYMENTS)
    ]
    bookmark = tables.bookmarks.get(EVENT_TABLE)
    if bookmark is None:
        published = publish_event_table(tables, *map(tables.read, source_tables))
        return published.withColumns(
            {
                "change_type": lit("inserted"),
                "old_deployment_id": lit(None).cast("string"),
            }
        )
    new_points = build_cycle_timeline(
        *(tables.added_after(name, bookmark) for name in source_tables),
        *_ride_detail_columns()
    )
    existing_points = get_affected_timeline_rows(
        *(tables.added_until(name, bookmark) for name in source_tables), new_points
    )
    # A large timeline is read more than once. Materialise existing points to avoid rejoining; new ones are on disk.
    if not is_small(union_by_name(new_points, existing_points)):
        existing_points = materialise(existing_points)
    points = union_by_name(
        new_points, existing_points.withColumn("was_written", lit(True))
    )
    is_existing = isnotnull("was_written")
    tagged = build_vehicle_timeline(points).scan(
        points,
        last_deployment_id=last_deployment(),
        written_id=latest(when(is_deployment() & is_existing, col("record_id"))),
    )
    changed_points = tagged.filter(
        ~is_existing | ~col("last_deployment_id").eqNullSafe(col("written_id"))
    )
    change_type = (
        when(is_existing, "updated").otherwise("inserted").alias("change_type")
    )
    old_deployment_id = when(is_existing, col("written_id")).alias("old_deployment_id")
    changes = materialise(
        _select_event_columns(changed_points, change_type, old_deployment_id)
    )
    tables.upsert(
        EVENT_TABLE, changes.drop("change_type", "old_deployment_id"), EVENT_KEY
    )
    tables.bookmarks[EVENT_TABLE] = tables.version
    return changes


def get_vehicle_events(tables: Snapshot, vehicle_id: str) -> DataFrame:
    """Return a vehicle's events, newest first."""
    events = tables.read(EVENT_TABLE).filter(col("vehicle_id") == vehicle_id)
    return events.orderBy(desc("ts"), desc("event_type"), desc("event_id"))
