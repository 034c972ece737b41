"""Vehicle events served by the JSON endpoint: top-revenue rides in the current cycle and the latest deployments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, unix_micros

from kerbside.functions.decimals import negated
from kerbside.functions.geo import distance_meters
from kerbside.operators.frames import scalar_aggregate, union_by_name
from kerbside.operators.ranking import top_n_per_key
from kerbside.operators.sizing import is_small, materialise_if_large
from kerbside.operators.skew import lookup_join
from kerbside.operators.timeline import Timeline, row_number
from kerbside.plans.events import get_last_service_times
from kerbside.schemas import COORDINATES
from kerbside.sources.scratch import materialise

EVENTS_SHOWN = 5


def revenue_order() -> list[Column]:
    """Return the ride sort keys: amount descending (unbilled first), then start time descending, then id ascending."""
    return [negated("gross_amount"), -unix_micros("time_ride_start"), col("ride_id")]


def in_current_cycle() -> Column:
    """Check that a ride started after the last deployment and, if the cycle is closed, before the last pickup."""
    ride_start = col("time_ride_start")
    last_deployed = col("last_deployed")
    last_picked_up = col("last_picked_up")
    return (ride_start > last_deployed) & (
        (ride_start < last_picked_up) | (last_picked_up < last_deployed)
    )


def get_current_cycle_rides(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Return each vehicle's current-cycle rides with their `cycle_start`. Vehicles with no pickups are excluded.

    For large inputs, the scan skips rides that predate the earliest current cycle.
    """
    service_times = get_last_service_times(deployments, pickups)
    if not is_small(rides):
        # Materialise even if small: it is read three times, for the earliest cycle start, the size check and the join.
        service_times = materialise(service_times)
        rides = rides.filter(
            col("time_ride_start")
            > scalar_aggregate(service_times, F.min("last_deployed"))
        )
    joined = lookup_join(rides, service_times, "vehicle_id", spread_by="ride_id")
    return joined.filter(in_current_cycle()).select(
        *rides.columns, col("last_deployed").alias("cycle_start")
    )


def rank_current_cycle_rides(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Rank each vehicle's current-cycle rides by `revenue_order`."""
    rides = rides.select("ride_id", "vehicle_id", "time_ride_start", "gross_amount")
    cycle_rides = materialise_if_large(
        get_current_cycle_rides(deployments, pickups, rides)
    )
    return Timeline(cycle_rides, ["vehicle_id"], revenue_order()).scan(
        cycle_rides, revenue_rank=row_number()
    )


def get_latest_deployments(
    deployments: DataFrame, limit: int = EVENTS_SHOWN
) -> DataFrame:
    """Return each vehicle's `limit` most recently created deployments, with their rank in `recency`."""
    latest = top_n_per_key(
        deployments,
        ["vehicle_id"],
        [desc("time_task_created"), "task_id"],
        limit,
        "recency",
    )
    return latest.select(
        "vehicle_id", "recency", "task_id", "time_task_created", "time_task_resolved"
    )


def get_latest_events(
    deployments: DataFrame,
    pickups: DataFrame,
    rides: DataFrame,
    limit: int = EVENTS_SHOWN,
) -> DataFrame:
    """Return each vehicle's `limit` latest events among its top-revenue current-cycle rides and latest deployments.

    Both inputs are reduced to `limit` rows per vehicle before the shuffle, and distances are computed only for
    the rides in the result.
    """
    top_rides = top_n_per_key(
        get_current_cycle_rides(deployments, pickups, rides),
        ["vehicle_id"],
        revenue_order(),
        limit,
        "rank",
    )
    candidates = union_by_name(
        get_latest_deployments(deployments, limit).select(
            "vehicle_id",
            lit("deployment").alias("event"),
            col("task_id").alias("event_id"),
            col("time_task_created").alias("ts"),
        ),
        top_rides.select(
            "vehicle_id",
            lit("ride").alias("event"),
            col("ride_id").alias("event_id"),
            col("time_ride_start").alias("ts"),
            col("gross_amount").alias("revenue"),
            *COORDINATES,
        ),
    )
    latest_events = top_n_per_key(
        candidates, ["vehicle_id"], [desc("ts"), "event", "event_id"], limit, "recency"
    )
    distance = distance_meters().alias("distance_meters")
    return latest_events.select(
        "vehicle_id",
        "recency",
        "event",
        "event_id",
        "ts",
        "revenue",
        distance,
        *COORDINATES,
    )
