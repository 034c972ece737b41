"""Convert rides and service tasks to points on a per-vehicle timeline.

As-of lookups, such as finding the latest deployment before a ride, avoid a many-to-many join between a
vehicle's rides and tasks. Both are unioned into one timeline and the required values are forward-filled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, struct, when

from kerbside.operators.frames import as_column, explode_variants, union_by_name
from kerbside.operators.timeline import Timeline
from kerbside.schemas import DEPLOYMENT_FEED, PICKUP_FEED, Feed

# Tie-break order for events with the same timestamp: later entries sort later.
EVENTS = (
    "ride_start",
    "ride_end",
    "pickup_start",
    "pickup_end",
    "deploy_start",
    "deploy_end",
)
_FEED_EVENTS = {"ride": EVENTS[0:2], "pickup": EVENTS[2:4], "deployment": EVENTS[4:6]}


def to_timeline_points(
    df: DataFrame,
    time_col: Column | str,
    id_col: Column | str,
    *extra_cols: Column | str,
    precedence: int
) -> DataFrame:
    """Convert rows to timeline points with `extra_cols`. Lower `precedence` sorts first on timestamp ties."""
    return df.select(
        "vehicle_id",
        as_column(time_col).alias("ts"),
        lit(precedence).alias("precedence"),
        as_column(id_col).alias("record_id"),
        *extra_cols,
    )


def to_ride_points(
    rides: DataFrame, *extra_cols: Column | str, precedence: int
) -> DataFrame:
    """Convert rides to timeline points at their start time."""
    return to_timeline_points(
        rides, "time_ride_start", "ride_id", *extra_cols, precedence=precedence
    )


def to_deployment_points(
    deployments: DataFrame, *extra_cols: Column | str, precedence: int
) -> DataFrame:
    """Convert deployments to timeline points at task resolution, when the vehicle enters service."""
    return to_timeline_points(
        deployments, "time_task_resolved", "task_id", *extra_cols, precedence=precedence
    )


def to_pickup_points(
    pickups: DataFrame, *extra_cols: Column | str, precedence: int
) -> DataFrame:
    """Convert pickups to timeline points at task creation, when the vehicle leaves service."""
    return to_timeline_points(
        pickups, "time_task_created", "task_id", *extra_cols, precedence=precedence
    )


def build_vehicle_timeline(points: DataFrame, in_ranges: bool = False) -> Timeline:
    """Build a timeline of `points`, partitioned by vehicle and ordered by timestamp, precedence and record ID."""
    return Timeline(
        points, ["vehicle_id"], ["ts", "precedence", "record_id"], in_ranges
    )


def to_start_end_points(
    df: DataFrame, feed: Feed, *extra_cols: Column | str
) -> DataFrame:
    """Explode each feed record into a start point and an end point. Use `event_name` to distinguish them."""
    variants = [
        {"ts": time_col, "precedence": lit(EVENTS.index(event))}
        for time_col, event in zip(feed.times, _FEED_EVENTS[feed.name], strict=True)
    ]
    return explode_variants(
        df, ["vehicle_id", col(feed.key).alias("record_id"), *extra_cols], *variants
    )


def service_events(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Return the creation and resolution events of every service task."""
    return union_by_name(
        to_start_end_points(deployments, DEPLOYMENT_FEED),
        to_start_end_points(pickups, PICKUP_FEED),
    )


def event_name(precedence: Column | str = "precedence") -> Column:
    """Map the precedence of a point from `to_start_end_points` to its name in `EVENTS`."""
    return get(lit(list(EVENTS)), precedence)


def last_service(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Return the timestamp and task ID of the latest deployment and pickup for each vehicle with a task.

    `cycle_open` is true if the deployment came after the pickup, and null if either is missing.
    """
    tasks = union_by_name(
        deployments.select(
            "vehicle_id", "task_id", col("time_task_resolved").alias("deployed")
        ),
        pickups.select(
            "vehicle_id", "task_id", col("time_task_created").alias("picked_up")
        ),
    )

    def get_latest_task_id(time_col: str) -> Column:
        return F.max(when(col(time_col).isNotNull(), struct(time_col, "task_id")))[
            "task_id"
        ]

    return tasks.groupBy("vehicle_id").agg(
        F.max("deployed").alias("last_deployed"),
        get_latest_task_id("deployed").alias("deployment_id"),
        F.max("picked_up").alias("last_picked_up"),
        get_latest_task_id("picked_up").alias("pickup_id"),
        (F.max("picked_up") < F.max("deployed")).alias("cycle_open"),
    )


def get_last_service_times(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Return `last_deployed` and `last_picked_up` for vehicles that have both."""
    return (
        last_service(deployments, pickups)
        .select("vehicle_id", "last_deployed", "last_picked_up")
        .dropna()
    )
