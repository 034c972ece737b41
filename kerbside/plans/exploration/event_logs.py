"""Ordered per-vehicle event logs and analysis of activity after the last service.

A vehicle's *last service* is the later of its latest deployment resolution and its latest pickup creation;
it is undefined if either is missing. Two service events can still follow it, both indicating that the
vehicle is out of service: `pickup_end` and `deploy_start`. These are its *status markers*, and a ride that
starts after one is flagged as *offending*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    split,
    struct,
    try_divide,
    when,
)

from kerbside.functions.decimals import to_double
from kerbside.functions.geo import distance_km
from kerbside.functions.times import ride_clock_minutes
from kerbside.operators.frames import union_by_name
from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.skew import lookup_join
from kerbside.operators.summaries import describe_columns
from kerbside.operators.timeline import latest, row_number
from kerbside.plans.events import (
    EVENTS,
    event_name,
    get_last_service_times,
    to_timeline_points,
    to_ride_points,
    service_events,
    to_start_end_points,
    build_vehicle_timeline,
)
from kerbside.schemas import COORDINATES, RIDE_FEED


def build_event_log(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Build a log of start and end events for all rides and tasks, numbered chronologically per vehicle."""
    events = union_by_name(
        to_start_end_points(rides, RIDE_FEED, "gross_amount"),
        service_events(deployments, pickups),
    )
    numbered_events = build_vehicle_timeline(events).scan(events, event_no=row_number())
    return numbered_events.select(
        event_name().alias("event"),
        "record_id",
        "vehicle_id",
        "ts",
        "gross_amount",
        "event_no",
    )


def get_status_markers(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Return all `pickup_end` and `deploy_start` events as timeline points."""
    return union_by_name(
        to_timeline_points(
            pickups,
            "time_task_resolved",
            "task_id",
            precedence=EVENTS.index("pickup_end"),
        ),
        to_timeline_points(
            deployments,
            "time_task_created",
            "task_id",
            precedence=EVENTS.index("deploy_start"),
        ),
    )


def is_after_last_service(time_col: str) -> Column:
    """Check whether `time_col` is after the last service. Requires a prior join with `get_last_service_times`."""
    return (col(time_col) > col("last_deployed")) & (
        col(time_col) > col("last_picked_up")
    )


def get_rides_after_service(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Return rides that started after their vehicle's last service."""
    joined_df = lookup_join(
        rides,
        get_last_service_times(deployments, pickups),
        "vehicle_id",
        spread_by="ride_id",
    )
    return joined_df.filter(is_after_last_service("time_ride_start")).select(
        *rides.columns
    )


def get_events_after_service(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame, **measures: Column
) -> DataFrame:
    """Return status markers and ride starts after each vehicle's last service.

    `status` is forward-filled from the latest marker. Rides include their amount and the given `measures`,
    which are computed only after filtering.
    """
    ride_start_precedence = EVENTS.index("ride_start")
    ride_points = to_ride_points(
        rides,
        *RIDE_FEED.times,
        *COORDINATES,
        "gross_amount",
        precedence=ride_start_precedence,
    )
    markers = get_status_markers(deployments, pickups)
    last_service_times = get_last_service_times(deployments, pickups)
    events_after_service = (
        lookup_join(
            union_by_name(ride_points, markers),
            last_service_times,
            "vehicle_id",
            spread_by="record_id",
        )
        .filter(is_after_last_service("ts"))
        .select(
            *markers.columns,
            "gross_amount",
            *(expr.alias(name) for name, expr in measures.items()),
        )
    )
    events = materialise_if_large(events_after_service)
    marker = when(
        col("precedence") != ride_start_precedence, struct("precedence", "ts")
    )
    events_with_status = build_vehicle_timeline(events).scan(
        events, mark=latest(marker)
    )
    return events_with_status.select(
        event_name().alias("event"),
        "record_id",
        "vehicle_id",
        "ts",
        event_name("mark.precedence").alias("status"),
        col("mark.ts").alias("status_since"),
        "gross_amount",
        *measures,
    )


def get_measured_events_after_service(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Return `get_events_after_service` output with each ride's distance (`kms`) and duration (`mins`)."""
    return get_events_after_service(
        deployments, pickups, rides, kms=distance_km(), mins=ride_clock_minutes()
    )


def offending(events: DataFrame) -> DataFrame:
    """Filter `get_events_after_service` output to offending rides."""
    rides = events.filter((col("event") == "ride_start") & isnotnull("status"))
    return rides.withColumnsRenamed(
        {"record_id": "ride_id", "ts": "time_ride_start"}
    ).drop("event")


def summarise_offending_by_status(events: DataFrame) -> DataFrame:
    """Compute counts and means by status for the offending rides in `get_measured_events_after_service` output."""
    return (
        offending(events)
        .groupBy("status")
        .agg(
            count("*").alias("n_rides"),
            count_distinct("vehicle_id").alias("n_vehicles"),
            count_if(isnull("gross_amount")).alias("n_unbilled"),
            try_divide(
                F.sum("gross_amount").cast("double"), count("gross_amount")
            ).alias("mean_amount"),
            avg("kms").alias("mean_kms"),
            avg("mins").alias("mean_mins"),
        )
    )


def count_unbilled_overlap(events: DataFrame) -> DataFrame:
    """Return a single row counting the rides after the last service that are unbilled, offending or both."""
    is_unbilled = isnull("gross_amount")
    is_offending = isnotnull("status")
    counts = events.filter(col("event") == "ride_start").agg(
        count("*").alias("n_rides"),
        count_if(is_unbilled).alias("n_no_amount"),
        count_if(is_offending).alias("n_offending"),
        count_if(is_unbilled & is_offending).alias("n_both"),
    )
    return counts.withColumn("offending_share", try_divide("n_both", "n_no_amount"))


def describe_flagged_rides(events: DataFrame) -> DataFrame:
    """Compute summary statistics for `offending` and `unbilled` rides in `get_measured_events_after_service` output."""
    ride_set_filters = {
        "offending": isnotnull("status"),
        "unbilled": isnull("gross_amount"),
    }
    measures = {
        "gross_amount": to_double("gross_amount"),
        "kms": col("kms"),
        "mins": col("mins"),
    }
    columns = [
        when(condition, expr).alias(f"{ride_set}:{measure}")
        for ride_set, condition in ride_set_filters.items()
        for measure, expr in measures.items()
    ]
    stats = describe_columns(
        events.filter(col("event") == "ride_start").select(*columns)
    )
    name_parts = split("measure", ":")
    return stats.select(
        name_parts[0].alias("ride_set"),
        name_parts[1].alias("measure"),
        *stats.columns[1:],
    )
