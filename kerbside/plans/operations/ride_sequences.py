"""Overlaps and gaps between each vehicle's rides, ordered by start time and then by ID."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, least, lit, struct, when

from kerbside.functions.decimals import to_double
from kerbside.functions.geo import distance_meters
from kerbside.functions.times import SECOND, micros_between
from kerbside.operators.frames import union_by_name
from kerbside.operators.timeline import latest, previous, previous_max
from kerbside.plans.events import (
    to_deployment_points,
    to_ride_points,
    build_vehicle_timeline,
)
from kerbside.schemas import COORDINATES


def find_overlapping_rides(rides: DataFrame) -> DataFrame:
    """Return rides that overlap an earlier ride on the same vehicle, each with the earlier ride that ends last.

    Uses a running maximum of end times to avoid a self-join. Rides with zero or negative duration are ignored.
    """
    valid_rides = rides.filter(col("time_ride_end") > col("time_ride_start"))
    points = to_ride_points(valid_rides, "time_ride_end", precedence=0)
    with_max_end = build_vehicle_timeline(points).scan(
        points, other=previous_max(struct("time_ride_end", "record_id"))
    )
    return with_max_end.filter(col("other.time_ride_end") > col("ts")).select(
        col("record_id").alias("ride_id"),
        "vehicle_id",
        col("other.record_id").alias("other_ride_id"),
        (
            micros_between("ts", least("time_ride_end", "other.time_ride_end")) / SECOND
        ).alias("overlap_seconds"),
    )


def compute_ride_gaps(rides: DataFrame, deployments: DataFrame) -> DataFrame:
    """Compute the idle time, distance moved and a redeployment flag between each vehicle's consecutive rides."""
    coordinate_columns = [to_double(name).alias(name) for name in COORDINATES]
    ride_points = to_ride_points(
        rides, "time_ride_end", *coordinate_columns, precedence=1
    )
    points = union_by_name(to_deployment_points(deployments, precedence=0), ride_points)
    is_ride = col("precedence") == 1
    with_previous = build_vehicle_timeline(points).scan(
        points,
        before=previous(
            when(
                is_ride,
                struct("record_id", "ts", "time_ride_end", "end_lat", "end_lng"),
            )
        ),
        last_deployed=latest(when(~is_ride, col("ts"))),
    )
    return with_previous.filter(is_ride & isnotnull("before")).select(
        col("record_id").alias("ride_id"),
        "vehicle_id",
        col("before.record_id").alias("previous_ride_id"),
        (micros_between("before.time_ride_end", "ts") / SECOND).alias("idle_seconds"),
        distance_meters(
            "before.end_lat", "before.end_lng", "start_lat", "start_lng"
        ).alias("moved_meters"),
        coalesce(col("last_deployed") > col("before.ts"), lit(False)).alias(
            "redeployed"
        ),
    )
