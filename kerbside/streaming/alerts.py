"""Alert on rides that start while their vehicle has an open pickup, regardless of record arrival order.

A stream-stream join would pair each ride with every pickup for its vehicle. Instead, a running count of open pickups
is computed over each vehicle's timeline, limited to the time range affected by the micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from kerbside.operators.frames import union_by_name
from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.timeline import cumulative_sum
from kerbside.plans.events import (
    to_pickup_points,
    to_ride_points,
    build_vehicle_timeline,
)
from kerbside.schemas import PICKUP_FEED, RIDE_FEED
from kerbside.sources.warehouse import Transaction
from kerbside.streaming.inbox import Inbox
from kerbside.streaming.increments import filter_overlapping_history
from kerbside.streaming.job import StreamJob

PICKUP_ALERTS = "pickup_alerts"
ALERT_HISTORY = "alert_history"

# Tie-breaker for equal timestamps: pickup open and close events sort before ride starts.
_PICKUP, _RIDE = 0, 1


def _build_intervals(rides: DataFrame, pickups: DataFrame) -> DataFrame:
    """Return pickups as intervals from `ts` to `closed`, and rides as zero-length intervals at their start time."""
    valid_pickups = pickups.filter(col("time_task_resolved") > col("time_task_created"))
    return union_by_name(
        to_pickup_points(
            valid_pickups, col("time_task_resolved").alias("closed"), precedence=_PICKUP
        ),
        to_ride_points(rides, col("time_ride_start").alias("closed"), precedence=_RIDE),
    )


def _detect_alerts(intervals: DataFrame) -> DataFrame:
    is_pickup = col("precedence") == _PICKUP
    events = union_by_name(
        intervals.withColumn("step", when(is_pickup, 1)),
        intervals.filter(is_pickup).withColumns({"ts": col("closed"), "step": lit(-1)}),
    )
    running_counts = build_vehicle_timeline(events).scan(
        events, n_open_pickups=cumulative_sum("step")
    )
    return running_counts.filter(~is_pickup & (col("n_open_pickups") > 0)).select(
        col("record_id").alias("ride_id"),
        "vehicle_id",
        col("ts").alias("time_ride_start"),
        "n_open_pickups",
    )


def _process_batch(tables: Transaction, batch: DataFrame) -> None:
    new_intervals = tables.append(ALERT_HISTORY, batch.sortWithinPartitions("ts"))
    time_ranges = new_intervals.groupBy("vehicle_id").agg(
        F.min("ts").alias("since"), F.max("closed").alias("until")
    )
    affected_intervals = filter_overlapping_history(
        tables.read(ALERT_HISTORY), time_ranges, "ts", "closed", "record_id"
    )
    tables.upsert(
        PICKUP_ALERTS,
        _detect_alerts(materialise_if_large(affected_intervals)),
        ["ride_id"],
    )


def pickup_alerts_job(inbox: Inbox) -> StreamJob:
    """Build the job that maintains `pickup_alerts`: rides started on a vehicle with open pickups, and the pickup count."""
    return StreamJob(
        "pickup_alerts",
        _build_intervals(inbox.records(RIDE_FEED), inbox.records(PICKUP_FEED)),
        _process_batch,
    )
