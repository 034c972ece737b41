"""Sessionise rides by vehicle. A late-arriving ride can extend or merge existing sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from kerbside.functions.amounts import total_amount
from kerbside.functions.times import MINUTE, truncate_timestamp, add_micros
from kerbside.operators.frames import union_by_name
from kerbside.schemas import RIDE_FEED
from kerbside.sources.scratch import materialise
from kerbside.sources.warehouse import Transaction
from kerbside.streaming.inbox import Inbox
from kerbside.streaming.increments import filter_overlapping_history
from kerbside.streaming.job import StreamJob

SESSIONS = "ride_sessions"


def _session_aggregates() -> list[Column]:
    return [
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("n_rides").alias("n_rides"),
        total_amount("revenue").alias("revenue"),
    ]


def merge_sessions(partial_sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each vehicle's partial sessions that overlap or are at most `gap_micros` apart."""
    vehicle_window = Window.partitionBy("vehicle_id").orderBy(
        "first_start", "last_start"
    )
    previous_end = F.max("last_start").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "after_pause", col("first_start") > add_micros(previous_end, gap_micros)
    )
    numbered = flagged.withColumn(
        "session", count_if("after_pause").over(vehicle_window)
    )
    return (
        numbered.groupBy("vehicle_id", "session")
        .agg(*_session_aggregates())
        .drop("session")
    )


def sessions_job(inbox: Inbox, gap_minutes: int = 60) -> StreamJob:
    """Maintain `ride_sessions`: per-vehicle sessions of consecutive rides that start at most `gap_minutes` apart.

    Rides in a time bucket of that length always share a session, so they are pre-aggregated before the shuffle, and
    even the busiest vehicle sends only one row per bucket to the window function. These partial sessions are then
    merged with stored sessions within the gap; individual rides are not retained. Spark's built-in session windows
    cannot be updated without a watermark.
    """
    gap_micros = gap_minutes * MINUTE
    ride_start = col("time_ride_start")
    single_ride_sessions = inbox.records(RIDE_FEED).select(
        "vehicle_id",
        ride_start.alias("first_start"),
        ride_start.alias("last_start"),
        lit(1).alias("n_rides"),
        col("gross_amount").alias("revenue"),
    )

    def process_batch(tables: Transaction, batch: DataFrame) -> None:
        buckets = batch.groupBy(
            "vehicle_id", truncate_timestamp("first_start", gap_micros).alias("slot")
        )
        partial_sessions = buckets.agg(*_session_aggregates()).drop("slot")
        replaced_sessions = None
        if tables.has(SESSIONS):
            partial_sessions = materialise(partial_sessions)
            time_ranges = partial_sessions.groupBy("vehicle_id").agg(
                add_micros(F.min("first_start"), -gap_micros).alias("since"),
                add_micros(F.max("last_start"), gap_micros).alias("until"),
            )
            replaced_sessions = filter_overlapping_history(
                tables.read(SESSIONS),
                time_ranges,
                "first_start",
                "last_start",
                "first_start",
            )
            partial_sessions = union_by_name(partial_sessions, replaced_sessions)
        tables.upsert(
            SESSIONS,
            merge_sessions(partial_sessions, gap_micros),
            ["first_start", "vehicle_id"],
            removed=replaced_sessions,
        )

    return StreamJob("sessions", single_ride_sessions, process_batch)
