"""Streaming jobs that maintain each vehicle's service status and lookup table rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, lit, struct

from kerbside.operators.frames import union_by_name
from kerbside.operators.ranking import first_per_key
from kerbside.operators.skew import lookup_join
from kerbside.plans.events import event_name, service_events
from kerbside.plans.serving.lookup_table import (
    build_lookup_rows_for_vehicles,
    upsert_lookup_rows,
)
from kerbside.plans.serving.recent_events import get_latest_deployments
from kerbside.schemas import DEPLOYMENT_FEED, FEEDS, PICKUP_FEED
from kerbside.sources.warehouse import Transaction
from kerbside.streaming.inbox import Inbox, filter_by_feed
from kerbside.streaming.job import StreamJob

VEHICLE_STATUS = "vehicle_status"
LOOKUP_HISTORY = "lookup_history"


def status_job(inbox: Inbox) -> StreamJob:
    """Maintain `vehicle_status`: each vehicle's latest service event by event time, and its task count.

    The state holds one row per vehicle, and only the vehicles in each micro-batch are upserted.
    """
    events = service_events(inbox.records(DEPLOYMENT_FEED), inbox.records(PICKUP_FEED))
    vehicles = events.groupBy("vehicle_id").agg(
        F.max(struct("ts", "precedence", "record_id")).alias("last"),
        count("*").alias("n_events"),
    )
    status = event_name("last.precedence")
    statuses = vehicles.select(
        "vehicle_id",
        status.alias("status"),
        col("last.ts").alias("status_since"),
        col("last.record_id").alias("task_id"),
        (status == "deploy_end").alias("on_street"),
        (col("n_events") / 2).cast("bigint").alias("n_tasks"),
    )

    def process_batch(tables: Transaction, batch: DataFrame) -> None:
        tables.upsert(VEHICLE_STATUS, batch, ["vehicle_id"])

    return StreamJob("status", statuses, process_batch)


def _prune_history(history: DataFrame) -> DataFrame:
    """Return only the records that can affect the lookup table, now or after late data arrives.

    These are each vehicle's latest deployments, its latest pickup per QR code, and the rides since its last
    deployment. Earlier rides are safe to drop because the last deployment time can only move forward.
    """
    deployments, pickups, rides = (
        history.filter(col("feed") == feed.name) for feed in FEEDS
    )
    last_resolved = first_per_key(
        deployments, ["vehicle_id"], [desc("time_task_resolved"), "task_id"]
    )
    latest_deployments = get_latest_deployments(deployments).withColumn(
        "feed", lit(DEPLOYMENT_FEED.name)
    )
    cycles = last_resolved.select(
        "vehicle_id", col("time_task_resolved").alias("deployed")
    )
    not_superseded = isnull("deployed") | (col("time_ride_start") > col("deployed"))
    return union_by_name(
        union_by_name(last_resolved, latest_deployments)
        .select(*history.columns)
        .distinct(),
        first_per_key(
            pickups, ["vehicle_id", "qr_code"], [desc("time_task_created"), "task_id"]
        ),
        lookup_join(rides, cycles, "vehicle_id", "left", spread_by="ride_id")
        .filter(not_superseded)
        .drop("deployed"),
    )


def lookup_table_job(inbox: Inbox, batches_per_pruning: int = 16) -> StreamJob:
    """Maintain the lookup table by recomputing the rows for the vehicles in each micro-batch.

    A late task can make previously excluded rides relevant again, so records are retained in a history table.
    The history is pruned periodically, so it grows with fleet size rather than over time.
    """

    def process_batch(tables: Transaction, batch: DataFrame) -> None:
        new_records = tables.append(LOOKUP_HISTORY, batch)
        history = tables.read(LOOKUP_HISTORY)
        if len(tables.folders(LOOKUP_HISTORY)) > batches_per_pruning:
            history = tables.replace(LOOKUP_HISTORY, _prune_history(history))
        upsert_lookup_rows(
            tables,
            build_lookup_rows_for_vehicles(
                new_records, *(filter_by_feed(history, feed) for feed in FEEDS)
            ),
        )

    return StreamJob("lookup_table", inbox.tagged_records(*FEEDS), process_batch)
