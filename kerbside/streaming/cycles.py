"""Running totals per deployment, with support for late-arriving deployments.

New rides are added to the stored totals incrementally. Historical rides are re-aggregated only when a late
deployment reassigns some of them, which is why all rides are retained in a history table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from kerbside.functions.amounts import total, total_amount
from kerbside.functions.times import add_micros
from kerbside.operators.frames import union_by_name
from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.skew import lookup_join
from kerbside.plans.events import to_timeline_points, build_vehicle_timeline
from kerbside.plans.serving.event_table import (
    DEPLOYMENT,
    build_cycle_timeline,
    is_deployment,
    last_deployment,
)
from kerbside.schemas import DEPLOYMENT_FEED, RIDE_FEED
from kerbside.sources.warehouse import Transaction
from kerbside.streaming.inbox import Inbox
from kerbside.streaming.increments import filter_overlapping_history
from kerbside.streaming.job import StreamJob

CYCLE_TOTALS = "cycle_totals"
CYCLE_HISTORY = "cycle_history"

_METRIC_COLUMNS = ("n_rides", "revenue", "last_ride")
_TOTALS_SCHEMA = (
    "task_id string, vehicle_id string, cycle_start timestamp, "
    "n_rides bigint, revenue decimal(38,18), last_ride timestamp"
)


def _get_affected_vehicle_cycles(
    stored_totals: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Return the affected vehicles' cycles as timeline points: stored cycles with metrics, new cycles without.

    On stored cycles, `first_new` and `last_new` are the times of the vehicle's earliest and latest new deployment.
    """
    deployment_ts = when(is_deployment(), col("ts"))
    affected_vehicles = new_events.groupBy("vehicle_id").agg(
        F.min(deployment_ts).alias("first_new"), F.max(deployment_ts).alias("last_new")
    )
    stored_cycles = lookup_join(
        stored_totals, affected_vehicles, "vehicle_id", spread_by="task_id"
    )
    points = to_timeline_points(
        stored_cycles,
        "cycle_start",
        "task_id",
        *_METRIC_COLUMNS,
        "first_new",
        "last_new",
        precedence=DEPLOYMENT
    )
    return materialise_if_large(
        union_by_name(points, new_events.filter(is_deployment()))
    )


def _get_recompute_ranges(cycles: DataFrame) -> DataFrame:
    """Return the time range of rides to re-aggregate for each vehicle with new deployments.

    The range starts at the first new deployment, or at the start of an older cycle with rides at or after it.
    It ends just before the first stored cycle that follows the last new deployment.
    """
    is_new_or_split = isnull("n_rides") | (col("last_ride") >= col("first_new"))
    ranges = cycles.groupBy("vehicle_id").agg(
        F.min(when(is_new_or_split, col("ts"))).alias("since"),
        add_micros(F.min(when(col("ts") > col("last_new"), col("ts"))), -1).alias(
            "until"
        ),
    )
    return materialise_if_large(ranges.filter(isnotnull("since")))


def _build_contributions(
    stored_totals: DataFrame, history: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Build the timeline points to aggregate: cycles with their still-valid metrics, plus new and reprocessed rides."""
    cycles = _get_affected_vehicle_cycles(stored_totals, new_events)
    recompute_ranges = _get_recompute_ranges(cycles)
    is_outside_range = (
        isnull("since") | (col("ts") < col("since")) | (col("ts") > col("until"))
    )
    cycle_metrics = lookup_join(
        cycles, recompute_ranges, "vehicle_id", "left", spread_by="record_id"
    ).withColumns({name: when(is_outside_range, col(name)) for name in _METRIC_COLUMNS})
    reprocessed_rides = filter_overlapping_history(
        history.filter(~is_deployment()), recompute_ranges, "ts", "ts", "record_id"
    )
    rides = union_by_name(
        new_events.filter(~is_deployment()), materialise_if_large(reprocessed_rides)
    )
    ride_metrics = rides.withColumns(
        {"n_rides": lit(1), "revenue": col("gross_amount"), "last_ride": col("ts")}
    )
    return union_by_name(cycle_metrics, ride_metrics)


def _compute_changed_totals(contributions: DataFrame) -> DataFrame:
    tagged = build_vehicle_timeline(contributions).scan(
        contributions, task_id=last_deployment()
    )
    totals = (
        tagged.filter(isnotnull("task_id"))
        .groupBy("task_id", "vehicle_id")
        .agg(
            F.min(when(is_deployment(), col("ts"))).alias("cycle_start"),
            total("n_rides").alias("n_rides"),
            total_amount("revenue").alias("revenue"),
            F.max("last_ride").alias("last_ride"),
            bool_or(~is_deployment() | isnull("n_rides")).alias("is_affected"),
        )
    )
    return totals.filter("is_affected").drop("is_affected")


def _process_batch(tables: Transaction, batch: DataFrame) -> None:
    if not tables.has(CYCLE_TOTALS):
        tables.create(CYCLE_TOTALS, StructType.fromDDL(_TOTALS_SCHEMA))
        tables.create(CYCLE_HISTORY, batch.schema)
    history = tables.read(CYCLE_HISTORY)
    new_events = tables.append(CYCLE_HISTORY, batch.sortWithinPartitions("ts"))
    contributions = _build_contributions(tables.read(CYCLE_TOTALS), history, new_events)
    tables.upsert(CYCLE_TOTALS, _compute_changed_totals(contributions), ["task_id"])


def cycle_totals_job(inbox: Inbox) -> StreamJob:
    """Maintain `cycle_totals`: the ride count, revenue and latest ride time per deployment."""
    events = build_cycle_timeline(
        inbox.records(RIDE_FEED), inbox.records(DEPLOYMENT_FEED), "gross_amount"
    )
    return StreamJob("cycle_totals", events, _process_batch)
