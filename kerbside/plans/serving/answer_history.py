"""Reconstruct the lookup table's answers as of every past day, from the records completed by that day.

Instead of rebuilding the table for each day, only days on which a vehicle had new records are processed. Its tasks
split them into *service intervals* (the `spell` column) that share the same last deployment and pickup. Within an
interval rides are only ever added, so the top rides can be computed as a running top-k.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
)

from kerbside.functions.decimals import negated
from kerbside.functions.times import date_literal, utc_date
from kerbside.operators.frames import union_by_name
from kerbside.operators.ranking import top_n_per_key
from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.skew import salted_join
from kerbside.operators.timeline import latest
from kerbside.plans.events import to_timeline_points, build_vehicle_timeline
from kerbside.plans.serving.recent_events import EVENTS_SHOWN, in_current_cycle
from kerbside.sources.scratch import materialise
from kerbside.sources.warehouse import Snapshot, Transaction

ANSWER_HISTORY = "lookup_history_by_day"


def publish_answer_history(
    txn: Transaction, deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Overwrite the SCD Type 2 history of each vehicle's `event_ids`, valid over [`valid_from`, `valid_to`)."""
    intervals = materialise(_build_service_intervals(deployments, pickups))
    dated_deployments = deployments.withColumn("day", utc_date("time_task_resolved"))
    deployment_item = struct(
        _event_struct("deployment", "time_task_created", "task_id")
    )
    ride_item = struct(
        negated("gross_amount").alias("rank"),
        _event_struct("ride", "time_ride_start", "ride_id"),
    )
    updates = union_by_name(
        intervals.select("vehicle_id", "day", array().alias("rides")),
        _running_top_k(
            _assign_rides_to_intervals(rides, intervals),
            ["vehicle_id", "spell"],
            ride_item,
            "rides",
        ),
        _running_top_k(
            dated_deployments, ["vehicle_id"], deployment_item, "deployments"
        ),
    )
    array_cols = ("rides", "deployments")
    daily_updates = updates.groupBy("vehicle_id", "day").agg(
        *(F.max(name).alias(name) for name in array_cols)
    )
    forward_filled = daily_updates.withColumns(
        {
            name: last(name, ignorenulls=True).over(_vehicle_day_window())
            for name in array_cols
        }
    )
    latest_events = F.slice(
        sort_array(concat("rides.event", "deployments.event")), 1, EVENTS_SHOWN
    )
    answers = forward_filled.filter(isnotnull("deployments")).withColumn(
        "event_ids", array_join(latest_events["id"], ",")
    )
    with_previous = answers.withColumn(
        "before", lag("event_ids").over(_vehicle_day_window())
    )
    history = with_previous.filter(~col("event_ids").eqNullSafe(col("before"))).select(
        "vehicle_id",
        col("day").alias("valid_from"),
        lead("day").over(_vehicle_day_window()).alias("valid_to"),
        "event_ids",
    )
    return txn.replace(ANSWER_HISTORY, history)


def get_answers_as_of(snapshot: Snapshot, day: date) -> DataFrame:
    """Return each vehicle's answer as of the end of the given UTC day."""
    as_of = date_literal(day)
    valid_to = col("valid_to")
    return snapshot.read(ANSWER_HISTORY).filter(
        (col("valid_from") <= as_of) & (valid_to.isNull() | (valid_to > as_of))
    )


def _vehicle_day_window() -> WindowSpec:
    """Return a per-vehicle window ordered by day. To avoid skew, use only with one row per vehicle and day."""
    return Window.partitionBy("vehicle_id").orderBy("day")


def _event_struct(kind: str, time_col: str, id_col: str) -> Column:
    """Build an event struct that sorts in answer order: newest first, then by kind and id."""
    negated_micros = -unix_micros(time_col)
    return struct(
        negated_micros.alias("age"), lit(kind).alias("kind"), col(id_col).alias("id")
    ).alias("event")


def _build_service_intervals(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Return one row per vehicle and `day` with a resolved task, with its latest service times as of that day.

    `next_day` is the vehicle's next such day, and `cycle_no` is the running count of days with a deployment.
    """
    tasks = union_by_name(
        deployments.withColumn("deployed", col("time_task_resolved")),
        pickups.withColumn("picked_up", col("time_task_created")),
    )
    by_vehicle_day = tasks.groupBy(
        "vehicle_id", utc_date("time_task_resolved").alias("day")
    )
    return by_vehicle_day.agg(
        F.max("deployed").alias("deployed"), F.max("picked_up").alias("picked_up")
    ).select(
        "vehicle_id",
        "day",
        "deployed",
        lead("day").over(_vehicle_day_window()).alias("next_day"),
        count("deployed").over(_vehicle_day_window()).alias("cycle_no"),
        F.max("deployed").over(_vehicle_day_window()).alias("last_deployed"),
        F.max("picked_up").over(_vehicle_day_window()).alias("last_picked_up"),
    )


def _assign_rides_to_intervals(rides: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per ride and interval (`spell`) whose current cycle contains it, with its effective `day`.

    Only the last cycle before the ride's start can match, unless its end date is earlier than its start date.
    """
    ride_cols = ("ride_id", "time_ride_start", "time_ride_end", "gross_amount")
    points = union_by_name(
        to_timeline_points(
            rides, "time_ride_start", "ride_id", *ride_cols, precedence=0
        ),
        to_timeline_points(
            intervals.filter(isnotnull("deployed")),
            "deployed",
            lit(""),
            "cycle_no",
            precedence=1,
        ),
    )
    with_last_cycle = (
        build_vehicle_timeline(points)
        .scan(points, last_cycle=latest("cycle_no"))
        .filter(isnotnull("ride_id"))
    )
    end_date = utc_date("time_ride_end")
    cycles = sequence(
        when(end_date < utc_date("time_ride_start"), 1).otherwise(col("last_cycle")),
        "last_cycle",
    )
    candidates = with_last_cycle.select(
        "vehicle_id", *ride_cols, explode(cycles).alias("cycle_no")
    )
    joined = salted_join(
        materialise_if_large(candidates),
        intervals,
        ["vehicle_id", "cycle_no"],
        spread_by="ride_id",
    )
    eligible = joined.filter(
        in_current_cycle() & (isnull("next_day") | (end_date < col("next_day")))
    )
    return eligible.withColumns({"spell": col("day"), "day": greatest("day", end_date)})


def _running_top_k(
    df: DataFrame, keys: Sequence[str], item: Column, output_col: str
) -> DataFrame:
    """For each key and `day` in the input, return an array of the `EVENTS_SHOWN` smallest items up to that day.

    The first slot is a running minimum. The larger item of each comparison is carried over to the next slot, and so on.
    """
    ranked = top_n_per_key(
        df.select(*keys, "day", item.alias("item")),
        [*keys, "day"],
        ["item"],
        EVENTS_SHOWN,
        "rank",
    )
    window = Window.partitionBy(*keys).orderBy("day", desc("rank"))
    slots = [f"place_{i}" for i in range(EVENTS_SHOWN)]
    for slot in slots:
        ranked = ranked.withColumn(
            "holder",
            F.min("item").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        carry = when(
            isnotnull("holder") & isnotnull("item"), greatest("holder", "item")
        )
        ranked = ranked.withColumns({slot: least("holder", "item"), "item": carry})
    return ranked.filter(col("rank") == 1).select(
        "vehicle_id", "day", array_compact(array(*slots)).alias(output_col)
    )
