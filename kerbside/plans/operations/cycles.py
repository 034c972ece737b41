"""Deployment cycles: the interval from a vehicle's deployment to its next service task.

Deployments take effect at resolution time and pickups at creation time. On timestamp ties, deployments sort first.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from kerbside.functions.amounts import total, total_amount
from kerbside.functions.times import HOUR, micros_between, ride_micros, utc_date
from kerbside.operators.frames import union_by_name
from kerbside.operators.ranking import first_per_key
from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.skew import lookup_join
from kerbside.operators.timeline import WindowColumn, lead_value, latest, previous
from kerbside.plans.events import (
    to_deployment_points,
    last_service,
    to_pickup_points,
    to_timeline_points,
    to_ride_points,
    build_vehicle_timeline,
)

# Days with fewer rides than the peak daily count divided by this value are assumed to contain only misdated rides.
OUTLIER_DAY_THRESHOLD_DIVISOR = 100


def _union_tasks(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    return union_by_name(
        to_deployment_points(
            deployments, lit("deployment").alias("feed"), precedence=0
        ),
        to_pickup_points(pickups, lit("pickup").alias("feed"), precedence=1),
    )


def build_deployment_cycles(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Pair each deployment with the task ending it: a `pickup`, another deployment (`redeployed`) or none (`open`)."""
    tasks = _union_tasks(deployments, pickups)
    with_next = build_vehicle_timeline(tasks).scan(
        tasks, next=lead_value(struct("feed", "record_id", "ts"))
    )
    end_reason = (
        when(isnull("next"), "open")
        .when(col("next.feed") == "pickup", "pickup")
        .otherwise("redeployed")
    )
    return with_next.filter(col("feed") == "deployment").select(
        col("record_id").alias("task_id"),
        "vehicle_id",
        col("ts").alias("cycle_start"),
        end_reason.alias("end_reason"),
        col("next.record_id").alias("end_task_id"),
        col("next.ts").alias("cycle_end"),
        (micros_between("ts", "next.ts") / HOUR).alias("street_hours"),
    )


def find_sequence_gaps(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Return tasks of the same type as the vehicle's previous task, with the likely cause."""
    tasks = _union_tasks(deployments, pickups)
    with_previous = build_vehicle_timeline(tasks).scan(
        tasks, before=previous(struct("feed", "record_id", "ts"))
    )
    finding = (
        when(col("ts") == col("before.ts"), "entered_twice")
        .when(col("feed") == "deployment", "missing_pickup")
        .otherwise("missing_deployment")
    )
    return with_previous.filter(col("feed") == col("before.feed")).select(
        "feed",
        col("record_id").alias("task_id"),
        "vehicle_id",
        "ts",
        col("before.record_id").alias("previous_task_id"),
        col("before.ts").alias("previous_ts"),
        finding.alias("finding"),
    )


def utilisation(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Compute each vehicle's ride time and revenue relative to its deployed time, over cycles closed by a pickup."""
    closed_cycles = build_deployment_cycles(deployments, pickups).filter(
        col("end_reason") == "pickup"
    )
    cycle_points = to_timeline_points(
        closed_cycles,
        "cycle_start",
        "task_id",
        "cycle_end",
        "street_hours",
        precedence=1,
    )
    ride_points = to_ride_points(
        rides, "gross_amount", ride_micros().alias("ride_micros"), precedence=0
    )
    points = union_by_name(ride_points, materialise_if_large(cycle_points))
    is_cycle = isnotnull("cycle_end")
    totals = (
        build_vehicle_timeline(points)
        .scan(points, on_street_until=latest("cycle_end"))
        .filter(is_cycle | (col("ts") < col("on_street_until")))
        .groupBy("vehicle_id")
        .agg(
            count_if(is_cycle).alias("n_cycles"),
            F.sum("street_hours").alias("street_hours"),
            count_if(~is_cycle).alias("n_rides"),
            (total("ride_micros") / HOUR).alias("ride_hours"),
            total_amount().alias("revenue"),
        )
    )
    return totals.withColumns(
        {
            "utilisation": try_divide("ride_hours", "street_hours"),
            "revenue_per_day": try_divide(
                24 * col("revenue").cast("double"), "street_hours"
            ),
        }
    )


def with_service_state(
    deployments: DataFrame,
    pickups: DataFrame,
    rides: DataFrame,
    *columns: Column | str,
    **window_columns: WindowColumn
) -> DataFrame:
    """Return each ride with its `columns`, any extra `window_columns` and the vehicle's service state at ride start.

    `last_deployed` is strictly before the start and `last_picked_up` at or before it. `reason` says why the
    vehicle was out of service (`not_deployed` or `picked_up`) and is null for rides within a cycle.
    """
    points = union_by_name(
        to_pickup_points(pickups, precedence=0),
        to_ride_points(rides, *columns, precedence=1),
        to_deployment_points(deployments, precedence=2),
    )
    precedence, ts = col("precedence"), col("ts")
    with_state = build_vehicle_timeline(points).scan(
        points,
        last_picked_up=latest(when(precedence == 0, ts)),
        last_deployed=latest(when(precedence == 2, ts)),
        **window_columns
    )
    reason = when(isnull("last_deployed"), "not_deployed").when(
        col("last_picked_up") >= col("last_deployed"), "picked_up"
    )
    rides_with_state = with_state.filter(precedence == 1).withColumnsRenamed(
        {"record_id": "ride_id", "ts": "time_ride_start"}
    )
    return rides_with_state.withColumn("reason", reason).drop("precedence")


def find_rides_outside_cycles(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Return rides that started while their vehicle was not deployed."""
    out_of_cycle_rides = with_service_state(
        deployments, pickups, rides, "gross_amount"
    ).filter(isnotnull("reason"))
    return out_of_cycle_rides.select(
        "ride_id",
        "vehicle_id",
        "time_ride_start",
        "gross_amount",
        "reason",
        "last_deployed",
        "last_picked_up",
    )


def get_latest_activity_time(rides: DataFrame) -> Column:
    """Return the latest ride start time, excluding low-volume outlier days caused by future-dated rides."""
    daily_stats = rides.groupBy(utc_date("time_ride_start")).agg(
        count("*"), unix_micros(F.max("time_ride_start"))
    )
    # Safe to collect: there is only one row per calendar day.
    daily_rows = [
        (n_rides, last_start) for _, n_rides, last_start in daily_stats.collect()
    ]
    peak_count = max(daily_rows, default=(0,))[0]
    latest_micros = max(
        (
            last_start
            for n_rides, last_start in daily_rows
            if n_rides * OUTLIER_DAY_THRESHOLD_DIVISOR >= peak_count
        ),
        default=None,
    )
    return timestamp_micros(lit(latest_micros).cast("bigint"))


def find_idle_vehicles(
    deployments: DataFrame,
    pickups: DataFrame,
    rides: DataFrame,
    min_hours: float,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return on-street vehicles with no deployment or ride in the `min_hours` before `as_of`.

    They may be broken, hidden or out of charge. `as_of` defaults to `get_latest_activity_time`; tasks and rides
    starting after it are ignored. The position comes from the last ride to end, if it ended after the deployment.
    """
    cutoff = get_latest_activity_time(rides) if as_of is None else lit(as_of)
    latest_tasks = last_service(
        deployments.filter(col("time_task_resolved") <= cutoff),
        pickups.filter(col("time_task_created") <= cutoff),
    )
    on_street = materialise_if_large(
        latest_tasks.filter(
            isnotnull("last_deployed") & coalesce("cycle_open", lit(True))
        )
    )
    matched_rides = lookup_join(
        rides.filter(col("time_ride_start") <= cutoff),
        on_street,
        "vehicle_id",
        spread_by="ride_id",
    )
    activity = union_by_name(
        on_street.withColumn("idle_since", col("last_deployed")),
        matched_rides.withColumn(
            "idle_since", greatest("time_ride_start", "time_ride_end")
        ),
    )
    latest_activity = first_per_key(
        activity, ["vehicle_id"], [desc("idle_since"), desc_nulls_first("ride_id")]
    )
    return latest_activity.select(
        "vehicle_id",
        "deployment_id",
        "idle_since",
        (micros_between("idle_since", cutoff) / HOUR).alias("idle_hours"),
        col("end_lat").alias("last_lat"),
        col("end_lng").alias("last_lng"),
    ).filter(col("idle_hours") >= min_hours)
