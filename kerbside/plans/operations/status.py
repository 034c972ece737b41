"""Service status over time. A vehicle's status is the name of its latest service event."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from kerbside.functions.amounts import total
from kerbside.functions.times import (
    HOUR,
    MINUTE,
    truncate_timestamp,
    micros_between,
    utc_date,
)
from kerbside.operators.frames import explode_variants, union_by_name
from kerbside.operators.quantiles import mean_value, quantile, rank_distinct_values
from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.timeline import Timeline, previous
from kerbside.plans.events import (
    EVENTS,
    event_name,
    to_ride_points,
    service_events,
    build_vehicle_timeline,
)

_STATUS_COUNTS = {
    "n_awaiting_pickup": "pickup_start",
    "n_collected": "pickup_end",
    "n_deploying": "deploy_start",
    "n_on_street": "deploy_end",
}


def _get_status_changes(events: DataFrame) -> DataFrame:
    """Return one row per change in a vehicle's `status`, which is an index into `EVENTS`."""
    statuses = events.groupBy("vehicle_id", "ts").agg(
        F.max("precedence").alias("status")
    )
    with_previous = Timeline(events, ["vehicle_id"], ["ts"]).scan(
        statuses, before=previous("status")
    )
    return with_previous.filter(~col("status").eqNullSafe(col("before")))


def build_status_periods(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Build each vehicle's contiguous status periods, one per status change, and count the rides started in each."""
    events = service_events(deployments, pickups)
    changes = materialise_if_large(
        _get_status_changes(events).select("vehicle_id", "ts", "status")
    )
    points = union_by_name(
        changes.withColumn("precedence", lit(0)), to_ride_points(rides, precedence=1)
    )
    is_change = isnotnull("status")
    new_period = when(is_change, struct("ts", "status"))
    # Each point updates the period opened before it: a ride adds to its count, and a status change sets its end time.
    period_updates = explode_variants(
        build_vehicle_timeline(points).scan(points, before=previous(new_period)),
        ["vehicle_id"],
        {"stretch": "before", "ends": when(is_change, col("ts")), "ridden": ~is_change},
        {"stretch": new_period, "ends": lit(None), "ridden": lit(False)},
    )
    return (
        period_updates.filter(isnotnull("stretch"))
        .groupBy("vehicle_id", col("stretch.ts").alias("valid_from"))
        .agg(
            F.max("ends").alias("valid_to"),
            event_name(F.max("stretch.status")).alias("status"),
            count_if("ridden").alias("n_rides"),
        )
    )


def compute_hourly_status_counts(
    deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Count the vehicles in each status at the end of every UTC hour that has a service event.

    To avoid generating a row per vehicle per hour, each change decrements the old status count and increments
    the new one. The counts are the cumulative sums of those deltas.
    """
    # Pack time and status into one integer so that a plain max selects the last event of each hour.
    packed = pmod(unix_micros("ts"), lit(HOUR)) * len(EVENTS) + col("precedence")
    hourly_status = (
        service_events(deployments, pickups)
        .groupBy("vehicle_id", truncate_timestamp("ts", HOUR).alias("hour_start"))
        .agg(pmod(F.max(packed), lit(len(EVENTS))).alias("status"))
    )
    # In both windows, a partition holds at most one row per calendar hour.
    changes = hourly_status.withColumn(
        "before",
        lag("status").over(Window.partitionBy("vehicle_id").orderBy("hour_start")),
    )

    def compute_delta(event: str) -> Column:
        return count_if(col("status") == EVENTS.index(event)) - count_if(
            col("before") == EVENTS.index(event)
        )

    deltas = changes.groupBy("hour_start").agg(
        *(compute_delta(event).alias(name) for name, event in _STATUS_COUNTS.items())
    )
    cumulative_window = Window.orderBy("hour_start")
    return deltas.select(
        "hour_start",
        *(F.sum(name).over(cumulative_window).alias(name) for name in _STATUS_COUNTS)
    )


def compute_resolution_times(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Summarise task durations by feed and UTC creation date. Negative durations contribute only to the counts."""
    tasks = union_by_name(
        deployments.withColumn("feed", lit("deployment")),
        pickups.withColumn("feed", lit("pickup")),
    )
    minutes = micros_between("time_task_created", "time_task_resolved") / MINUTE
    durations = tasks.select(
        "feed",
        utc_date("time_task_created").alias("created_date"),
        when(minutes >= 0, minutes).alias("minutes"),
    )
    group_keys = ["feed", "created_date"]
    return (
        rank_distinct_values(durations, group_keys, "minutes")
        .groupBy(*group_keys)
        .agg(
            F.sum("n_at").alias("n_tasks"),
            total(when(isnull("minutes"), col("n_at"))).alias("n_negative"),
            mean_value().alias("mean_minutes"),
            quantile("minutes", 0.5).alias("p50_minutes"),
            quantile("minutes", 0.9).alias("p90_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )
