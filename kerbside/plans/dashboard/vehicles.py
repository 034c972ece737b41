"""Usage and profitability metrics per vehicle and per deployment cycle."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    try_divide,
    unix_date,
    when,
)

from kerbside.functions.amounts import ride_metric_columns, ride_aggregates
from kerbside.functions.times import HOUR, micros_between, utc_date
from kerbside.operators.ranking import top_n_per_key
from kerbside.operators.timeline import cumulative_sum
from kerbside.plans.serving.event_table import (
    build_cycle_timeline,
    is_deployment,
    build_tagged_timeline,
)
from kerbside.plans.serving.recent_events import EVENTS_SHOWN, revenue_order


def compute_vehicle_metrics(
    rides: DataFrame,
    deployments: DataFrame,
    *,
    vehicle_id: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    deployment_id: str | None = None,
) -> DataFrame:
    """Compute counts, revenue, ride time and distance per vehicle, applying the dashboard's optional filters.

    Rides are filtered by start time and deployments by resolution time, from `since` (inclusive) to `until`
    (exclusive). `deployment_id` selects one deployment and its rides. Its vehicle is looked up first, so that
    the vehicle filter can be pushed down to both scans.
    """
    if vehicle_id is None and deployment_id is not None:
        deployment = deployments.filter(col("task_id") == deployment_id).first()
        vehicle_id = deployment.vehicle_id if deployment else ""
    if vehicle_id is not None:
        rides, deployments = (
            df.filter(col("vehicle_id") == vehicle_id) for df in (rides, deployments)
        )
    if deployment_id is None:
        events = build_cycle_timeline(rides, deployments, *ride_metric_columns())
    else:
        events = build_tagged_timeline(
            rides, deployments, *ride_metric_columns()
        ).filter(col("last_deployment_id") == deployment_id)
    if since is not None:
        events = events.filter(col("ts") >= since)
    if until is not None:
        events = events.filter(col("ts") < until)

    n_rides, revenue, ride_hours, distance = ride_aggregates()
    ride_start = when(~is_deployment(), col("ts"))
    return events.groupBy("vehicle_id").agg(
        count_if(is_deployment()).alias("n_deployments"),
        n_rides,
        count_if(~is_deployment() & isnull("gross_amount")).alias("n_unbilled"),
        revenue,
        ride_hours,
        distance,
        try_divide(F.sum("gross_amount").cast("double"), count("gross_amount")).alias(
            "revenue_per_ride"
        ),
        F.min(ride_start).alias("first_ride"),
        F.max(ride_start).alias("last_ride"),
    )


def compute_cycle_metrics(rides: DataFrame, deployments: DataFrame) -> DataFrame:
    """Compute ride totals and time to first ride for each deployment."""
    events = build_tagged_timeline(
        rides,
        deployments,
        *ride_metric_columns(),
        cycle_no=cumulative_sum(when(is_deployment(), 1)),
    )
    deployed_at, first_ride_at = (
        F.min(when(condition, col("ts")))
        for condition in (is_deployment(), ~is_deployment())
    )
    return (
        events.filter(isnotnull("last_deployment_id"))
        .groupBy(col("last_deployment_id").alias("task_id"), "vehicle_id", "cycle_no")
        .agg(
            *ride_aggregates(),
            (micros_between(deployed_at, first_ride_at) / HOUR).alias(
                "hours_to_first_ride"
            ),
        )
    )


def get_top_rides_by_cycle(
    rides: DataFrame, deployments: DataFrame, limit: int = EVENTS_SHOWN
) -> DataFrame:
    """Return the top `limit` rides by revenue for each deployment, using the lookup table's sort order."""
    cycle_rides = (
        build_tagged_timeline(rides, deployments, "gross_amount")
        .filter(~is_deployment() & isnotnull("last_deployment_id"))
        .withColumnsRenamed(
            {
                "last_deployment_id": "task_id",
                "record_id": "ride_id",
                "ts": "time_ride_start",
            }
        )
    )
    top_rides = top_n_per_key(
        cycle_rides, ["vehicle_id", "task_id"], revenue_order(), limit, "revenue_rank"
    )
    return top_rides.select(
        "task_id",
        "revenue_rank",
        "vehicle_id",
        "ride_id",
        "time_ride_start",
        "gross_amount",
    )


def compute_daily_vehicle_metrics(rides: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute totals per vehicle and UTC day with a ride, plus rolling totals over `window_days` calendar days."""
    if window_days < 1:
        raise ValueError(f"window_days must be at least 1, not {window_days}")
    daily_totals = (
        rides.select(
            "vehicle_id",
            utc_date("time_ride_start").alias("ride_date"),
            *ride_metric_columns(),
        )
        .groupBy("vehicle_id", "ride_date")
        .agg(*ride_aggregates())
    )
    # Skew is not a concern here: after aggregation, each vehicle has at most one row per day.
    rolling_window = (
        Window.partitionBy("vehicle_id")
        .orderBy(unix_date("ride_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_totals.withColumns(
        {
            "window_rides": F.sum("n_rides").over(rolling_window),
            "window_revenue": F.sum("revenue").over(rolling_window),
        }
    )
