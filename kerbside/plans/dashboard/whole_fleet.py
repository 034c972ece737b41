"""Fleet-wide metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    floor,
    lit,
    try_divide,
    weekday,
)

from kerbside.functions.amounts import total_amount
from kerbside.functions.decimals import negated
from kerbside.functions.times import utc_date
from kerbside.operators.frames import union_by_name
from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.skew import lookup_join, salted_join
from kerbside.operators.timeline import Timeline, partition_sum, cumulative_sum
from kerbside.schemas import DEPLOYMENTS, PICKUPS, RIDES


def compute_daily_fleet_metrics(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Aggregate rides, service tasks, revenue, active vehicles and new vehicles for every UTC day with a record."""
    records = union_by_name(
        *(
            df.withColumns(
                {"fleet_date": utc_date(table.event_time), "source": lit(table.name)}
            )
            for table, df in (
                (RIDES, rides),
                (DEPLOYMENTS, deployments),
                (PICKUPS, pickups),
            )
        )
    )
    source = col("source")
    vehicle_days = records.groupBy("vehicle_id", "fleet_date").agg(
        *(
            count_if(source == table.name).alias(f"n_{table.name}")
            for table in (RIDES, DEPLOYMENTS, PICKUPS)
        ),
        count("gross_amount").alias("n_billed"),
        F.sum("gross_amount").alias("revenue"),
    )
    # Skew is not a concern here: after aggregation, each vehicle has at most one row per day.
    is_first_day = col("fleet_date") == F.min("fleet_date").over(
        Window.partitionBy("vehicle_id")
    )
    return (
        vehicle_days.withColumn("is_first_day", is_first_day)
        .groupBy("fleet_date")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("n_rides", "n_deployments", "n_pickups")
            ),
            count_if(col("n_rides") > 0).alias("n_active_vehicles"),
            F.sum(col("n_rides") - col("n_billed")).alias("n_unbilled"),
            total_amount("revenue").alias("revenue"),
            count_if("is_first_day").alias("n_new_vehicles"),
        )
    )


def rank_vehicles_by_revenue(rides: DataFrame) -> DataFrame:
    """Rank vehicles by descending revenue, with cumulative revenue and cumulative share including ties.

    Ties share a rank. Cumulative sums are computed over distinct revenue values, in slices, so no single task
    has to process the whole fleet or a large group of vehicles with equal revenue.
    """
    vehicles = materialise_if_large(
        rides.groupBy("vehicle_id").agg(
            count("*").alias("n_rides"), total_amount().alias("revenue")
        )
    )
    revenue_groups = vehicles.groupBy("revenue").agg(
        count("*").alias("n_tied"), F.sum("revenue").alias("earned")
    )
    cumulative_totals = Timeline(vehicles, [], [negated("revenue")]).scan(
        revenue_groups,
        n_through=cumulative_sum("n_tied"),
        cumulative_revenue=cumulative_sum("earned"),
        total=partition_sum("earned"),
    )
    return salted_join(
        vehicles, cumulative_totals, "revenue", spread_by="vehicle_id"
    ).select(
        *vehicles.columns,
        (col("n_through") - col("n_tied") + 1).alias("revenue_rank"),
        "cumulative_revenue",
        try_divide(col("cumulative_revenue").cast("double"), "total").alias(
            "cumulative_share"
        ),
    )


def compute_cohort_metrics(deployments: DataFrame, rides: DataFrame) -> DataFrame:
    """Compute active vehicles and revenue by cohort (week of first deployment) and cohort age in weeks.

    Weeks begin on Monday. Rides before their vehicle's first deployment are excluded.
    """
    first_deployment_date = utc_date("entered")
    first_deployments = deployments.groupBy("vehicle_id").agg(
        F.min("time_task_resolved").alias("entered")
    )
    vehicles = materialise_if_large(
        first_deployments.withColumn(
            "cohort_week",
            date_sub(first_deployment_date, weekday(first_deployment_date)),
        )
    )
    age_weeks = floor(datediff(utc_date("time_ride_start"), "cohort_week") / 7).cast(
        "int"
    )
    weekly_totals = (
        lookup_join(rides, vehicles, "vehicle_id", spread_by="ride_id")
        .filter(col("time_ride_start") >= col("entered"))
        .groupBy("cohort_week", age_weeks.alias("age_weeks"))
        .agg(
            count_distinct("vehicle_id").alias("n_active"),
            count("*").alias("n_rides"),
            total_amount().alias("revenue"),
        )
    )
    # Window partitions stay small: each cohort has at most one row per calendar week.
    with_cohort_size = weekly_totals.join(
        vehicles.groupBy("cohort_week").agg(count("*").alias("cohort_size")),
        "cohort_week",
    )
    cumulative_revenue = (
        F.sum("revenue")
        .over(Window.partitionBy("cohort_week").orderBy("age_weeks"))
        .cast("double")
    )
    return with_cohort_size.select(
        "cohort_week",
        "age_weeks",
        "cohort_size",
        "n_active",
        (col("n_active") / col("cohort_size")).alias("active_share"),
        "n_rides",
        "revenue",
        (cumulative_revenue / col("cohort_size")).alias("earned_per_vehicle"),
    )
