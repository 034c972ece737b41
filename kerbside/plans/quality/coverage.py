"""Coverage checks that report which vehicles and rides are excluded from the lookup table, and why."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from kerbside.functions.amounts import amount_or_zero, total_amount
from kerbside.operators.frames import union_by_name
from kerbside.operators.skew import lookup_join
from kerbside.plans.events import last_service
from kerbside.plans.exploration.event_logs import (
    is_after_last_service,
    get_status_markers,
)
from kerbside.plans.serving.recent_events import in_current_cycle

_COUNT_NAMES = {
    "deployments": "n_deployments",
    "pickups": "n_pickups",
    "rides": "n_rides",
    "qr_codes": "n_codes",
}


def find_incomplete_vehicles(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame, qr_codes: DataFrame
) -> DataFrame:
    """Return vehicles missing from any table. Their rides are hidden unless they have a deployment and a pickup."""
    tables = zip(_COUNT_NAMES, (deployments, pickups, rides, qr_codes), strict=True)
    vehicles = (
        union_by_name(*(df.withColumn("source", lit(table)) for table, df in tables))
        .groupBy("vehicle_id")
        .agg(
            *(
                count_if(col("source") == table).alias(count_column)
                for table, count_column in _COUNT_NAMES.items()
            ),
            F.sum("gross_amount").alias("revenue"),
        )
    )
    missing_from = {
        table: col(count_column) == 0 for table, count_column in _COUNT_NAMES.items()
    }
    has_hidden_rides = ~missing_from["rides"] & (
        missing_from["deployments"] | missing_from["pickups"]
    )
    return vehicles.select(
        "vehicle_id",
        *_COUNT_NAMES.values(),
        concat_ws(
            ",",
            *(when(is_missing, table) for table, is_missing in missing_from.items()),
        ).alias("missing"),
        has_hidden_rides.alias("rides_hidden"),
        amount_or_zero(when(has_hidden_rides, col("revenue"))).alias("hidden_revenue"),
    ).filter(col("missing") != "")


def summarise_ride_categories(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Aggregate all rides by why the current cycle includes or excludes them, with a violation count per category.

    A ride is a violation if it starts after its vehicle's `first_mark` status marker, so rides need no sorting.
    """
    service_columns = ["vehicle_id", "last_deployed", "last_picked_up"]
    service_times = last_service(deployments, pickups).select(*service_columns)
    vehicles = (
        lookup_join(
            get_status_markers(deployments, pickups),
            service_times,
            "vehicle_id",
            spread_by="record_id",
        )
        .groupBy(*service_columns)
        .agg(F.min(when(is_after_last_service("ts"), col("ts"))).alias("first_mark"))
    )
    ride_start = col("time_ride_start")
    category = (
        when(isnull("last_deployed"), "no_deployment")
        .when(isnull("last_picked_up"), "no_pickup")
        .when(ride_start <= col("last_deployed"), "older_cycle")
        .when(in_current_cycle(), "current")
        .otherwise("after_pickup")
    )
    return (
        lookup_join(rides, vehicles, "vehicle_id", "left", spread_by="ride_id")
        .groupBy(category.alias("category"))
        .agg(
            count("*").alias("n_rides"),
            count_distinct("vehicle_id").alias("n_vehicles"),
            count_if(isnull("gross_amount")).alias("n_unbilled"),
            total_amount().alias("revenue"),
            count_if(ride_start > col("first_mark")).alias("n_offending"),
        )
    )
