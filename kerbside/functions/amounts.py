"""Exact arithmetic on monetary amounts, and the ride aggregates shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from kerbside.functions.geo import distance_meters
from kerbside.functions.times import HOUR, ride_micros
from kerbside.schemas import DECIMAL


def amount_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0).cast(DECIMAL))


def total_amount(amount: Column | str = "gross_amount") -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return amount_or_zero(F.sum(amount))


def total(value: Column | str) -> Column:
    """Sum a count or measure, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def ride_metric_columns() -> list[Column]:
    """Return the per-ride columns required by `ride_aggregates`."""
    return [
        col("gross_amount"),
        ride_micros().alias("ride_micros"),
        distance_meters().alias("distance_meters"),
    ]


def ride_aggregates() -> list[Column]:
    """Return aggregates over `ride_metric_columns`. Rows with null metrics, such as deployments, are ignored."""
    return [
        count("ride_micros").alias("n_rides"),
        total_amount().alias("revenue"),
        (total("ride_micros") / HOUR).alias("ride_hours"),
        total("distance_meters").alias("distance_meters"),
    ]
