"""Forecast hourly ride starts per area.

Each forecast is the product of the fleet's ride volume for that day of the week, the area's share of that volume,
and the area's share for that hour of the day. Recent days are weighted more heavily, and the hourly profile of a
low-volume area is shrunk towards the fleet-wide profile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    zeroifnull,
)

from kerbside.functions.geo import grid_cell_index, has_coordinates
from kerbside.functions.times import HOUR
from kerbside.operators.frames import scalar_aggregate
from kerbside.plans.models.holdout import (
    HOLDOUT_DAYS,
    get_holdout_start,
    with_holdout_metrics,
)
from kerbside.sources.scratch import materialise

AREAS_PER_DEGREE = 10
HALF_LIFE_DAYS = 14

# Only areas with at least 1/N of the training rides are forecast, which caps the number of areas at N.
AREA_THRESHOLD_DIVISOR = 1000

# Smoothing strength: an area needs about this many rides before its own hourly profile outweighs the fleet's.
PRIOR_RIDES = 200

_MIN_WEIGHT = 1e-9
_AREA_COLUMNS = ["area_lat", "area_lng"]


def _count_hourly_starts(rides: DataFrame, holdout_start: Column) -> DataFrame:
    """Count rides per area and `hour`, the offset from the start of the holdout week. Training hours are negative."""
    hour = floor(
        (unix_micros("time_ride_start") - unix_micros(holdout_start)) / HOUR
    ).alias("hour")
    area = [
        grid_cell_index(f"start_{axis}", AREAS_PER_DEGREE).alias(f"area_{axis}")
        for axis in ("lat", "lng")
    ]
    return (
        rides.filter(has_coordinates("start_lat", "start_lng"))
        .groupBy(*area, hour)
        .agg(count("*").alias("n"))
    )


def _with_calendar_features(df: DataFrame) -> DataFrame:
    day = floor(col("hour") / 24)
    return df.withColumns(
        {"day": day, "weekday": pmod(day, lit(7)), "hour_of_day": pmod("hour", lit(24))}
    )


def _forecast(training: DataFrame) -> DataFrame:
    """Compute `forecast` and `baseline` for each eligible area and each hour of the following week."""
    n = col("n")
    weight = greatest(F.pow(0.5, -col("day") / HALF_LIFE_DAYS), lit(_MIN_WEIGHT))
    daily_counts = training.groupBy("day", "weekday").agg(F.sum(n).alias("n"))
    daily_rides = (F.sum(n * weight) / F.sum(weight)).alias("daily_rides")
    fleet_stats = scalar_aggregate(
        daily_counts,
        struct(
            F.sum(n).alias("rides"),
            F.sum(n * weight).alias("recent"),
            count("*").alias("days"),
            daily_rides,
        ),
    )
    weekday_means = daily_counts.groupBy("weekday").agg(daily_rides)
    fleet_profile = training.groupBy("hour_of_day").agg(F.sum(n).alias("fleet_at_hour"))

    # Each area's hourly profile is collected into the `rhythm` map, which has at most 24 entries.
    area_profiles = training.groupBy(*_AREA_COLUMNS, "hour_of_day").agg(
        F.sum(n).alias("n"), F.sum(n * weight).alias("recent")
    )
    areas = (
        area_profiles.groupBy(*_AREA_COLUMNS)
        .agg(
            F.sum(n).alias("area_rides"),
            F.sum("recent").alias("area_recent"),
            map_from_entries(collect_list(struct("hour_of_day", "n"))).alias("rhythm"),
        )
        .withColumn("fleet", fleet_stats)
        .filter(col("area_rides") * AREA_THRESHOLD_DIVISOR >= col("fleet.rides"))
    )
    hours = sequence(lit(0).cast("bigint"), lit(HOLDOUT_DAYS * 24 - 1))
    area_hours = _with_calendar_features(areas.withColumn("hour", explode(hours)))
    prior_count = PRIOR_RIDES * zeroifnull("fleet_at_hour") / col("fleet.rides")
    hour_share = (zeroifnull(col("rhythm")[col("hour_of_day")]) + prior_count) / (
        col("area_rides") + PRIOR_RIDES
    )
    area_share = zeroifnull(try_divide("area_recent", "fleet.recent"))
    return (
        area_hours.join(broadcast(weekday_means), "weekday", "left")
        .join(broadcast(fleet_profile), "hour_of_day", "left")
        .select(
            *_AREA_COLUMNS,
            "hour",
            (
                coalesce("daily_rides", "fleet.daily_rides") * area_share * hour_share
            ).alias("forecast"),
            (col("area_rides") / (24 * col("fleet.days"))).alias("baseline"),
        )
    )


def forecast_week(rides: DataFrame) -> DataFrame:
    """Return forecast and actual ride starts for each high-volume area and each hour of the holdout week.

    The RMSE of the forecast and of a baseline (each area's overall hourly mean) are attached as column metadata.
    """
    holdout_start = get_holdout_start(rides)
    starts = materialise(_count_hourly_starts(rides, holdout_start))
    forecast = _forecast(_with_calendar_features(starts.filter(col("hour") < 0)))
    results = materialise(
        forecast.join(starts, [*_AREA_COLUMNS, "hour"], "left").withColumn(
            "actual", zeroifnull("n")
        )
    )

    def compute_rmse(column: str) -> Column:
        return sqrt(avg(F.pow(col(column) - col("actual"), 2)))

    metrics = results.agg(
        compute_rmse("forecast").alias("rmse"),
        compute_rmse("baseline").alias("baseline_rmse"),
    )
    hour_start = timestamp_micros(
        unix_micros(holdout_start) + col("hour") * HOUR
    ).alias("hour_start")
    return with_holdout_metrics(
        results.select(*_AREA_COLUMNS, hour_start, "actual", "forecast"),
        "forecast",
        metrics.first().asDict(),
    )
