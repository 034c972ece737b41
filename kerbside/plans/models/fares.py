"""Fit fleet-wide and per-area tariffs, and impute missing ride amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    covar_pop,
    isnotnull,
    isnull,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from kerbside.functions.decimals import to_double
from kerbside.functions.geo import degree_cell_id
from kerbside.functions.times import ride_minutes
from kerbside.operators.frames import explode_variants
from kerbside.operators.quantiles import quantile, rank_distinct_values
from kerbside.operators.sizing import materialise_if_large
from kerbside.plans.exploration.ride_statistics import filter_plausible_distance
from kerbside.plans.models.holdout import get_holdout_start, with_holdout_metrics
from kerbside.sources.scratch import materialise

MAX_FITTED_MINUTES = 1440
MAX_METERED_MINUTES = 240
MIN_RIDES_PER_TARIFF = 30

# Two columns are treated as collinear when their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12
_SCOPE_COLUMNS = ["duration_class", "area"]


def _variance(column: str) -> Column:
    """Return the population variance.

    Constant columns return exactly 0, avoiding the rounding error from merging partial aggregates.
    """
    return when(F.min(column) < F.max(column), var_pop(column)).otherwise(0.0)


def fit_least_squares_tariff(rides: DataFrame) -> DataFrame:
    """Fit a base fee and per-minute and per-kilometre rates to plausible billed rides, returning a single row.

    The normal equations are solved from covariances, which need one scan and no shuffle of the rides. If the
    solution is not unique, all columns except `n_rides` are null.
    """
    billed = rides.filter(
        isnotnull("gross_amount") & ride_minutes().between(0, MAX_FITTED_MINUTES)
    )
    # Notation: y = amount, m = minutes, k = kilometres. Two-letter names are covariances.
    training = (
        filter_plausible_distance(billed)
        .select(to_double("gross_amount"), ride_minutes(), "kms")
        .toDF("y", "m", "k")
    )
    moments = training.agg(
        count("*").alias("n_rides"),
        *(avg(name).alias(name) for name in "ymk"),
        *(_variance(name).alias(name * 2) for name in "mky"),
        *(covar_pop(*pair).alias(pair) for pair in ("mk", "my", "ky")),
    )
    y, m, k, mm, kk, yy, mk, my, ky = map(col, moments.columns[1:])
    determinant = when(
        mm * kk - mk * mk > _COLLINEARITY_TOLERANCE * mm * kk, mm * kk - mk * mk
    )
    per_minute = try_divide(my * kk - ky * mk, determinant)
    per_km = try_divide(ky * mm - my * mk, determinant)
    residual_variance = F.abs(yy - per_minute * my - per_km * ky)
    return moments.select(
        "n_rides",
        (y - per_minute * m - per_km * k).alias("base_fee"),
        per_minute.alias("per_minute"),
        per_km.alias("per_km"),
        sqrt(residual_variance).alias("rmse"),
        (1 - try_divide(residual_variance, yy)).alias("r_squared"),
    )


def with_tariff_scope(rides: DataFrame) -> DataFrame:
    """Add `minutes` and the tariff join keys, `duration_class` and `area`."""
    minutes = ride_minutes()
    duration_class = when(minutes <= 0, "unknown").when(
        minutes <= MAX_METERED_MINUTES, "metered"
    )
    area = coalesce(
        degree_cell_id("start_lat", "start_lng"), degree_cell_id("end_lat", "end_lng")
    )
    return rides.withColumns(
        {
            "minutes": minutes,
            "duration_class": duration_class.otherwise("overlong"),
            "area": area,
        }
    )


def fit_tariffs(rides: DataFrame) -> DataFrame:
    """Fit `base_fee` and `per_minute` for each scope with enough billed rides. Expects `with_tariff_scope` output.

    A null area denotes a fleet-wide tariff, and the row with a null duration class holds the overall median.
    Each regression is fitted to the median amount per one-minute bucket, making it robust to refunds and free
    rides. Unmetered rides (non-positive or implausibly long duration) use their median amount as a flat fare.
    """
    minute = (
        when(col("duration_class") == "metered", ceil("minutes") - 0.5)
        .otherwise(0.0)
        .alias("minute")
    )
    billed = rides.filter(isnotnull("gross_amount"))
    counts = materialise_if_large(
        billed.groupBy(*_SCOPE_COLUMNS, minute, "gross_amount").count()
    )
    scopes = explode_variants(
        counts,
        [col("gross_amount").cast("double"), "count"],
        {
            "duration_class": "duration_class",
            "area": "area",
            "minute": "minute",
            "used": isnotnull("area"),
        },
        {
            "duration_class": "duration_class",
            "area": lit(None),
            "minute": "minute",
            "used": lit(True),
        },
        {
            "duration_class": lit(None),
            "area": lit(None),
            "minute": lit(0.0),
            "used": lit(True),
        },
    )
    medians = (
        rank_distinct_values(
            scopes.filter("used"),
            [*_SCOPE_COLUMNS, "minute"],
            "gross_amount",
            weight="count",
        )
        .groupBy(*_SCOPE_COLUMNS, "minute")
        .agg(F.max("n_total").alias("n"), quantile("gross_amount", 0.5).alias("median"))
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("n") * value) / F.sum("n")

    x, y = col("minute"), col("median")
    covariance = weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)
    variance = weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x)
    slope = when(count("*") > 1, covariance / variance).otherwise(0.0)
    tariffs = medians.groupBy(*_SCOPE_COLUMNS).agg(
        F.sum("n").alias("n_rides"),
        (weighted_mean(y) - slope * weighted_mean(x)).alias("base_fee"),
        slope.alias("per_minute"),
    )
    return tariffs.filter(isnull("area") | (col("n_rides") >= MIN_RIDES_PER_TARIFF))


def with_tariff_price(rides: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add the `predicted` fare from the most specific tariff, and `median_amount`, to `with_tariff_scope` output.

    The materialised `tariffs` have at most three rows per one-degree grid cell, which bounds the broadcast size.
    """
    fleet_tariffs = {
        row.duration_class: row for row in tariffs.filter(isnull("area")).collect()
    }
    fallback_tariff = fleet_tariffs.pop(None, None)
    median = lit(fallback_tariff and fallback_tariff.base_fee).cast("double")
    minutes = col("minutes")
    fleet_prices = [
        when(
            col("duration_class") == duration_class,
            tariff.base_fee + tariff.per_minute * minutes,
        )
        for duration_class, tariff in fleet_tariffs.items()
    ]
    predicted = coalesce(
        col("base_fee") + col("per_minute") * minutes, *fleet_prices, median
    )
    priced = rides.join(broadcast(tariffs), _SCOPE_COLUMNS, "left")
    return priced.select(
        *rides.columns, predicted.alias("predicted"), median.alias("median_amount")
    )


def impute_amounts(rides: DataFrame) -> DataFrame:
    """Return a `predicted` fare for every ride that has a missing amount or falls in the holdout week.

    The holdout MAE of the model and of a baseline that always predicts the median are attached as column metadata.
    """
    rides = with_tariff_scope(rides).withColumn(
        "held_out", col("time_ride_start") >= get_holdout_start(rides)
    )
    tariffs = materialise(fit_tariffs(rides.filter(~col("held_out"))))
    priced = with_tariff_price(
        rides.filter(col("held_out") | isnull("gross_amount")), tariffs
    )
    amount = to_double("gross_amount")
    metrics = priced.filter("held_out").agg(
        avg(F.abs(amount - col("predicted"))).alias("mean_absolute_error"),
        avg(F.abs(amount - col("median_amount"))).alias("baseline_mean_absolute_error"),
    )
    results = priced.select("ride_id", "held_out", "gross_amount", "predicted")
    return with_holdout_metrics(results, "predicted", metrics.first().asDict())
