"""Approximate distinct counts, quantiles and hot keys using mergeable sketches. Only the sketches are shuffled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
)

from kerbside.functions.amounts import total
from kerbside.functions.geo import distance_km
from kerbside.functions.times import ride_minutes, utc_date
from kerbside.operators.frames import explode_variants, scalar_aggregate
from kerbside.operators.sizing import merge_group
from kerbside.sources.scratch import materialise

# 2^14 entries keep the standard error below 1% for both theta and HyperLogLog sketches.
SKETCH_SIZE_LOG2 = 14
QUANTILE_PROBABILITIES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
QUANTILE_RANK_ERROR = 0.001

_BUCKETS_PER_HOT_KEY = 16
_SECOND_LEVEL_GROUPS = 64


def column_cardinalities(rows: DataFrame) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count of each column in a single scan.

    A theta sketch retains the smallest hashes, so its estimate does not depend on row order. Per-task sketches
    are merged with a three-level tree aggregation.
    """
    column_names = rows.columns
    sketch_aggs, merge_aggs, column_stats = [], [], []
    for name in column_names:
        count_col = f"{name}_count"
        hashed = when(isnotnull(name), xxhash64(name))
        sketch_aggs += [
            count(name).alias(count_col),
            theta_sketch_agg(hashed, SKETCH_SIZE_LOG2).alias(name),
        ]
        merge_aggs += [
            total(count_col).alias(count_col),
            theta_union_agg(name, SKETCH_SIZE_LOG2).alias(name),
        ]
        approx_distinct = least(theta_sketch_estimate(name), count_col)
        column_stats.append(
            {
                "column_name": lit(name),
                "n_non_null": count_col,
                "approx_distinct": approx_distinct,
            }
        )
    first_level_df = (
        rows.select("*", merge_group(rows)).groupBy("merge_group").agg(*sketch_aggs)
    )
    second_level_df = first_level_df.groupBy(
        col("merge_group") % _SECOND_LEVEL_GROUPS
    ).agg(*merge_aggs)
    return explode_variants(second_level_df.agg(*merge_aggs), [], *column_stats)


def estimate_daily_quantiles(rides: DataFrame) -> DataFrame:
    """Estimate quantiles of ride amount, distance (km) and duration (minutes) per UTC day."""
    unpivoted_df = explode_variants(
        rides,
        [utc_date("time_ride_start").alias("ride_date")],
        {"measure": lit("gross_amount"), "value": col("gross_amount").cast("double")},
        {"measure": lit("kms"), "value": distance_km()},
        {"measure": lit("minutes"), "value": ride_minutes()},
    )
    quantiles = percentile_approx(
        "value", list(QUANTILE_PROBABILITIES.values()), int(1 / QUANTILE_RANK_ERROR)
    )
    return (
        unpivoted_df.filter(isnotnull("value"))
        .groupBy("ride_date", "measure")
        .agg(
            count("*").alias("n"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(QUANTILE_PROBABILITIES)
            ),
        )
    )


def daily_vehicle_sketches(rides: DataFrame) -> DataFrame:
    """Return the ride count and a HyperLogLog sketch of vehicle IDs (at most 16 kB) per UTC day."""
    return rides.groupBy(utc_date("time_ride_start").alias("ride_date")).agg(
        count("*").alias("n_rides"),
        hll_sketch_agg(xxhash64("vehicle_id"), SKETCH_SIZE_LOG2).alias("vehicles"),
    )


def estimate_active_vehicles(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily, rolling and cumulative active vehicle counts using only `daily_vehicle_sketches` output."""
    date_window = Window.orderBy(unix_date("ride_date"))
    windows = {
        "active_week": date_window.rangeBetween(1 - window_days, 0),
        "active_to_date": date_window,
    }
    return sketches.select(
        "ride_date",
        "n_rides",
        hll_sketch_estimate("vehicles").alias("active_day"),
        *(
            hll_sketch_estimate(hll_union_agg("vehicles").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )


def find_hot_lookup_keys(request_log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all keys with at least `min_share` of requests. Keys with less than half that share are never returned.

    Deduplicating the log would require a full shuffle. Instead, keys are hashed into a few thousand buckets
    and distinct requests are estimated per bucket. A hot key makes its bucket hot too, so only the requests
    in hot buckets are shuffled and counted exactly.
    """
    n_buckets = int(_BUCKETS_PER_HOT_KEY / min_share)
    requests = request_log.filter(isnotnull("lookup")).withColumn(
        "bucket", pmod(xxhash64("lookup"), lit(n_buckets))
    )
    bucket_counts = materialise(
        requests.groupBy("bucket").agg(
            approx_count_distinct("request_id", 0.05).alias("load")
        )
    )
    threshold = scalar_aggregate(bucket_counts, F.sum("load")) * min_share
    # Allow a margin of ten standard errors on the bucket estimate, plus two requests for very small logs.
    hot_buckets = bucket_counts.filter(col("load") + 2 >= threshold / 2).select(
        "bucket"
    )
    candidates = requests.join(broadcast(hot_buckets), "bucket", "left_semi")
    key_counts = candidates.groupBy("lookup").agg(
        count_distinct("request_id").alias("approx_requests")
    )
    return key_counts.filter(col("approx_requests") >= threshold * 0.75)
