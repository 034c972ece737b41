"""Summary statistics and correlations for ride distance, duration and price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from kerbside.functions.amounts import total
from kerbside.functions.decimals import to_double
from kerbside.functions.geo import MAX_PLAUSIBLE_KM, distance_km, distance_meters
from kerbside.functions.times import ride_clock_minutes, ride_hours
from kerbside.operators.frames import (
    with_columns_no_pushdown,
    explode_variants,
    create_local_dataframe,
    union_by_name,
)
from kerbside.operators.quantiles import centred_rank, rank_distinct_values
from kerbside.operators.skew import salted_join
from kerbside.operators.summaries import describe_columns
from kerbside.schemas import COORDINATES
from kerbside.sources.scratch import materialise


def measures(rides: DataFrame) -> DataFrame:
    """Return each ride's distance and duration using both the reporting and exploration (`kms`, `mins`) definitions."""
    return rides.select(
        "ride_id",
        distance_meters().alias("distance_meters"),
        distance_km().alias("kms"),
        ride_hours().alias("duration_hours"),
        ride_clock_minutes().alias("mins"),
    )


def describe_rides(rides: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each coordinate, the amount, `kms` and `mins`."""
    numeric_cols = [
        to_double(name).alias(name) for name in (*COORDINATES, "gross_amount")
    ]
    numeric_df = rides.select(*numeric_cols, ride_clock_minutes().alias("mins"))
    return describe_columns(numeric_df.withColumn("kms", distance_km(*COORDINATES)))


def filter_plausible_distance(rides: DataFrame) -> DataFrame:
    """Add the distance as `kms` and keep rides where it is non-null and below `MAX_PLAUSIBLE_KM`."""
    return with_columns_no_pushdown(rides, kms=distance_km()).filter(
        col("kms") < MAX_PLAUSIBLE_KM
    )


def get_price_points(rides: DataFrame) -> DataFrame:
    """Return the amount, distance and duration of rides that pass `filter_plausible_distance`."""
    return filter_plausible_distance(rides).select(
        "ride_id", "gross_amount", "kms", ride_clock_minutes().alias("mins")
    )


def _correlation(
    co_moment: Column, left_moment: Column, right_moment: Column
) -> Column:
    return try_divide(
        F.sum(co_moment), sqrt(F.sum(left_moment)) * sqrt(F.sum(right_moment))
    )


def compute_price_correlations(rides: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of amount with `kms` and `mins` for billed `get_price_points` rows.

    Rides are scanned once and pre-aggregated by amount and measure level (whole metres or whole seconds).
    Ranks are exact over these groups, and each group retains the mean and variance needed for Pearson correlation.
    """
    billed_rides = get_price_points(rides.filter(isnotnull("gross_amount")))
    unpivoted_df = explode_variants(
        billed_rides,
        ["gross_amount"],
        {
            "measure": lit("kms"),
            "value": "kms",
            "level": floor(col("kms") * 1000 + 0.5).cast("double"),
        },
        {"measure": lit("mins"), "value": "mins", "level": "mins"},
    )
    group_stats = materialise(
        unpivoted_df.groupBy("measure", "level", "gross_amount").agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    n = col("n")
    level_ranks = rank_distinct_values(
        group_stats,
        ["measure"],
        "level",
        F.sum(n * col("mean")).alias("sum"),
        weight="n",
    ).select(
        "measure",
        "level",
        centred_rank().alias("level_rank"),
        # Window partitions stay small: each measure has at most 86,400 levels.
        (F.sum("sum").over(Window.partitionBy("measure")) / col("n_total")).alias(
            "mean_value"
        ),
    )
    amount_ranks = rank_distinct_values(
        group_stats, ["measure"], "gross_amount", weight="n"
    ).select(
        "measure",
        "gross_amount",
        centred_rank().alias("amount_rank"),
        (
            col("gross_amount").cast("double") - col("value_total") / col("n_total")
        ).alias("amount_offset"),
    )
    ranked_df = salted_join(
        group_stats, amount_ranks, ["measure", "gross_amount"], spread_by="level"
    )
    ranked_df = ranked_df.join(broadcast(level_ranks), ["measure", "level"])

    dx = col("mean") - col("mean_value")
    dy = col("amount_offset")
    rx, ry = col("level_rank"), col("amount_rank")
    both_have_variance = (F.min("least") < F.max("greatest")) & (
        F.min("gross_amount") < F.max("gross_amount")
    )
    pearson = _correlation(n * dx * dy, n * (dx * dx + col("variance")), n * dy * dy)
    placeholder_df = create_local_dataframe(
        rides.sparkSession, [{"measure": "kms"}, {"measure": "mins"}], "measure string"
    )
    return (
        union_by_name(ranked_df, placeholder_df)
        .groupBy("measure")
        .agg(
            total(n).alias("n"),
            when(both_have_variance, pearson).alias("pearson"),
            _correlation(n * rx * ry, n * rx * rx, n * ry * ry).alias("spearman"),
        )
    )


def compute_unbilled_rate_by_distance(rides: DataFrame) -> DataFrame:
    """Compute the rate of unbilled rides per 1 km distance band, and its lift over the overall rate.

    Band -1 holds rides with unknown distance, and the last band holds all implausibly long rides.
    """
    km_band = least(
        coalesce(floor(distance_km()), lit(-1)), lit(MAX_PLAUSIBLE_KM)
    ).cast("int")
    band_counts = rides.groupBy(km_band.alias("km_band")).agg(
        count("*").alias("n_rides"),
        count_if(isnull("gross_amount")).alias("n_no_amount"),
    )
    global_window = Window.partitionBy()
    unbilled_rate = col("n_no_amount") / col("n_rides")
    overall_rate = F.sum("n_no_amount").over(global_window) / F.sum("n_rides").over(
        global_window
    )
    return band_counts.withColumns(
        {
            "no_amount_share": unbilled_rate,
            "lift": try_divide(unbilled_rate, overall_rate),
        }
    )
