"""Audit staged deliveries for duplicates, changes, late arrivals and drift, across deliveries and against history."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from kerbside.functions.amounts import total
from kerbside.functions.parsing import zero_as_null
from kerbside.functions.times import date_literal, utc_date
from kerbside.operators.frames import union_by_name
from kerbside.operators.new_keys import select_rows_to_insert, prefilter_by_keys
from kerbside.operators.quantiles import mean_value, rank_distinct_values
from kerbside.operators.skew import salted_join
from kerbside.plans.ingest.validation import (
    ARRIVAL_ORDER,
    first_violation,
    is_data_row,
    get_valid_rows,
)
from kerbside.schemas import RIDE_FEED, RIDES, Feed, Field
from kerbside.session import map_concurrently
from kerbside.sources.scratch import materialise


def find_duplicate_keys(staged: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return keys delivered more than once, with their row, delivery and distinct version counts."""
    records = union_by_name(
        *(
            df.filter(is_data_row(feed)).select(
                lit(feed.name).alias("feed"),
                col(feed.key).alias("record_id"),
                "batch_date",
                array(*feed.columns[1:]).alias("version"),
            )
            for feed, df in staged.items()
        )
    )
    key_stats = records.groupBy("feed", "record_id").agg(
        count("*").alias("n_rows"),
        count_distinct("batch_date").alias("n_deliveries"),
        count_distinct("version").alias("n_versions"),
        F.min("batch_date").alias("first_date"),
        F.max("batch_date").alias("last_date"),
    )
    return key_stats.filter(col("n_rows") > 1)


def find_dropped_corrections(staged: DataFrame, rides: DataFrame) -> DataFrame:
    """Return valid staged rides that differ from the stored ride with the same id. The load would drop them."""
    candidates = prefilter_by_keys(rides, staged, "ride_id", min_size_ratio=1)
    stored = candidates.select("ride_id", struct(*RIDES.columns[1:]).alias("stored"))
    joined = salted_join(
        get_valid_rows(staged, RIDE_FEED),
        stored,
        "ride_id",
        spread_by="line_id",
        sized_like=staged,
    )

    def name_if_changed(field: Field) -> Column:
        old = col("stored")[field.name]
        return when(
            ~col(field.name).eqNullSafe(
                zero_as_null(old) if field.zero_is_missing else old
            ),
            field.name,
        )

    return joined.select(
        "line_id",
        "ride_id",
        "batch_date",
        concat_ws(",", *map(name_if_changed, RIDES.fields[1:])).alias(
            "changed_columns"
        ),
        col("stored.gross_amount").alias("stored_amount"),
        col("gross_amount").alias("staged_amount"),
    ).filter(col("changed_columns") != "")


def compute_arrival_lags(
    staged: Mapping[Feed, DataFrame], stored: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Count each feed's new records by days from end time to first arrival, with the cumulative share."""

    def compute_feed_lags(feed: Feed) -> DataFrame:
        lag = datediff("batch_date", utc_date(feed.times[1])).alias("lag_days")
        arrivals = get_valid_rows(staged[feed], feed).select(
            feed.key, *ARRIVAL_ORDER, lag
        )
        new_records = select_rows_to_insert(
            arrivals, stored[feed], feed.key, ARRIVAL_ORDER
        )
        return new_records.select(lit(feed.name).alias("feed"), "lag_days")

    counts = (
        union_by_name(*map(compute_feed_lags, staged))
        .groupBy("feed", "lag_days")
        .agg(count("*").alias("n_records"))
    )
    # The window input is small: one row per feed and lag.
    feed_window = Window.partitionBy("feed")
    share = F.sum("n_records").over(feed_window.orderBy("lag_days")) / F.sum(
        "n_records"
    ).over(feed_window)
    return counts.withColumn("cumulative_share", share)


def compute_amount_drift(staged: DataFrame, rides: DataFrame) -> DataFrame:
    """Compare each ride delivery's amounts with the stored ones: null share, mean and Kolmogorov-Smirnov distance.

    The largest difference between the two CDFs occurs at, or just below, an amount present in the delivery.
    Evaluating them at only those amounts, rather than at every historical amount, still gives the exact distance.
    """
    amounts = union_by_name(
        get_valid_rows(staged, RIDE_FEED).select("batch_date", "gross_amount"),
        rides.select("gross_amount"),
    )
    counts = materialise(
        amounts.groupBy("batch_date", "gross_amount").agg(count("*").alias("n"))
    )
    is_stored = isnull("batch_date")
    delivery_ranks = rank_distinct_values(
        counts.filter(~is_stored), ["batch_date"], "gross_amount", weight="n"
    )
    history_counts = counts.withColumn("n", when(is_stored, col("n")).otherwise(0))
    history_ranks = rank_distinct_values(history_counts, [], "gross_amount", weight="n")
    baseline = history_ranks.select(
        col("gross_amount").alias("amount"),
        struct("n_at", "n_through", "n_total").alias("base"),
    )
    n_unbilled = total(when(isnull("gross_amount"), col("n_at")))
    null_share = try_divide(n_unbilled, F.sum("n_at"))
    base_null_share, base_mean = history_ranks.agg(null_share, mean_value()).first()

    def cdf_distance(delivered: Column, stored: Column) -> Column:
        return F.abs(
            try_divide(delivered, "n_total") - try_divide(stored, "base.n_total")
        )

    distance_at = cdf_distance(col("n_through"), col("base.n_through"))
    distance_below = cdf_distance(
        col("n_through") - col("n_at"), col("base.n_through") - col("base.n_at")
    )
    # Each amount has at most one row per delivery here, so the join cannot be skewed.
    return (
        delivery_ranks.join(baseline, col("gross_amount") == col("amount"), "left")
        .groupBy("batch_date")
        .agg(
            F.sum("n_at").alias("n_rows"),
            null_share.alias("null_share"),
            mean_value().alias("mean_amount"),
            lit(base_null_share).cast("double").alias("base_null_share"),
            lit(base_mean).cast("double").alias("base_mean_amount"),
            F.max(greatest(distance_at, distance_below)).alias("ks_distance"),
        )
    )


def summarise_rejected_records(
    staged: Mapping[Feed, DataFrame], stored: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Count valid records by recovery status for each rejected delivery that has at least one valid row.

    Of its distinct valid keys, `n_known` were already stored or accepted, `n_recovered` were resent in a later
    accepted delivery, and `n_lost` are in no table. Lost records are the reason to request a corrected file.
    """

    def classify_rejected_records(feed: Feed) -> DataFrame:
        validated = staged[feed].select(
            feed.key, "batch_date", first_violation(feed).isNotNull().alias("faulty")
        )
        keys = materialise(validated.distinct())
        rejected_dates = [
            date_literal(day)
            for (day,) in keys.filter("faulty")
            .select("batch_date")
            .distinct()
            .collect()
        ]
        is_rejected = col("batch_date").isin(rejected_dates)
        # After deduplication, each key has at most one valid row per delivery.
        first_accepted = F.min(when(~is_rejected, col("batch_date"))).over(
            Window.partitionBy(feed.key)
        )
        valid_keys = keys.filter(is_data_row(feed) & ~col("faulty")).withColumn(
            "accepted_on", first_accepted
        )
        stored_keys = stored[feed].select(feed.key, lit(True).alias("is_stored"))
        status = (
            when(col("is_stored") | (col("accepted_on") < col("batch_date")), "known")
            .when(isnotnull("accepted_on"), "recovered")
            .otherwise("lost")
        )
        rejected_keys = valid_keys.filter(is_rejected).join(
            stored_keys, feed.key, "left"
        )
        return rejected_keys.select(
            lit(feed.name).alias("feed"), "batch_date", status.alias("fate")
        )

    spark = next(iter(staged.values())).sparkSession
    counts = [
        count_if(col("fate") == status).alias(f"n_{status}")
        for status in ("known", "recovered", "lost")
    ]
    by_delivery = union_by_name(
        *map_concurrently(spark, classify_rejected_records, staged).values()
    ).groupBy("feed", "batch_date")
    return by_delivery.agg(count("*").alias("n_records"), *counts)
