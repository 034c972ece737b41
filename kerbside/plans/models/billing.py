"""Predict the probability that a ride goes unbilled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    isnull,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from kerbside.functions.geo import has_coordinates
from kerbside.functions.times import ride_minutes
from kerbside.operators.timeline import partition_sum
from kerbside.plans.models.holdout import get_holdout_start, with_holdout_metrics
from kerbside.plans.operations.cycles import with_service_state
from kerbside.sources.scratch import materialise

# Ordered from most to least predictive. All have low cardinality, giving at most 2 * 3 * 32 * 2 ride segments.
FEATURES = ("is_aborted", "service_state", "task_load", "has_route")

# Smoothing strength: a segment needs about this many rides before its own rate outweighs its parent segment's.
PRIOR_RIDES = 30


def build_ride_features(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Build the `FEATURES` columns and the `no_amount` label for each ride.

    `task_load` is the vehicle's task count bucketed on a log scale. It identifies placeholder IDs, which
    are shared by many vehicles and therefore have no meaningful service state.
    """
    states = with_service_state(
        deployments,
        pickups,
        rides,
        isnull("gross_amount").alias("no_amount"),
        (ride_minutes() < 1).alias("is_aborted"),
        has_coordinates().alias("has_route"),
        n_tasks=partition_sum(when(isnull("no_amount"), 1)),
    )
    return states.withColumns(
        {
            "service_state": coalesce("reason", lit("on_street")),
            "task_load": floor(log(4.0, zeroifnull("n_tasks") + 1)),
        }
    )


def _with_risk(segments: DataFrame) -> DataFrame:
    """Add `risk`: each segment's unbilled rate in training, shrunk towards its parent segment (one fewer feature)."""
    segments = segments.withColumn("risk", lit(0.5))
    for depth in range(len(FEATURES) + 1):
        window = Window.partitionBy(*FEATURES[:depth])
        prior_weight = PRIOR_RIDES if depth else 1
        n_unbilled = F.sum("unbilled").over(window)
        n_rides = F.sum(col("unbilled") + col("billed")).over(window)
        segments = segments.withColumn(
            "risk", (n_unbilled + prior_weight * col("risk")) / (n_rides + prior_weight)
        )
    return segments


def _compute_roc_auc(segments: DataFrame) -> float | None:
    """Compute holdout ROC AUC: the probability that an unbilled ride outranks a billed one, counting ties as half."""
    billed = col("held_out_billed")
    unbilled = col("held_out_unbilled")
    billed_below = (
        F.sum(billed).over(Window.orderBy("risk"))
        - F.sum(billed).over(Window.partitionBy("risk")) / 2
    )
    pairs = segments.withColumn("pairs_won", unbilled * billed_below)
    return pairs.agg(
        try_divide(F.sum("pairs_won"), F.sum(billed).cast("double") * F.sum(unbilled))
    ).first()[0]


def predict_unbilled_risk(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Predict the probability of a missing amount for each ride in the holdout week, training on earlier rides.

    The holdout ROC AUC is attached as column metadata.
    """
    held_out = (col("time_ride_start") >= get_holdout_start(rides)).alias("held_out")
    # Training needs only counts, so null out training ride IDs and aggregate before materialising.
    feature_counts = materialise(
        build_ride_features(deployments, pickups, rides)
        .groupBy(
            *FEATURES,
            "no_amount",
            held_out,
            when(held_out, col("ride_id")).alias("ride_id")
        )
        .count()
    )

    def count_rides(is_held_out: bool, is_unbilled: bool) -> Column:
        condition = (col("held_out") == is_held_out) & (col("no_amount") == is_unbilled)
        return F.sum(when(condition, col("count")).otherwise(0))

    segment_counts = feature_counts.groupBy(*FEATURES).agg(
        count_rides(False, True).alias("unbilled"),
        count_rides(False, False).alias("billed"),
        count_rides(True, True).alias("held_out_unbilled"),
        count_rides(True, False).alias("held_out_billed"),
    )
    segments = materialise(_with_risk(segment_counts))
    scored = (
        feature_counts.filter("held_out")
        .join(broadcast(segments), list(FEATURES))
        .select("ride_id", "no_amount", "risk")
    )
    return with_holdout_metrics(
        scored, "risk", {"area_under_curve": _compute_roc_auc(segments)}
    )
