"""Histogram-based outlier scores (HBOS) for rides (Goldstein and Dengel, 2012).

Each ride feature is binned. Its *surprisal* is the log ratio of a baseline frequency to the bin's frequency, and
the anomaly score is the sum of the surprisals. A ride with several mild deviations, none of which would trigger a
fixed rule, can therefore outscore one with a single outlying feature. No labels or thresholds are needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    signum,
    struct,
    when,
)

from kerbside.functions.decimals import to_double
from kerbside.functions.geo import degree_cell_id, distance_km
from kerbside.plans.models.fares import (
    fit_tariffs,
    with_tariff_price,
    with_tariff_scope,
)
from kerbside.plans.operations.cycles import with_service_state
from kerbside.sources.scratch import materialise

# Bins with at least this fraction of all rides count as normal. That covers small towns but not rare service states.
BASELINE_FREQUENCIES = {
    "price": 0.1,
    "speed": 0.1,
    "duration": 0.1,
    "start": 0.01,
    "end": 0.01,
    "service": 0.5,
}

_NULL_BIN = -(1 << 30)


def _signed_log_bin(value: Column, unit: float) -> Column:
    """Return a signed bin index, with bin width doubling away from zero. The double range spans about 2,000 bins."""
    return (signum(value) * floor(log2(1 + F.abs(value) / unit))).cast("int")


def _bin_features(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Return each ride's bin index for every feature. Nulls get their own bin."""
    minutes = col("minutes")
    bins = {
        "price": _signed_log_bin(
            to_double("gross_amount") - col("predicted"), unit=0.5
        ),
        "speed": _signed_log_bin(
            distance_km() / greatest(minutes / 60, lit(1 / 60)), unit=4
        ),
        "duration": when(minutes > 0, _signed_log_bin(minutes, unit=1)),
        "start": degree_cell_id("start_lat", "start_lng"),
        "end": degree_cell_id("end_lat", "end_lng"),
    }
    scoped = with_tariff_scope(rides)
    priced = with_tariff_price(scoped, materialise(fit_tariffs(scoped))).withColumns(
        bins
    )
    binned = materialise(
        priced.select("ride_id", "vehicle_id", "time_ride_start", *bins)
    )
    states = with_service_state(deployments, pickups, binned, *bins)
    encoded = states.withColumn("service", (col("reason") == "picked_up").cast("int"))
    return encoded.select("ride_id", "vehicle_id", *BASELINE_FREQUENCIES).fillna(
        _NULL_BIN
    )


def _compute_surprisal(binned: DataFrame) -> DataFrame:
    """Compute each observed bin's surprisal. Bins per feature are bounded by the number of one-degree grid cells."""
    counts = (
        binned.unpivot([], list(BASELINE_FREQUENCIES), "aspect", "bin")
        .groupBy("aspect", "bin")
        .count()
    )
    feature_window = Window.partitionBy("aspect")
    frequency = create_map(
        *(lit(item) for pair in BASELINE_FREQUENCIES.items() for item in pair)
    )[col("aspect")]
    baseline = least(
        F.sum("count").over(feature_window) * frequency,
        F.max("count").over(feature_window),
    )
    return counts.select(
        "aspect",
        "bin",
        greatest(log(baseline / col("count")), lit(0.0)).alias("surprise"),
    )


def compute_anomaly_scores(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Return each ride's feature surprisals, their sum as `anomaly_score`, and the top contributor as `main_reason`.

    Price is scored against the tariff for the ride's area. Position uses the rarer of the start and end locations.
    """
    scored = materialise(_bin_features(deployments, pickups, rides))
    surprisals = materialise(_compute_surprisal(scored))
    for feature in BASELINE_FREQUENCIES:
        lookup = (
            surprisals.filter(col("aspect") == feature)
            .drop("aspect")
            .toDF(feature, f"{feature}_surprise")
        )
        scored = scored.join(broadcast(lookup), feature)
    scored = scored.withColumn(
        "position_surprise", greatest("start_surprise", "end_surprise")
    )

    scores = {
        name: col(f"{name}_surprise")
        for name in ("price", "speed", "duration", "position", "service")
    }
    top_feature = greatest(
        *(
            struct(score.alias("surprise"), lit(name).alias("name"))
            for name, score in scores.items()
        )
    )
    return scored.select(
        "ride_id",
        "vehicle_id",
        *scores.values(),
        sum(scores.values()).alias("anomaly_score"),
        when(top_feature["surprise"] > 0, top_feature["name"]).alias("main_reason"),
    )
