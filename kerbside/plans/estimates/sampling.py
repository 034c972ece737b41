"""Stratified sampling of rides for plotting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, isnotnull, least, lit, xxhash64

from kerbside.functions.geo import MAX_PLAUSIBLE_KM
from kerbside.functions.times import ride_minutes
from kerbside.operators.ranking import top_n_per_key
from kerbside.plans.exploration.ride_statistics import filter_plausible_distance
from kerbside.sources.scratch import materialise

# The pre-filter keeps about twice the target sample size, so it rarely yields too few rides.
_INITIAL_OVERSAMPLING_FACTOR = 2


def sample_by_distance(
    rides: DataFrame, per_band: int = 500, seed: int = 0
) -> DataFrame:
    """Sample up to `per_band` billed rides from each 1 km distance band, adding a sampling `weight` to each.

    Selects the rides with the smallest id hashes, which is uniform and independent of row order. Rides are
    pre-filtered on a hash threshold derived from the band size, so only a small multiple of `per_band` is shuffled.
    """
    eligible_rides = filter_plausible_distance(rides.filter(isnotnull("gross_amount")))
    banded_rides = eligible_rides.select(
        "ride_id",
        floor("kms").cast("int").alias("km_band"),
        "gross_amount",
        "kms",
        ride_minutes().alias("minutes"),
    )
    # Safe to collect: one row per kilometre of plausible ride distance.
    band_sizes = dict(banded_rides.groupBy("km_band").count().collect())
    band_size = lit([band_sizes.get(band, 0) for band in range(MAX_PLAUSIBLE_KM)])[
        col("km_band")
    ]
    ride_hash = xxhash64(lit(seed), "ride_id")
    oversampling_factor = _INITIAL_OVERSAMPLING_FACTOR
    while True:
        candidates = materialise(
            banded_rides.filter(
                (ride_hash / 2.0**64 + 0.5) * band_size
                <= oversampling_factor * per_band
            )
        )
        candidate_counts = dict(candidates.groupBy("km_band").count().collect())
        if all(
            candidate_counts.get(band, 0) >= min(n_rides, per_band)
            for band, n_rides in band_sizes.items()
        ):
            break
        oversampling_factor *= 4
    sampled_rides = top_n_per_key(
        candidates, ["km_band"], [ride_hash, "ride_id"], per_band, "draw"
    )
    return sampled_rides.select(
        *banded_rides.columns,
        (band_size / least(band_size, lit(per_band))).alias("weight")
    )
