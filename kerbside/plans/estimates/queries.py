"""Approximate queries that run on a folder of tables. Sketches are written to the cluster's shared folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from kerbside.operators import bloom
from kerbside.plans.estimates import sampling, sketches
from kerbside.plans.ingest.validation import is_data_row
from kerbside.schemas import RIDE_FEED
from kerbside.sources.tables import FleetTables
from kerbside.sources.warehouse import Warehouse


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct values in every ride column, in one scan."""
    return sketches.column_cardinalities(FleetTables(spark, folder).rides)


def approx_ride_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily quantiles of ride price, distance and duration."""
    return sketches.estimate_daily_quantiles(FleetTables(spark, folder).rides)


def approx_active_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily sketches of active vehicles, and use them to estimate distinct counts over longer windows."""
    daily_sketches = sketches.daily_vehicle_sketches(FleetTables(spark, folder).rides)
    with Warehouse.scratch(spark, "sketches").transaction() as txn:
        return sketches.estimate_active_vehicles(
            txn.replace("daily_vehicle_sketches", daily_sketches)
        )


def approx_hot_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most requested keys, which are candidates for caching or blocking."""
    return sketches.find_hot_lookup_keys(FleetTables(spark, folder).requests)


def approx_known_ride_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Store a Bloom filter of existing ride ids, and probe it to identify incoming ids that are definitely new."""
    fleet = FleetTables(spark, folder)
    with Warehouse.scratch(spark, "ride-filter").transaction() as txn:
        bloom_filter = txn.replace(
            "ride_id_filter",
            bloom.build_bloom_filter(fleet.rides, "ride_id", fleet.rides.count()),
        )
    staged_rides = fleet.staged(RIDE_FEED).filter(is_data_row(RIDE_FEED))
    key_counts = staged_rides.groupBy("ride_id").agg(count("*").alias("n_rows"))
    return bloom.probe_bloom_filter(key_counts, "ride_id", bloom_filter, "maybe_stored")


def pricing_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of rides, stratified by distance, for the price plots."""
    return sampling.sample_by_distance(FleetTables(spark, folder).rides)
