"""Entry points that run the data quality audits on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.quality import coverage, deliveries, expectations, stored_rides
from kerbside.schemas import RIDE_FEED
from kerbside.sources.tables import FleetTables
from kerbside.sources.warehouse import Warehouse


def key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the staged feeds and report whether their rows are identical."""
    return deliveries.find_duplicate_keys(FleetTables(spark, folder).staged_feeds)


def changed_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find re-delivered rides that differ from the stored ride: corrections that the load would drop."""
    fleet = FleetTables(spark, folder)
    return deliveries.find_dropped_corrections(fleet.staged(RIDE_FEED), fleet.rides)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the lag in days between event time and first arrival for each feed's new records."""
    fleet = FleetTables(spark, folder)
    return deliveries.compute_arrival_lags(fleet.staged_feeds, fleet.stored_feeds)


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the distribution of each ride delivery's amounts with that of the stored history."""
    fleet = FleetTables(spark, folder)
    return deliveries.compute_amount_drift(fleet.staged(RIDE_FEED), fleet.rides)


def vehicle_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find vehicles missing from at least one table, and the revenue this excludes from the lookup table."""
    fleet = FleetTables(spark, folder)
    return coverage.find_incomplete_vehicles(
        fleet.deployments, fleet.pickups, fleet.rides, fleet.qr_codes
    )


def cycle_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise all rides by why the current cycle includes or excludes them, with the count of offending rides."""
    fleet = FleetTables(spark, folder)
    return coverage.summarise_ride_categories(
        fleet.deployments, fleet.pickups, fleet.rides
    )


def suggest_expectations(spark: SparkSession, folder: str) -> DataFrame:
    """Learn column rules and statistical bounds from the history, store them, and validate every staged delivery."""
    fleet = FleetTables(spark, folder)
    with Warehouse.scratch(spark, "expectations").transaction() as txn:
        suite = txn.replace(
            "expectations", expectations.learn_expectation_suite(fleet.stored_feeds)
        )
    return expectations.check_deliveries(fleet.staged_feeds, suite)


def refused_record_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid records of each rejected delivery that were recovered later, and those still missing."""
    fleet = FleetTables(spark, folder)
    return deliveries.summarise_rejected_records(fleet.staged_feeds, fleet.stored_feeds)


def double_booked_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate rides stored under a different id, which are therefore double-counted."""
    return stored_rides.find_duplicate_bookings(FleetTables(spark, folder).rides)


def placeholder_vehicles(
    spark: SparkSession, folder: str, min_days: int = 3
) -> DataFrame:
    """Find vehicle ids whose same-day rides are too far apart to belong to a single vehicle."""
    return stored_rides.find_placeholder_vehicle_ids(
        FleetTables(spark, folder).rides, min_days
    )


def misplaced_ride_ends(
    spark: SparkSession, folder: str, min_support: int = 3
) -> DataFrame:
    """Find ride start and end points outside the service area, and flag swapped latitude and longitude."""
    return stored_rides.find_location_outliers(
        FleetTables(spark, folder).rides, min_support
    )
