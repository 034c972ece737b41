"""Operational history queries over a folder of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.operations import cycles, parking, qr_codes, ride_sequences, status
from kerbside.sources.tables import FleetTables


def deployment_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each deployment with the task that ends its cycle."""
    fleet = FleetTables(spark, folder)
    return cycles.build_deployment_cycles(fleet.deployments, fleet.pickups)


def service_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing service records, indicated by two consecutive tasks of the same type."""
    fleet = FleetTables(spark, folder)
    return cycles.find_sequence_gaps(fleet.deployments, fleet.pickups)


def vehicle_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vehicle's ride time and revenue relative to its deployed time."""
    fleet = FleetTables(spark, folder)
    return cycles.utilisation(fleet.deployments, fleet.pickups, fleet.rides)


def rides_outside_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find all historical rides that started while their vehicle was not deployed."""
    fleet = FleetTables(spark, folder)
    return cycles.find_rides_outside_cycles(
        fleet.deployments, fleet.pickups, fleet.rides
    )


def vehicle_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each vehicle's status periods from service tasks, and count the rides started in each."""
    fleet = FleetTables(spark, folder)
    return status.build_status_periods(fleet.deployments, fleet.pickups, fleet.rides)


def vehicles_on_street(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly counts of vehicles on the street and in every other service status."""
    fleet = FleetTables(spark, folder)
    return status.compute_hourly_status_counts(fleet.deployments, fleet.pickups)


def task_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily resolution time statistics for service tasks, with exact percentiles."""
    fleet = FleetTables(spark, folder)
    return status.compute_resolution_times(fleet.deployments, fleet.pickups)


def overlapping_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Find rides that started while another ride on the same vehicle was still in progress."""
    return ride_sequences.find_overlapping_rides(FleetTables(spark, folder).rides)


def ride_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the idle time and distance moved between each vehicle's consecutive rides."""
    fleet = FleetTables(spark, folder)
    return ride_sequences.compute_ride_gaps(fleet.rides, fleet.deployments)


def qr_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the mapping between vehicles and QR codes is one-to-one."""
    return qr_codes.check_one_to_one(FleetTables(spark, folder).pickups)


def qr_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the validity periods of each vehicle's QR codes."""
    return qr_codes.build_qr_code_periods(FleetTables(spark, folder).pickups)


def endpoint_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """List the QR codes that the JSON and report endpoints would resolve differently."""
    fleet = FleetTables(spark, folder)
    return qr_codes.find_endpoint_mismatches(
        fleet.pickups, fleet.deployments, fleet.qr_codes
    )


def vehicle_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group vehicles connected by shared or moved QR codes."""
    fleet = FleetTables(spark, folder)
    return qr_codes.find_identity_groups(fleet.pickups, fleet.qr_codes)


def qr_code_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """List the upserts that would map each QR code to the vehicle it was last seen on."""
    fleet = FleetTables(spark, folder)
    return qr_codes.compute_qr_code_repairs(fleet.pickups, fleet.qr_codes)


def idle_vehicles(
    spark: SparkSession,
    folder: str,
    min_hours: float = 24,
    as_of: datetime | None = None,
) -> DataFrame:
    """List on-street vehicles idle for at least `min_hours`, with their last known position."""
    fleet = FleetTables(spark, folder)
    return cycles.find_idle_vehicles(
        fleet.deployments, fleet.pickups, fleet.rides, min_hours, as_of
    )


def passed_over_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rides started on other nearby vehicles during each parking interval."""
    fleet = FleetTables(spark, folder)
    return parking.count_nearby_ride_starts(
        fleet.deployments, fleet.pickups, fleet.rides
    )
