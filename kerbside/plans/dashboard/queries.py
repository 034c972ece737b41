"""Dashboard queries that run on a folder of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.dashboard import maps, vehicles, whole_fleet
from kerbside.sources.tables import FleetTables


def vehicle_dashboard(
    spark: SparkSession,
    folder: str,
    vehicle_id: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    deployment_id: str | None = None,
) -> DataFrame:
    """Compute usage and profitability per vehicle, optionally for one vehicle, time window or deployment."""
    fleet = FleetTables(spark, folder)
    return vehicles.compute_vehicle_metrics(
        fleet.rides,
        fleet.deployments,
        vehicle_id=vehicle_id,
        since=since,
        until=until,
        deployment_id=deployment_id,
    )


def cycle_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ride count, revenue, ride time and distance per deployment."""
    fleet = FleetTables(spark, folder)
    return vehicles.compute_cycle_metrics(fleet.rides, fleet.deployments)


def top_rides_per_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five rides by revenue for every deployment in the history."""
    fleet = FleetTables(spark, folder)
    return vehicles.get_top_rides_by_cycle(fleet.rides, fleet.deployments)


def vehicle_daily_performance(
    spark: SparkSession, folder: str, window_days: int = 7
) -> DataFrame:
    """Compute each vehicle's daily totals and its rolling totals over `window_days` days."""
    return vehicles.compute_daily_vehicle_metrics(
        FleetTables(spark, folder).rides, window_days
    )


def fleet_daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate fleet-wide rides, revenue and service tasks by day."""
    fleet = FleetTables(spark, folder)
    return whole_fleet.compute_daily_fleet_metrics(
        fleet.deployments, fleet.pickups, fleet.rides
    )


def vehicle_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all vehicles by revenue and compute their cumulative revenue share."""
    return whole_fleet.rank_vehicles_by_revenue(FleetTables(spark, folder).rides)


def vehicle_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and cumulative revenue per vehicle for cohorts defined by week of first deployment."""
    fleet = FleetTables(spark, folder)
    return whole_fleet.compute_cohort_metrics(fleet.deployments, fleet.rides)


def ride_map_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Count ride starts and ends in each 0.01-degree map cell."""
    return maps.compute_cell_metrics(FleetTables(spark, folder).rides)


def ride_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rides between each pair of map cells, with their revenue and median duration."""
    return maps.compute_flows(FleetTables(spark, folder).rides)


def ride_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster adjacent map cells with many ride starts into hotspots."""
    return maps.find_hotspots(FleetTables(spark, folder).rides)


def fleet_drift(spark: SparkSession, folder: str, steps: int = 10) -> DataFrame:
    """Project the distribution of vehicles across map cells after `steps` rides without service."""
    return maps.project_fleet_drift(FleetTables(spark, folder).rides, steps)


def rebalancing_needs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many vehicles each map cell needs at the start of a day to avoid a shortage."""
    return maps.compute_rebalancing_needs(FleetTables(spark, folder).rides)
