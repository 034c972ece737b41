"""Query entry points that fit each model to the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.models import anomalies, billing, demand, fares, sites
from kerbside.sources.tables import FleetTables


def fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the base fee and the per-minute and per-kilometre rates from rides by least squares."""
    return fares.fit_least_squares_tariff(FleetTables(spark, folder).rides)


def impute_missing_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing ride amounts and evaluate the predictions on the holdout week."""
    return fares.impute_amounts(FleetTables(spark, folder).rides)


def missing_amount_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the unbilled risk model and score the rides in the holdout week."""
    fleet = FleetTables(spark, folder)
    return billing.predict_unbilled_risk(fleet.deployments, fleet.pickups, fleet.rides)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast hourly ride starts per area for the holdout week from earlier weeks, alongside the actual counts."""
    return demand.forecast_week(FleetTables(spark, folder).rides)


def deployment_sites(spark: SparkSession, folder: str, n_sites: int = 60) -> DataFrame:
    """Select `n_sites` deployment sites by clustering ride start locations."""
    return sites.choose_sites(FleetTables(spark, folder).rides, n_sites)


def ride_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each ride from its price, speed, duration, positions and service state."""
    fleet = FleetTables(spark, folder)
    return anomalies.compute_anomaly_scores(
        fleet.deployments, fleet.pickups, fleet.rides
    )
