"""Entry points that run the exploratory analyses on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.exploration import event_logs, full_run, raw_feeds, ride_statistics
from kerbside.plans.ingest.staging import split_lines
from kerbside.schemas import FEEDS, RIDE_FEED
from kerbside.sources.scratch import short_lived_steps
from kerbside.sources.tables import FleetTables
from kerbside.sources.warehouse import Warehouse


def explore_full_run(
    spark: SparkSession, folder: str, report: str | None = None
) -> DataFrame:
    """Run the full exploration on the raw CSV files, write its tables to a `report` warehouse and return a summary."""
    warehouse = (
        Warehouse(spark, report) if report else Warehouse.scratch(spark, "exploration")
    )
    with short_lived_steps(spark), warehouse.transaction() as transaction:
        return full_run.run_exploration(
            transaction, FleetTables(spark, folder).csv_lines
        )


def feed_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five records of each raw feed."""
    return raw_feeds.get_first_records(FleetTables(spark, folder).staged_feeds)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the non-null, empty and distinct values in every column of the raw feeds."""
    return raw_feeds.profile_columns(FleetTables(spark, folder).staged_feeds)


def describe_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent value of every raw column to reveal placeholder values and skew."""
    return raw_feeds.get_most_frequent_values(FleetTables(spark, folder).staged_feeds)


def length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the lengths of raw IDs and QR codes, which the length validation rules are based on."""
    return raw_feeds.profile_id_lengths(FleetTables(spark, folder).staged_feeds)


def infer_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each raw file to detect schema drift within a feed."""
    csv_lines = FleetTables(spark, folder).csv_lines
    return raw_feeds.infer_column_types(
        {feed: split_lines(csv_lines, feed) for feed in FEEDS}
    )


def parse_rides_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the staged rides for exploration, converting unparseable values to null."""
    return raw_feeds.parse_leniently(
        FleetTables(spark, folder).staged(RIDE_FEED), RIDE_FEED
    )


def dedup_first_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the raw ride feed, keeping the first row of each ride in arrival order."""
    return raw_feeds.deduplicate_keep_first(
        FleetTables(spark, folder).staged(RIDE_FEED), RIDE_FEED
    )


def event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the three feeds into one numbered timeline of start and end events per vehicle."""
    fleet = FleetTables(spark, folder)
    return event_logs.build_event_log(fleet.deployments, fleet.pickups, fleet.rides)


def explore_event_status(spark: SparkSession, folder: str) -> DataFrame:
    """List the events after each vehicle's last service, forward-filling the service status onto rides."""
    fleet = FleetTables(spark, folder)
    return event_logs.get_measured_events_after_service(
        fleet.deployments, fleet.pickups, fleet.rides
    ).drop("status_since")


def offending_rides(spark: SparkSession, folder: str) -> DataFrame:
    """List the rides that started after the vehicle's last service while it was marked as out of service."""
    fleet = FleetTables(spark, folder)
    rides = event_logs.offending(
        event_logs.get_events_after_service(
            fleet.deployments, fleet.pickups, fleet.rides
        )
    )
    return rides.select(
        "ride_id",
        "vehicle_id",
        "time_ride_start",
        "gross_amount",
        "status",
        "status_since",
    )


def offending_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise offending rides by the service status at ride start."""
    fleet = FleetTables(spark, folder)
    events = event_logs.get_measured_events_after_service(
        fleet.deployments, fleet.pickups, fleet.rides
    )
    return event_logs.summarise_offending_by_status(events)


def missing_amount_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap between unbilled rides (null amount) and offending rides."""
    fleet = FleetTables(spark, folder)
    return event_logs.count_unbilled_overlap(
        event_logs.get_events_after_service(
            fleet.deployments, fleet.pickups, fleet.rides
        )
    )


def describe_suspect_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Compute amount, distance and duration statistics for offending rides and for unbilled rides."""
    fleet = FleetTables(spark, folder)
    events = event_logs.get_measured_events_after_service(
        fleet.deployments, fleet.pickups, fleet.rides
    )
    return event_logs.describe_flagged_rides(events)


def ride_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ride's distance and duration using both the reporting and exploration definitions."""
    return ride_statistics.measures(FleetTables(spark, folder).rides)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for every numeric ride measure."""
    return ride_statistics.describe_rides(FleetTables(spark, folder).rides)


def pricing_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return data points for plotting price against distance and duration, for rides after the last service."""
    fleet = FleetTables(spark, folder)
    return ride_statistics.get_price_points(
        event_logs.get_rides_after_service(
            fleet.deployments, fleet.pickups, fleet.rides
        )
    )


def price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether price correlates more strongly with distance or duration."""
    return ride_statistics.compute_price_correlations(FleetTables(spark, folder).rides)


def missing_amount_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the rate of missing amounts varies with ride distance."""
    return ride_statistics.compute_unbilled_rate_by_distance(
        FleetTables(spark, folder).rides
    )
