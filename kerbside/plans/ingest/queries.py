"""Ingestion queries over a folder of tables. The folder is never modified; all writes go to a working copy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.operators.frames import create_local_dataframe
from kerbside.plans.ingest import (
    corrections,
    daily_run,
    drills,
    key_index,
    loading,
    quarantine,
    retraction,
    staging,
    table_setup,
    validation,
)
from kerbside.plans.serving.lookup_table import LOOKUP_SCHEMA, LOOKUP_TABLE
from kerbside.schemas import (
    DEPLOYMENT_FEED,
    DUPLICATE_LOG,
    PICKUP_FEED,
    QR_CODES,
    RIDE_FEED,
    VALIDATED_TABLES,
    Feed,
)
from kerbside.session import map_concurrently
from kerbside.sources.csv_files import write_deliveries
from kerbside.sources.scratch import new_scratch_folder
from kerbside.sources.tables import FleetTables
from kerbside.sources.warehouse import Warehouse


def ingest_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end load on the delivered CSV files and return the lookup table with its build date."""
    fleet = FleetTables(spark, folder)
    warehouse = loading.clone_warehouse(fleet, "full-run")
    landing_path = new_scratch_folder(spark, "landing")
    write_deliveries(fleet.csv_lines, landing_path)
    daily_run.run_load(
        spark, daily_run.LoadConfig.for_landing(warehouse.root, landing_path)
    )
    tables = warehouse.snapshot()
    lookup_df = (
        tables.read(LOOKUP_TABLE)
        if tables.has(LOOKUP_TABLE)
        else create_local_dataframe(spark, [], LOOKUP_SCHEMA)
    )
    return lookup_df.withColumn(
        "built_on", lit(daily_run.get_lookup_build_date(tables)).cast("date")
    )


def load_csv_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the delivered CSV files into one string-typed staging table per feed, flagging malformed lines."""
    lines = FleetTables(spark, folder).csv_lines
    with Warehouse.scratch(spark, "staging").transaction() as tables:
        return staging.union_staging_tables(staging.stage_feeds(tables, lines))


def classify_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first violation for each invalid staged row, checking parse errors, then nulls, then lengths."""
    return validation.find_violations(FleetTables(spark, folder).staged_feeds)


def delivery_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each staged delivery passes validation and, if not, the violation that rejects it."""
    return validation.summarise_validation(FleetTables(spark, folder).staged_feeds)


def _load_and_read_table(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    fleet = FleetTables(spark, folder)
    warehouse = loading.clone_warehouse(fleet, feed.table.name)
    loading.load_feeds(warehouse, {feed: fleet.staged(feed)})
    return warehouse.read(feed.table.name)


def ingest_deployments(spark: SparkSession, folder: str) -> DataFrame:
    """Load each staged deployment delivery atomically and return the resulting table."""
    return _load_and_read_table(spark, folder, DEPLOYMENT_FEED)


def ingest_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Load each staged pickup delivery atomically and return the resulting table."""
    return _load_and_read_table(spark, folder, PICKUP_FEED)


def ingest_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Load each staged ride delivery atomically and return the resulting table with distances."""
    return loading.backfill_distances(_load_and_read_table(spark, folder, RIDE_FEED))


def duplicate_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three feeds and return the log of delivered rows whose key was already stored."""
    fleet = FleetTables(spark, folder)
    warehouse = loading.clone_warehouse(fleet, "duplicates")
    loading.load_feeds(warehouse, fleet.staged_feeds)
    return warehouse.read(DUPLICATE_LOG.name)


def maintain_key_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the stored keys, deduplicate accepted deliveries against the index alone, and append their new keys."""
    fleet = FleetTables(spark, folder)
    warehouse = Warehouse.scratch(spark, "key-index")
    stored = fleet.stored_feeds
    staged = fleet.staged_feeds
    with warehouse.transaction() as tables:

        def build_index(feed: Feed) -> None:
            key_index.init_key_index(tables, feed, stored[feed])
            runs = loading.validate_deliveries(tables, feed, staged[feed])
            key_index.register_new_keys(
                tables,
                feed,
                loading.get_accepted_rows(staged[feed], feed, runs),
                stored[feed],
            )

        map_concurrently(spark, build_index, staged)
    return key_index.read_index_entries(warehouse.snapshot(), staged)


def merge_qr_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new codes from accepted pickup deliveries into the QR table."""
    fleet = FleetTables(spark, folder)
    warehouse = loading.clone_warehouse(fleet, "qr-codes")
    staged = fleet.staged(PICKUP_FEED)
    with warehouse.transaction() as tables:
        runs = loading.validate_deliveries(tables, PICKUP_FEED, staged)
        loading.insert_new_qr_codes(
            tables, loading.get_accepted_rows(staged, PICKUP_FEED, runs)
        )
    return warehouse.read(QR_CODES.name)


def quarantine_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load all feeds, quarantining invalid rows, and return the outcome of every staged row."""
    fleet = FleetTables(spark, folder)
    return quarantine.load_with_quarantine(
        loading.clone_warehouse(fleet, "quarantine"), fleet.staged_feeds
    )


def ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a mid-delivery crash in the ride load, restart from storage, and return row counts per delivery."""
    fleet = FleetTables(spark, folder)
    staged = fleet.staged(RIDE_FEED)
    crashed = loading.clone_warehouse(fleet, "restart")
    if crash_on := drills.get_middle_accepted_delivery(staged, RIDE_FEED):
        drills.load_until_crash(crashed, RIDE_FEED, staged, crash_on)
    restarted = Warehouse(spark, crashed.root)
    loading.load_feeds(restarted, {RIDE_FEED: staged})
    totals = drills.compute_delivery_totals(restarted.snapshot(), RIDE_FEED)
    return totals.withColumnsRenamed(
        {"rows_added": "rides_added", "table_rows": "rides_total"}
    )


def ingest_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery twice to show that the second pass inserts nothing and logs every row as a duplicate."""
    fleet = FleetTables(spark, folder)
    return drills.replay(loading.clone_warehouse(fleet, "replay"), fleet.staged_feeds)


def retract_delivery(
    spark: SparkSession, folder: str, batch_date: date | None = None
) -> DataFrame:
    """Load all ride deliveries, retract one, and return the outcome of each ride it had inserted.

    `batch_date` defaults to the delivery with the highest mean gross amount.
    """
    fleet = FleetTables(spark, folder)
    warehouse = loading.clone_warehouse(fleet, "retraction")
    staged = fleet.staged(RIDE_FEED)
    runs = loading.load_feeds(warehouse, {RIDE_FEED: staged})
    with warehouse.transaction() as tables:
        retracted_rows = retraction.roll_back_delivery(
            tables,
            RIDE_FEED,
            staged,
            batch_date or retraction.find_highest_mean_amount_delivery(staged, runs),
        )
    return retraction.get_retracted_ride_outcomes(warehouse.snapshot(), retracted_rows)


def apply_ride_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Apply corrections from redelivered rides to a versioned ride table (SCD Type 2)."""
    fleet = FleetTables(spark, folder)
    warehouse = Warehouse.scratch(spark, "versions")
    with warehouse.transaction() as tables:
        corrections.init_ride_versions(tables, fleet.rides)
        corrections.apply_corrections(tables, fleet.staged(RIDE_FEED))
    return warehouse.read(corrections.RIDE_VERSIONS)


def create_validated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create and populate the validated tables, then audit their columns and data against the declared schemas."""
    fleet = FleetTables(spark, folder)
    warehouse = Warehouse.scratch(spark, "created")
    table_setup.create_tables(
        warehouse, map_concurrently(spark, fleet.as_found, VALIDATED_TABLES)
    )
    return table_setup.audit_tables(warehouse.snapshot())
