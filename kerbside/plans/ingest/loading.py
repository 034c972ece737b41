"""Load staged deliveries into the validated tables, accepting or rejecting each delivery atomically.

Each delivery is a separate run with its own validation result and run ID. A backlog can still be loaded in a single
pass, because deliveries are validated independently and each key is inserted from its first row in
arrival order. Existing keys are therefore read once per load rather than once per day, and the result
is the same as loading day by day.
"""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DateType, DoubleType, StructField

from kerbside.functions.geo import distance_meters
from kerbside.operators.new_keys import select_rows_to_insert
from kerbside.operators.sizing import is_small
from kerbside.operators.skew import salted_join
from kerbside.plans.ingest.key_index import register_new_keys
from kerbside.plans.ingest.ledger import (
    Run,
    is_in_runs,
    get_finished_runs,
    create_runs,
    record_runs,
    run_id_column,
)
from kerbside.plans.ingest.validation import (
    is_data_row,
    typed_columns,
    summarise_validation,
)
from kerbside.schemas import (
    COORDINATES,
    DUPLICATE_LOG,
    QR_CODES,
    VALIDATED_TABLES,
    Feed,
    Table,
)
from kerbside.session import run_concurrently
from kerbside.sources.tables import FleetTables, record_target_table
from kerbside.sources.warehouse import Transaction, Warehouse


def _has_coordinate_columns(table: Table) -> bool:
    return set(COORDINATES) <= set(table.columns)


def derived_fields(table: Table) -> list[StructField]:
    """Return the fields the load adds to a table's declared schema: distance (for rides) and source batch date."""
    distance = (
        [StructField("distance_meters", DoubleType())]
        if _has_coordinate_columns(table)
        else []
    )
    return [*distance, StructField("loaded_on", DateType())]


def derived_columns(table: Table, loaded_on: Column) -> list[Column]:
    """Return the expressions that compute `derived_fields` from a typed row."""
    distance = (
        [distance_meters().alias("distance_meters")]
        if _has_coordinate_columns(table)
        else []
    )
    return [*distance, loaded_on.alias("loaded_on")]


def ensure_tables(
    tables: Transaction,
    target_tables: Iterable[Table],
    history: FleetTables | None = None,
) -> None:
    """Create the duplicate log and `target_tables` if they do not exist.

    New target tables start empty or as copies of `history`. Every target table gets its `derived_fields`.
    """
    for table in target_tables:
        if not tables.has(table.name):
            tables.create(
                table.name, table.schema, history.paths(table.name) if history else []
            )
        tables.add_columns(table.name, derived_fields(table))
    if not tables.has(DUPLICATE_LOG.name):
        tables.create(DUPLICATE_LOG.name, DUPLICATE_LOG.schema)


def clone_warehouse(history: FleetTables, label: str) -> Warehouse:
    """Create a warehouse in the shared scratch folder as a shallow clone of `history`. No data is copied."""
    warehouse = Warehouse.scratch(history.spark, label)
    with warehouse.transaction() as tables:
        ensure_tables(tables, VALIDATED_TABLES, history)
    return warehouse


def backfill_distances(rides: DataFrame) -> DataFrame:
    """Fill in `distance_meters` for rides that were cloned from history rather than loaded."""
    return rides.withColumn(
        "distance_meters", coalesce("distance_meters", distance_meters())
    )


def to_table_rows(valid_rows: DataFrame, feed: Feed) -> DataFrame:
    """Convert valid staged rows to the target table schema, sorted by event time within each partition."""
    typed_rows = valid_rows.select(*typed_columns(feed), "batch_date")
    table_rows = typed_rows.select(
        *feed.columns, *derived_columns(feed.table, col("batch_date"))
    )
    return table_rows.sortWithinPartitions(feed.table.event_time)


def insert_new_keys(
    tables: Transaction, feed: Feed, valid_rows: DataFrame
) -> DataFrame:
    """Cast and append the first valid staged row for each new key. Return the inserted keys and their batch dates."""
    new_rows = register_new_keys(tables, feed, valid_rows, tables.read(feed.table.name))
    inserted = tables.append(feed.table.name, to_table_rows(new_rows, feed))
    return inserted.select(feed.key, col("loaded_on").alias("batch_date"))


def to_duplicate_log_entries(
    staged: DataFrame, feed: Feed, run_id: Column
) -> DataFrame:
    """Project staged rows to the duplicate log schema."""
    return staged.select(
        col(feed.key).alias("id"),
        lit(feed.name).alias("table_name"),
        run_id.alias("run_id"),
    )


def validate_deliveries(
    tables: Transaction, feed: Feed, staged: DataFrame, again: bool = False
) -> list[Run]:
    """Validate unprocessed deliveries, or all if `again` is set. Collects one row per delivery to the driver."""
    pending = (
        staged if again else staged.filter(~is_in_runs(get_finished_runs(tables, feed)))
    )
    return create_runs(tables, feed, summarise_validation({feed: pending}).collect())


def get_accepted_rows(staged: DataFrame, feed: Feed, runs: Iterable[Run]) -> DataFrame:
    """Return the staged data rows that belong to accepted runs."""
    return staged.filter(
        is_in_runs(run for run in runs if run.accepted) & is_data_row(feed)
    )


def _get_already_stored_rows(
    accepted: DataFrame, inserted_keys: DataFrame
) -> DataFrame:
    """Return the accepted rows whose key was already stored before their delivery.

    Any key that a delivery did not insert must already have existed, so the target table is not read again.
    Large deliveries that inserted nothing skip the join and its hot key detection.
    """
    if not is_small(accepted) and is_small(inserted_keys) and inserted_keys.isEmpty():
        return accepted
    return salted_join(
        accepted, inserted_keys, inserted_keys.columns, "left_anti", spread_by="line_id"
    )


def load_feed(
    tables: Transaction, feed: Feed, staged: DataFrame, again: bool = False
) -> list[Run]:
    """Insert rows with new keys from a feed's accepted deliveries, and log rows with existing keys as duplicates.

    Processed deliveries are skipped unless `again` is set, which reloads them as new runs. Duplicates of a key within
    the delivery that inserts it are dropped without a log entry. Returns all runs, including rejected ones.
    """
    ensure_tables(tables, [feed.table])
    record_target_table(tables, feed)
    runs = validate_deliveries(tables, feed, staged, again)
    if any(run.accepted for run in runs):
        accepted = get_accepted_rows(staged, feed, runs)
        duplicates = _get_already_stored_rows(
            accepted, insert_new_keys(tables, feed, accepted)
        )
        tables.append(
            DUPLICATE_LOG.name,
            to_duplicate_log_entries(duplicates, feed, run_id_column(runs)),
        )
    record_runs(tables, runs)
    return runs


def load_feeds(
    warehouse: Warehouse, staged: Mapping[Feed, DataFrame], again: bool = False
) -> list[Run]:
    """Run `load_feed` for several feeds concurrently in a single commit."""
    with warehouse.transaction() as tables:
        ensure_tables(tables, [feed.table for feed in staged])
        load_tasks = [
            partial(load_feed, tables, feed, rows, again)
            for feed, rows in staged.items()
        ]
        return [
            run
            for runs in run_concurrently(warehouse.spark, *load_tasks)
            for run in runs
        ]


def insert_new_qr_codes(tables: Transaction, pickups: DataFrame) -> None:
    """Insert new QR codes from the pickups returned by `get_accepted_rows`, including duplicates of existing tasks.

    Each code maps to the lowest vehicle ID it is paired with in its earliest delivery, and is never reassigned.
    """
    ensure_tables(tables, [QR_CODES])
    qr_mappings = pickups.select(
        *QR_CODES.columns, col("batch_date").alias("loaded_on")
    )
    new_rows = select_rows_to_insert(
        qr_mappings,
        tables.read(QR_CODES.name),
        QR_CODES.key,
        ["loaded_on", "vehicle_id"],
    )
    tables.append(QR_CODES.name, new_rows)
