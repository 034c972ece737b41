"""Lookup table: each vehicle's precomputed JSON response, keyed by its id and by each of its QR codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from kerbside.operators.frames import union_by_name
from kerbside.operators.sizing import is_small, materialise_if_large
from kerbside.operators.skew import lookup_join, salted_join
from kerbside.plans.serving.recent_events import get_latest_events
from kerbside.schemas import COORDINATES, DEPLOYMENTS, PICKUPS, RIDES
from kerbside.sources.scratch import materialise
from kerbside.sources.tables import get_target_table
from kerbside.sources.warehouse import Snapshot, Transaction

LOOKUP_TABLE = "vehicle_lookups"
LOOKUP_KEY = ("lookup", "vehicle_id")
LOOKUP_SCHEMA = "lookup string, vehicle_id string, event_ids string, response string"


def build_vehicle_answers(events: DataFrame) -> DataFrame:
    """Aggregate `get_latest_events` rows into each vehicle's `event_ids` and JSON `response`, omitting null fields."""
    is_ride = col("event") == "ride"
    event_struct = struct(
        "vehicle_id",
        "event",
        when(~is_ride, col("event_id")).alias("task_id"),
        when(is_ride, col("event_id")).alias("ride_id"),
        *(
            col(name).cast("double").alias(name)
            for name in ("revenue", "distance_meters", *COORDINATES)
        ),
    )
    sorted_events = sort_array(
        collect_list(struct("recency", "event_id", event_struct.alias("member")))
    )
    return (
        events.groupBy("vehicle_id")
        .agg(sorted_events.alias("events"))
        .select(
            "vehicle_id",
            array_join("events.event_id", ",").alias("event_ids"),
            to_json("events.member", {"ignoreNullFields": "true"}).alias("response"),
        )
    )


def _expand_by_lookup_key(
    vehicles: DataFrame, deployments: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Expand each deployed vehicle in `vehicles` to one row per lookup key: its id and each QR code in its pickups."""
    keys = union_by_name(
        deployments.select("vehicle_id", col("vehicle_id").alias("lookup")),
        pickups.select("vehicle_id", col("qr_code").alias("lookup")),
    )
    joined = salted_join(
        keys.distinct(), vehicles, "vehicle_id", spread_by="lookup", sized_like=pickups
    )
    return joined.select("lookup", *vehicles.columns)


def build_lookup_keys(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Build the lookup table's (lookup, vehicle_id) pairs without computing the responses."""
    return _expand_by_lookup_key(
        deployments.select("vehicle_id").distinct(), deployments, pickups
    )


def _get_latest_pickup_per_code(pickups: DataFrame) -> DataFrame:
    """Reduce pickups to what the lookup table needs: the latest time per vehicle and QR code, with a null `task_id`."""
    latest_pickups = pickups.groupBy("vehicle_id", "qr_code").agg(
        F.max("time_task_created").alias("time_task_created")
    )
    return latest_pickups.withColumn("task_id", lit(None).cast("string"))


def build_lookup_rows(
    deployments: DataFrame, pickups: DataFrame, rides: DataFrame
) -> DataFrame:
    """Build the lookup table rows. A QR code used by multiple vehicles gets one row per vehicle.

    Large inputs are not rescanned for the keys: QR codes come from the latest pickups, and vehicle ids from the
    materialised responses, which have one row per deployed vehicle.
    """
    if not is_small(pickups):
        pickups = materialise(_get_latest_pickup_per_code(pickups))
    events = get_latest_events(deployments, pickups, rides)
    responses = materialise_if_large(build_vehicle_answers(events))
    return _expand_by_lookup_key(
        responses, deployments if is_small(events) else responses, pickups
    )


def build_lookup_rows_for_vehicles(
    affected_vehicles: DataFrame,
    deployments: DataFrame,
    pickups: DataFrame,
    rides: DataFrame,
) -> DataFrame:
    """Run `build_lookup_rows` for only the vehicles in `affected_vehicles`."""
    vehicle_ids = materialise_if_large(
        affected_vehicles.select("vehicle_id").distinct()
    )

    def filter_to_affected(tasks: DataFrame) -> DataFrame:
        return lookup_join(
            tasks, vehicle_ids, "vehicle_id", "left_semi", spread_by="task_id"
        )

    # Rides need no separate filter because they are joined to the filtered tasks.
    return build_lookup_rows(
        filter_to_affected(deployments), filter_to_affected(pickups), rides
    )


def _sort_by_lookup(df: DataFrame) -> DataFrame:
    """Sort by key so that a filter on `lookup` can skip all but one row group using min/max statistics."""
    return df.orderBy(*LOOKUP_KEY)


def publish_lookup_table(
    tables: Transaction,
    deployments: DataFrame,
    pickups: DataFrame,
    rides: DataFrame,
    complete: bool = True,
) -> DataFrame:
    """Overwrite the lookup table. Readers see the previous version until the transaction commits.

    Pass `complete=False` if the inputs omit rows present in `tables`; the next refresh then checks every vehicle.
    """
    tables.bookmarks[LOOKUP_TABLE] = tables.version if complete else 0
    return tables.replace(
        LOOKUP_TABLE, _sort_by_lookup(build_lookup_rows(deployments, pickups, rides))
    )


def upsert_lookup_rows(tables: Transaction, updates: DataFrame) -> None:
    tables.upsert(
        LOOKUP_TABLE, updates.select(*LOOKUP_KEY, "event_ids", "response"), LOOKUP_KEY
    )


def refresh_lookup_table(tables: Transaction) -> DataFrame:
    """Recompute the vehicles with new rides or tasks since the last refresh, and upsert the changes.

    The table is fully rebuilt if it is missing or its source tables were replaced. Returns the changed rows with their
    `change_type` and `old_event_ids`.
    """
    source_tables = [
        get_target_table(tables, table.name) for table in (DEPLOYMENTS, PICKUPS, RIDES)
    ]
    if LOOKUP_TABLE not in tables.bookmarks:
        published = publish_lookup_table(tables, *map(tables.read, source_tables))
        return published.withColumns(
            {"old_event_ids": lit(None).cast("string"), "change_type": lit("inserted")}
        )
    new_records = union_by_name(
        *(
            tables.added_after(name, tables.bookmarks[LOOKUP_TABLE])
            for name in source_tables
        )
    )
    recomputed = build_lookup_rows_for_vehicles(
        new_records, *map(tables.read, source_tables)
    )
    existing = tables.read(LOOKUP_TABLE).select(
        *LOOKUP_KEY, col("event_ids").alias("old_event_ids")
    )
    changed_rows = recomputed.join(existing, list(LOOKUP_KEY), "left").filter(
        ~col("event_ids").eqNullSafe(col("old_event_ids"))
    )
    changes = materialise(changed_rows)
    upsert_lookup_rows(tables, changes)
    tables.bookmarks[LOOKUP_TABLE] = tables.version
    return changes.withColumn(
        "change_type", when(isnull("old_event_ids"), "inserted").otherwise("updated")
    )


def look_up(tables: Snapshot, key: str) -> DataFrame:
    """Return the lookup table rows for a vehicle id or QR code."""
    return tables.read(LOOKUP_TABLE).filter(col("lookup") == key)
