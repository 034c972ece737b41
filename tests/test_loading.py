"""Tests for feed loading rules. All records, including the malformed ones, are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit

from kerbside.plans.ingest import drills, table_setup
from kerbside.plans.ingest.ledger import get_finished_runs
from kerbside.plans.ingest.loading import load_feeds
from kerbside.plans.ingest.quarantine import load_with_quarantine, quarantine_table_name
from kerbside.schemas import (
    DEPLOYMENT_FEED,
    DUPLICATE_LOG,
    FEEDS,
    PICKUP_FEED,
    RIDE_FEED,
    RIDES,
    VALIDATED_TABLES,
)
from kerbside.session import session_settings
from kerbside.sources.tables import FleetTables
from tests.building import day, padded, staged, make_raw_record
from tests.comparing import collect_sorted_rows

parametrize_feeds = pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)


def make_violation_cases(feed) -> list[tuple]:
    """Return field overrides that invalidate a record of any feed, each with the expected violation and column."""
    start_col, end_col = feed.times
    return [
        (feed, {feed.key: "short"}, "length", feed.key),
        (feed, {"vehicle_id": "v" * 25}, "length", "vehicle_id"),
        (feed, {"vehicle_id": "short", end_col: None}, "not_null", end_col),
        (
            feed,
            {feed.key: "short", "vehicle_id": None, end_col: None},
            "not_null",
            "vehicle_id",
        ),
        (
            feed,
            {"vehicle_id": None, end_col: "2024-04-30-08:45:00 UTC"},
            "time_syntax",
            end_col,
        ),
        (feed, {start_col: "2024-04-30 08:75:00 UTC"}, "time_range", start_col),
    ]


VIOLATION_CASES = [
    *(case for feed in FEEDS for case in make_violation_cases(feed)),
    (PICKUP_FEED, {"qr_code": "CODE1", "vehicle_id": "short"}, "length", "qr_code"),
    (RIDE_FEED, {"gross_amount": "3,25"}, "number_syntax", "gross_amount"),
    (RIDE_FEED, {"end_lat": ""}, "number_syntax", "end_lat"),
]


@pytest.fixture
def load(spark, warehouse):
    return lambda feed, *batches, reload=False: load_feeds(
        warehouse, {feed: staged(spark, feed, *batches)}, reload
    )


def read_stored_keys(warehouse, feed) -> list[str]:
    return [
        key.rstrip("_")
        for (key,) in collect_sorted_rows(warehouse.read(feed.table.name), feed.key)
    ]


def read_duplicate_log(warehouse) -> list[tuple]:
    return [
        (key.rstrip("_"), *rest)
        for key, *rest in collect_sorted_rows(warehouse.read(DUPLICATE_LOG.name))
    ]


@parametrize_feeds
def test_load_casts_valid_records_and_drops_headers_and_null_keys(
    load, warehouse, feed
):
    (run,) = load(
        feed, [make_raw_record(feed, "a"), feed.columns, [None] * len(feed.columns)]
    )
    timestamps = datetime(2024, 4, 30, 8, 15, 0, 250_000, UTC), datetime(
        2024, 4, 30, 8, 45, tzinfo=UTC
    )
    stored_rows = collect_sorted_rows(
        warehouse.read(feed.table.name), feed.key, *feed.times, "loaded_on"
    )
    assert run.accepted
    assert stored_rows == [(padded("a"), *timestamps, day(1))]
    assert read_duplicate_log(warehouse) == []


@parametrize_feeds
def test_reloading_batch_inserts_nothing_and_logs_all_rows_as_duplicates(
    load, warehouse, feed
):
    records = [make_raw_record(feed, key) for key in "abb"]
    load(feed, records)
    load(feed, records, reload=True)
    assert read_stored_keys(warehouse, feed) == ["a", "b"]
    assert read_duplicate_log(warehouse) == [
        (key, feed.name, f"{feed.name}_2024-05-01_2") for key in "abb"
    ]


@pytest.mark.parametrize("feed, changes, violation, column", VIOLATION_CASES)
def test_one_invalid_row_rejects_entire_batch(
    load, warehouse, caplog, feed, changes, violation, column
):
    (run,) = load(
        feed, [make_raw_record(feed, "a"), make_raw_record(feed, "b", **changes)]
    )
    assert (run.accepted, run.first_line_id, run.violation, run.column_name) == (
        False,
        3,
        violation,
        column,
    )
    assert read_stored_keys(warehouse, feed) == []
    assert f"Refused {feed.name}_2024-05-01: {violation} in {column}" in caplog.text


def test_rejected_batch_logs_no_duplicates_and_does_not_block_later_batches(
    load, warehouse
):
    a, b, c = (make_raw_record(RIDE_FEED, key) for key in "abc")
    load(
        RIDE_FEED,
        [a],
        [a, b, make_raw_record(RIDE_FEED, "a", vehicle_id=None)],
        [b, c, a],
    )
    assert read_stored_keys(warehouse, RIDE_FEED) == ["a", "b", "c"]
    assert read_duplicate_log(warehouse) == [("a", "ride", "ride_2024-05-03")]


def test_deduplication_keeps_first_row_per_key(load, warehouse):
    first, duplicate, correction = (
        make_raw_record(RIDE_FEED, "a", gross_amount=amount)
        for amount in ("5", "1", "9")
    )
    load(RIDE_FEED, [first, duplicate], [correction])
    assert collect_sorted_rows(warehouse.read(RIDES.name), "gross_amount") == [(5,)]


def test_zero_coordinate_becomes_null_but_zero_amount_is_preserved(load, warehouse):
    load(
        RIDE_FEED,
        [
            make_raw_record(RIDE_FEED, "a"),
            make_raw_record(RIDE_FEED, "b", end_lat="-0.00", gross_amount="0"),
        ],
    )
    assert collect_sorted_rows(
        warehouse.read(RIDES.name), "end_lat", "gross_amount", "distance_meters"
    ) == [
        (Decimal("48.51"), Decimal("3.25"), pytest.approx(1113.2003)),
        (None, 0, None),
    ]


def test_skips_already_loaded_batches(load, warehouse):
    a, b = (make_raw_record(DEPLOYMENT_FEED, key) for key in "ab")
    load(DEPLOYMENT_FEED, [a])
    assert [run.batch_date for run in load(DEPLOYMENT_FEED, [a], [b])] == [day(2)]
    assert read_duplicate_log(warehouse) == []


def test_crash_between_writes_leaves_no_partial_commit_and_retry_recovers(
    spark, load, warehouse
):
    a, b = (make_raw_record(RIDE_FEED, key) for key in "ab")
    drills.load_until_crash(
        warehouse, RIDE_FEED, staged(spark, RIDE_FEED, [a], [a, b]), crash_on=day(2)
    )
    assert (read_stored_keys(warehouse, RIDE_FEED), read_duplicate_log(warehouse)) == (
        ["a"],
        [],
    )
    load(RIDE_FEED, [a], [a, b])
    assert read_stored_keys(warehouse, RIDE_FEED) == ["a", "b"]
    assert read_duplicate_log(warehouse) == [("a", "ride", "ride_2024-05-02")]
    assert len(warehouse.unused_folders()) == 1


def test_quarantines_invalid_rows_unchanged_and_loads_valid_rows(spark, warehouse):
    invalid = make_raw_record(PICKUP_FEED, "a", qr_code=" CODE01")
    valid = make_raw_record(PICKUP_FEED, "a")
    batches = staged(spark, PICKUP_FEED, [invalid, valid, valid], [valid])
    outcomes = collect_sorted_rows(
        load_with_quarantine(warehouse, {PICKUP_FEED: batches}),
        "batch_date",
        "line_id",
        "outcome",
    )
    assert [row[-1] for row in outcomes] == [
        "header",
        "quarantined",
        "inserted",
        "repeat",
        "header",
        "duplicate",
    ]
    assert read_stored_keys(warehouse, PICKUP_FEED) == ["a"]
    assert read_duplicate_log(warehouse) == [("a", "pickup", "pickup_2024-05-02")]
    assert collect_sorted_rows(warehouse.read(quarantine_table_name(PICKUP_FEED))) == [
        (2, day(1), *invalid, None, "length", "qr_code")
    ]


def test_recreated_tables_are_empty_and_have_constraint_metadata(
    spark, load, warehouse
):
    load(
        RIDE_FEED, [make_raw_record(RIDE_FEED, "a")], [make_raw_record(RIDE_FEED, "a")]
    )
    table_setup.create_tables(
        warehouse,
        {table: table_setup.no_rows(spark, table) for table in VALIDATED_TABLES},
    )
    snapshot = warehouse.snapshot()
    expected = [table.name for table in (*VALIDATED_TABLES, DUPLICATE_LOG)] + [
        feed.staging_name for feed in FEEDS
    ]
    assert {
        name: snapshot.read(name).count() for name in snapshot.names
    } == dict.fromkeys(expected, 0)
    assert get_finished_runs(snapshot, RIDE_FEED) == []
    assert [snapshot.read(table.name).columns for table in VALIDATED_TABLES] == [
        t.columns for t in VALIDATED_TABLES
    ]
    assert snapshot.schema(RIDES.name)["ride_id"].metadata == {
        "required": True,
        "is_key": True,
        "length": 20,
    }
    assert snapshot.schema(RIDES.name)["gross_amount"].metadata == {
        "required": False,
        "is_key": False,
    }


def test_created_table_is_range_partitioned_by_event_time(
    spark, warehouse, sample_fleet
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table_setup.create_tables(
            warehouse, {RIDES: FleetTables(spark, sample_fleet).rides}
        )
    by_file = warehouse.read(RIDES.name).groupBy(input_file_name())
    time_ranges = collect_sorted_rows(
        by_file.agg(
            F.min(RIDES.event_time).alias("a"), F.max(RIDES.event_time).alias("b")
        ),
        "a",
        "b",
    )
    bounds = [bound for time_range in time_ranges for bound in time_range]
    assert len(time_ranges) > 1
    assert bounds == sorted(bounds)


@pytest.mark.parametrize(
    "spoil, complaint",
    [
        (
            lambda df: df.drop("vehicle_id"),
            "vehicle_id should be string but is missing",
        ),
        (
            lambda df: df.withColumn("end_lat", lit(1.5)),
            r"end_lat should be decimal\(38,18\) but is double",
        ),
        (lambda df: df.withColumn("colour", lit("red")), "colour is not declared"),
    ],
)
def test_create_tables_rejects_missing_mistyped_or_undeclared_columns(
    spark, warehouse, spoil, complaint
):
    with pytest.raises(table_setup.SchemaMismatch, match=complaint):
        table_setup.create_tables(
            warehouse, {RIDES: spoil(table_setup.no_rows(spark, RIDES))}
        )
    assert warehouse.snapshot().names == []


def test_audit_accepts_columns_added_by_load_and_rejects_other_extra_columns(
    spark, load, warehouse
):
    table_setup.create_tables(
        warehouse,
        {table: table_setup.no_rows(spark, table) for table in VALIDATED_TABLES},
    )
    load(RIDE_FEED, [make_raw_record(RIDE_FEED, "a")])
    assert table_setup.audit_tables(warehouse.snapshot()).count() == 20
    with warehouse.transaction() as txn:
        txn.replace(RIDES.name, txn.read(RIDES.name).withColumn("colour", lit("red")))
    with pytest.raises(table_setup.SchemaMismatch, match="colour is not declared"):
        table_setup.audit_tables(warehouse.snapshot())
