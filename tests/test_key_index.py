"""Tests for the key index, corrections and delivery rollbacks. All records, including corrupted ones, are synthetic."""

import re

import pytest

from kerbside.operators.sizing import MIN_SLICE_ROWS_SETTING
from kerbside.plans.ingest import corrections, drills, queries, retraction
from kerbside.plans.ingest.key_index import index_table_name, init_key_index
from kerbside.plans.ingest.loading import load_feeds, clone_warehouse
from kerbside.plans.serving.event_table import EVENT_TABLE, refresh_event_table
from kerbside.schemas import DUPLICATE_LOG, PICKUP_FEED, RIDE_FEED, RIDES
from kerbside.session import session_settings
from kerbside.sources.tables import FleetTables
from tests.building import (
    LARGE_DATA_SETTINGS,
    day,
    padded,
    make_staged_rows,
    make_stored_ride,
    make_raw_record,
    write_fleet,
)
from tests.comparing import (
    assert_same_rows,
    plain,
    get_physical_plan,
    count_scanned_rows,
    with_read_counter,
)

INDEX = index_table_name(RIDE_FEED)


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory) -> FleetTables:
    """Build a fleet where ride `s` is already stored.

    The second ride delivery has the highest amounts, and the third fails validation.
    """

    def make_rides(*specs: str) -> list[list]:
        return [
            make_raw_record(RIDE_FEED, spec[0], gross_amount=spec[1:]) for spec in specs
        ]

    def make_pickups(*specs: str) -> list[list]:
        pairs = map(str.split, specs)
        return [
            make_raw_record(
                PICKUP_FEED, "task", qr_code=code, vehicle_id=padded(vehicle)
            )
            for code, vehicle in pairs
        ]

    folder = write_fleet(
        tmp_path_factory.mktemp("keys"),
        rides=[make_stored_ride("s")],
        staged_rides=make_staged_rows(
            make_rides("a1", "a2", "s3.250"),
            make_rides("a2", "b90", "c90", "s90"),
            make_rides("c1", "x1,5"),
            make_rides("b3", "b3", "A1", "s3.25"),
            make_rides("b3"),
        ),
        qr_codes=[("STORED", "first")],
        staged_pickups=make_staged_rows(
            make_pickups("STORED a", "SHARED c", "SHARED b"),
            make_pickups("SHARED a"),
            make_pickups("LOST a"),
        ),
    )
    return FleetTables(spark, folder)


def make_indexed_copy(fleet: FleetTables):
    warehouse = clone_warehouse(fleet, "indexed")
    with warehouse.transaction() as txn:
        init_key_index(txn, RIDE_FEED, txn.read(RIDES.name))
    return warehouse


def test_qr_code_maps_to_lowest_vehicle_id_in_its_first_delivery(spark, fleet):
    assert plain(queries.merge_qr_codes(spark, fleet.folder)) == [
        ("SHARED", "b", "05-01"),
        ("STORED", "first", None),
    ]


def test_index_records_source_line_of_each_key(spark, fleet):
    assert plain(queries.maintain_key_index(spark, fleet.folder)) == [
        ("pickup", "task", "05-01", 0),
        ("ride", "A", "05-04", 11),
        ("ride", "a", "05-01", 0),
        ("ride", "b", "05-02", 4),
        ("ride", "c", "05-02", 5),
        ("ride", "s", None, None),
    ]


@pytest.mark.parametrize("partitions", ["3", "50"])
def test_large_history_creates_index_that_is_not_shuffled(
    spark, sample_fleet, as_if_large, partitions
):
    fleet_tables = FleetTables(spark, sample_fleet)
    warehouse = clone_warehouse(fleet_tables, "long")
    staged_df = fleet_tables.staged(RIDE_FEED)
    load_feeds(warehouse, {RIDE_FEED: staged_df})
    snapshot = warehouse.snapshot()
    with (
        session_settings(spark, {"spark.sql.shuffle.partitions": partitions}),
        snapshot.buckets(INDEX).matching(
            snapshot.folders(INDEX), snapshot.schema(INDEX), staged_df
        ) as matched_df,
    ):
        plan_tree = get_physical_plan(matched_df).partition("\n\n")[0]
    index_subplan = "".join(
        line for line in plan_tree.splitlines() if re.match(r" *:", line)
    )
    assert "ShuffledHashJoin LeftSemi BuildRight" in plan_tree
    assert "Scan parquet spark_catalog" in index_subplan and not re.search(
        "Exchange|Sort", index_subplan
    )
    assert_same_rows(
        snapshot.read(INDEX).select("ride_id"),
        snapshot.read(RIDES.name).select("ride_id"),
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_index_compaction_preserves_all_keys(fleet):
    warehouse = make_indexed_copy(fleet)
    for _ in range(2):
        load_feeds(warehouse, {RIDE_FEED: fleet.staged(RIDE_FEED)}, again=True)
        with warehouse.transaction() as txn:
            txn.compact(INDEX)
    assert len(txn.folders(INDEX)) == 1
    assert warehouse.read(INDEX).count() == warehouse.read(RIDES.name).count() == 5


def test_deliveries_without_new_rows_are_scanned_only_for_checks_and_logging(
    spark, sample_fleet
):
    fleet_tables = FleetTables(spark, sample_fleet)
    warehouse = make_indexed_copy(fleet_tables)
    staged_df = fleet_tables.staged(RIDE_FEED)
    load_feeds(warehouse, {RIDE_FEED: staged_df})
    instrumented_df, read_counter = with_read_counter(staged_df)
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "200"}):
        load_feeds(warehouse, {RIDE_FEED: instrumented_df}, again=True)
    # Four scans: validate the rows, look up their keys, claim unmatched keys and log duplicates.
    assert read_counter.value == 4 * staged_df.count()


def test_replay_counts_each_written_row_once(fleet):
    warehouse = clone_warehouse(fleet, "replay")
    totals_df = drills.replay(warehouse, {RIDE_FEED: fleet.staged(RIDE_FEED)}, passes=3)
    assert plain(totals_df) == [
        ("ride", 1, 4, 7, 5),
        ("ride", 2, 0, 12, 5),
        ("ride", 3, 0, 12, 5),
    ]
    assert (
        count_scanned_rows(totals_df)
        == warehouse.read(RIDES.name).count()
        + warehouse.read(DUPLICATE_LOG.name).count()
    )


@pytest.mark.parametrize(
    "settings",
    [{}, LARGE_DATA_SETTINGS, {MIN_SLICE_ROWS_SETTING: "50"}],
    ids=["small", "large", "mixed"],
)
def test_replay_handles_null_keys_duplicate_lines_and_empty_feeds(
    spark, tmp_path, settings
):
    new_ride = make_raw_record(RIDE_FEED, "a")
    existing_ride = make_raw_record(RIDE_FEED, "s")
    null_key_ride = make_raw_record(RIDE_FEED, "k", ride_id=None)
    folder = write_fleet(
        tmp_path,
        rides=[
            make_stored_ride("s"),
            make_stored_ride("s"),
            (None, *make_stored_ride("n")[1:]),
        ],
        staged_rides=make_staged_rows(
            [RIDE_FEED.columns, new_ride, null_key_ride, existing_ride], [new_ride]
        )
        * 2,
    )
    with session_settings(spark, settings):
        totals = plain(queries.ingest_replay(spark, folder))
    empty_feed_totals = [
        (feed, pass_no, 0, 0, 0)
        for feed in ("deployment", "pickup")
        for pass_no in (1, 2)
    ]
    assert totals == [*empty_feed_totals, ("ride", 1, 1, 4, 4), ("ride", 2, 0, 6, 4)]


def test_rolled_back_rides_are_replaced_only_from_accepted_deliveries(spark, fleet):
    expected = [
        ("b", "05-02", 90, "replaced", "05-04", 3, 1),
        ("c", "05-02", 90, "deleted", None, None, 0),
    ]
    assert plain(queries.retract_delivery(spark, fleet.folder)) == expected


def test_rollback_is_equivalent_to_never_loading_the_delivery(fleet):
    staged_df = fleet.staged(RIDE_FEED)
    actual_warehouse = make_indexed_copy(fleet)
    expected_warehouse = make_indexed_copy(fleet)
    load_feeds(
        expected_warehouse,
        {RIDE_FEED: staged_df.filter(staged_df.batch_date != day(2))},
    )
    for last_day in (1, 5):
        load_feeds(
            actual_warehouse,
            {RIDE_FEED: staged_df.filter(staged_df.batch_date <= day(last_day))},
        )
    with actual_warehouse.transaction() as txn:
        refresh_event_table(txn)
    unaffected_folders = txn.folders(RIDES.name)[:2]
    for n_rolled_back in (2, 0):
        with actual_warehouse.transaction() as txn:
            assert (
                retraction.roll_back_delivery(txn, RIDE_FEED, staged_df, day(2)).count()
                == n_rolled_back
            )
            refresh_event_table(txn)
    for table in (RIDES.name, DUPLICATE_LOG.name, INDEX):
        assert_same_rows(actual_warehouse.read(table), expected_warehouse.read(table))
    assert txn.folders(RIDES.name)[:2] == unaffected_folders
    assert plain(actual_warehouse.read(EVENT_TABLE), "event_id gross_amount") == [
        ("A", 1),
        ("a", 1),
        ("b", 3),
        ("s", 3.25),
    ]


@pytest.mark.parametrize("last_days", [(5,), (1, 2, 5, 5)])
def test_only_changed_records_create_versions_regardless_of_batching(
    fleet, warehouse, last_days
):
    staged_df = fleet.staged(RIDE_FEED)
    with warehouse.transaction() as txn:
        corrections.init_ride_versions(txn, fleet.rides)
        for last_day in last_days:
            corrections.apply_corrections(
                txn, staged_df.filter(staged_df.batch_date <= day(last_day))
            )
    assert plain(
        txn.read(corrections.RIDE_VERSIONS),
        "ride_id version_no gross_amount valid_from valid_to",
    ) == [
        ("A", 1, 1, "05-04", None),
        ("a", 1, 1, "05-01", "05-01"),
        ("a", 2, 2, "05-01", None),
        ("b", 1, 90, "05-02", "05-04"),
        ("b", 2, 3, "05-04", None),
        ("c", 1, 90, "05-02", None),
        ("s", 1, 3.25, None, "05-02"),
        ("s", 2, 90, "05-02", "05-04"),
        ("s", 3, 3.25, "05-04", None),
    ]
    assert corrections.get_current_versions(txn).count() == 5
