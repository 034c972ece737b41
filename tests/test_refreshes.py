"""Tests for the reads and writes of serving table builds and refreshes. The edge-case records are synthetic."""

import pytest

from kerbside.operators import sizing
from kerbside.plans.ingest.loading import load_feeds, clone_warehouse
from kerbside.plans.serving import event_table, lookup_table, queries
from kerbside.schemas import DEPLOYMENT_FEED, PICKUP_FEED, RIDE_FEED
from kerbside.session import session_settings
from kerbside.sources.scratch import materialise
from kerbside.sources.tables import FleetTables
from tests.building import (
    LARGE_DATA_SETTINGS,
    at,
    deployment,
    padded,
    pickup,
    ride,
    make_staged_rows,
    make_raw_record,
    write_fleet,
)
from tests.comparing import (
    assert_same_rows,
    plain,
    get_physical_plan,
    with_read_counter,
)

VEHICLE, OTHER, STRAY = map(padded, ("vehicle", "other", "stray"))

parametrize_data_sizes = pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["small", "large"]
)


@pytest.fixture(scope="module")
def odd_fleet(spark, tmp_path_factory) -> FleetTables:
    """Build a fleet with duplicates and null vehicles, codes, IDs and times. Staged events fall between `r1` and `r2`."""
    data_dir = write_fleet(
        tmp_path_factory.mktemp("odd"),
        deployments=[
            *[deployment("d1", VEHICLE, 1, 2)] * 2,
            deployment("d2", None, 1, 2),
            ("d3", OTHER, None, None),
        ],
        pickups=[
            *[pickup("p1", VEHICLE, 3, 4)] * 2,
            pickup(None, VEHICLE, 9, 10, code=None),
            pickup("p2", VEHICLE, 0, 1, code=VEHICLE),
            pickup("p3", None, 9, 10),
            pickup("p4", STRAY, 9, 10),
            ("p5", OTHER, "", None, at(10)),
        ],
        rides=[
            ride("r1", VEHICLE, 5),
            *[ride("r2", VEHICLE, 800)] * 2,
            ride("r3", None, 800),
        ],
        staged_deployments=make_staged_rows([make_raw_record(DEPLOYMENT_FEED, "late")])
        * 2,
        staged_pickups=make_staged_rows(
            [make_raw_record(PICKUP_FEED, "next", qr_code="CODE02")]
        ),
        staged_rides=make_staged_rows(
            [
                make_raw_record(RIDE_FEED, "new"),
                make_raw_record(RIDE_FEED, "keyless", ride_id=None),
            ]
        ),
    )
    return FleetTables(spark, data_dir)


@parametrize_data_sizes
def test_refresh_updates_deployment_ids_for_edge_case_events(
    spark, odd_fleet, settings
):
    with session_settings(spark, settings):
        changes_df = queries.refresh_bi_events(spark, odd_fleet.folder)
    assert plain(
        changes_df, "event_id change_type old_deployment_id last_deployment_id"
    ) == [
        ("late", "inserted", None, "late"),
        ("new", "inserted", None, "d1"),
        *[("r2", "updated", "d1", "late")] * 2,
    ]


def test_new_events_are_not_materialised_before_tagging(
    odd_fleet, as_if_large, monkeypatch
):
    warehouse = clone_warehouse(odd_fleet, "copies")
    materialised_dfs = []
    with warehouse.transaction() as txn:
        event_table.refresh_event_table(txn)
    load_feeds(
        warehouse,
        {feed: odd_fleet.staged(feed) for feed in (RIDE_FEED, DEPLOYMENT_FEED)},
    )

    def materialise_spy(df):
        materialised_dfs.append(materialise(df))
        return materialised_dfs[-1]

    for module in (sizing, event_table):
        monkeypatch.setattr(module, "materialise", materialise_spy)
    with warehouse.transaction() as txn:
        event_table.refresh_event_table(txn)
    materialised_ids = {
        record_id
        for df in materialised_dfs
        if "record_id" in df.columns
        for (record_id,) in plain(df, "record_id")
    }
    assert materialised_ids == {"d1", "r2"}


def test_distances_are_computed_after_range_shuffle(odd_fleet):
    before, _, after = get_physical_plan(
        event_table.build_event_rows(odd_fleet.rides, odd_fleet.deployments)
    ).partition("rangepart")
    assert "ASIN" in after and "ASIN" not in before


@parametrize_data_sizes
def test_edge_case_tasks_produce_one_row_per_deployed_vehicle_lookup_key(
    spark, odd_fleet, settings
):
    with session_settings(spark, settings):
        mart_df = queries.build_performance_mart(spark, odd_fleet.folder)
        changes_df = queries.refresh_performance_mart(spark, odd_fleet.folder)
    old_event_ids = "r1,d1,d1"
    new_event_ids = f"r2,r2,{padded('late')},d1,d1"
    assert plain(mart_df, "lookup event_ids") == [
        ("", "d3"),
        ("CODE01", old_event_ids),
        ("other", "d3"),
        ("vehicle", old_event_ids),
        (None, old_event_ids),
    ]
    assert plain(changes_df, "lookup change_type old_event_ids event_ids") == [
        ("CODE01", "updated", old_event_ids, new_event_ids),
        ("CODE02", "inserted", None, new_event_ids),
        ("vehicle", "updated", old_event_ids, new_event_ids),
        (None, "inserted", None, new_event_ids),
    ]


def test_large_task_history_is_not_rescanned_for_lookup_keys(spark, sample_fleet):
    fleet = FleetTables(spark, sample_fleet)
    deployments_df, deployments_read = with_read_counter(fleet.deployments)
    pickups_df, pickups_read = with_read_counter(fleet.pickups)
    with session_settings(spark, LARGE_DATA_SETTINGS):
        lookup_df = materialise(
            lookup_table.build_lookup_rows(deployments_df, pickups_df, fleet.rides)
        )
    assert pickups_read.value == fleet.pickups.count()
    # Deployments are scanned twice: for the most recently resolved one and for the most recently created ones.
    assert deployments_read.value == 2 * fleet.deployments.count()
    assert_same_rows(
        lookup_df,
        lookup_table.build_lookup_rows(fleet.deployments, fleet.pickups, fleet.rides),
    )
