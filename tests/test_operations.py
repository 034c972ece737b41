"""Tests for cycles, statuses, ride sequences and QR codes on small, hand-checkable fleets. Times are in hours.

Vehicle `a` has a duplicate deployment and a missing pickup. Vehicle `b` has a pickup created at the instant its
deployment is resolved. That pickup's resolution time precedes its creation time, and a second pickup follows.
"""

from functools import partial

import pytest

from kerbside.plans.operations import queries
from kerbside.plans.serving.queries import vehicle_last_service
from tests.building import at, deployment, pickup, ride, write_fleet
from tests.comparing import plain


@pytest.fixture(scope="module")
def fleet(tmp_path_factory) -> str:
    deployment_tasks = [
        ("d1", "a", 0, 1),
        ("d2", "a", 20, 21),
        ("d3", "a", 20, 21),
        ("d4", "a", 30, 31),
        ("d5", "b", 2, 5),
    ]
    return write_fleet(
        tmp_path_factory.mktemp("operations"),
        deployments=[deployment(*task) for task in deployment_tasks],
        pickups=[
            pickup("p1", "a", 11, 12),
            pickup("p2", "b", 5, 4),
            pickup("p3", "b", 8, 9),
        ],
        rides=[
            ride("r1", "a", 1, 1, 60, (0, 0, 0, 0)),
            ride("r2", "a", 2, 2, 120, (0, 0, 0, 1)),
            ride("r3", "a", 3, 4, 30, (0, 2, 0, 2)),
            ride("r4", "a", 11, 8, 30),
            ride("r5", "a", 22, None, 30),
            ride("r6", "b", 6, 16, 30),
        ],
    )


@pytest.fixture(scope="module")
def stickers(tmp_path_factory) -> str:
    """Write a fleet where QR codes transitively link `a`, `b` and `c`, and one vehicle ID collides with code X."""
    scans = [
        "a X 1",
        "a X 2",
        "a Y 3",
        "a X 3",
        "b Y 5",
        "b Z 6",
        "c Z 7",
        "e W 1",
        "g T 1",
    ]
    return write_fleet(
        tmp_path_factory.mktemp("stickers"),
        pickups=[
            pickup(f"p{n}", v, int(hour), 9, code)
            for n, (v, code, hour) in enumerate(map(str.split, scans))
        ],
        deployments=[deployment(vehicle, vehicle, 0, 0) for vehicle in "abe"],
        qr_codes=[("X", "a"), ("Y", "a"), ("W", "X"), ("T", "g")],
    )


def test_last_service_breaks_ties_by_highest_id(spark, fleet):
    expected = [("a", 31, "d4", 11, "p1", True), ("b", 5, "d5", 8, "p3", False)]
    assert plain(vehicle_last_service(spark, fleet)) == expected


def test_deployment_cycle_ends_at_next_task(spark, fleet):
    assert plain(queries.deployment_cycles(spark, fleet)) == [
        ("d1", "a", 1, "pickup", "p1", 11, 10),
        ("d2", "a", 21, "redeployed", "d3", 21, 0),
        ("d3", "a", 21, "redeployed", "d4", 31, 10),
        ("d4", "a", 31, "open", None, None, None),
        ("d5", "b", 5, "pickup", "p2", 5, 0),
    ]


def test_consecutive_tasks_of_same_type_are_reported_as_gaps(spark, fleet):
    assert plain(queries.service_sequence_gaps(spark, fleet)) == [
        ("deployment", "d3", "a", 21, "d2", 21, "entered_twice"),
        ("deployment", "d4", "a", 31, "d3", 21, "missing_pickup"),
        ("pickup", "p3", "b", 8, "p2", 5, "missing_deployment"),
    ]


def test_utilisation_counts_rides_strictly_inside_closed_cycles(spark, fleet):
    expected = [("a", 1, 10, 2, 2.5, 6, 0.25, 14.4), ("b", 1, 0, 0, 0, 0, None, None)]
    assert plain(queries.vehicle_utilisation(spark, fleet)) == expected


def test_rides_on_cycle_boundaries_count_as_outside(spark, fleet):
    assert plain(queries.rides_outside_cycles(spark, fleet)) == [
        ("r1", "a", 1, 1, "not_deployed", None, None),
        ("r4", "a", 11, 8, "picked_up", 1, 11),
        ("r6", "b", 6, 16, "picked_up", 5, 5),
    ]


def test_deployment_end_takes_precedence_over_simultaneous_pickup(spark, fleet):
    periods = plain(queries.vehicle_status_history(spark, fleet))
    assert periods[1:3] == [
        ("a", 1, 11, "deploy_end", 3),
        ("a", 11, 12, "pickup_start", 1),
    ]
    assert periods[8:] == [
        ("b", 2, 4, "deploy_start", 0),
        ("b", 4, 5, "pickup_end", 0),
        ("b", 5, 8, "deploy_end", 1),
        ("b", 8, 9, "pickup_start", 0),
        ("b", 9, None, "pickup_end", 0),
    ]


def test_vehicle_status_carries_forward_across_hours_without_events(spark, fleet):
    rows = plain(queries.vehicles_on_street(spark, fleet))
    hourly_counts = [f"{hour:g}:{''.join(map(str, counts))}" for hour, *counts in rows]
    expected = "0:0010 1:0001 2:0011 4:0101 5:0002 8:1001 9:0101 11:1100 12:0200 20:0110 21:0101 30:0110 31:0101"
    assert hourly_counts == expected.split()


def test_negative_resolution_times_are_counted_but_excluded_from_stats(spark, fleet):
    assert plain(queries.task_resolution_times(spark, fleet)) == [
        ("deployment", "04-01", 4, 0, 90, 60, 144, 180),
        ("deployment", "04-02", 1, 0, 60, 60, 60, 60),
        ("pickup", "04-01", 3, 1, 60, 60, 60, 60),
    ]


def test_adjacent_rides_do_not_overlap(spark, fleet):
    assert plain(queries.overlapping_rides(spark, fleet)) == [("r3", "a", "r2", 1800)]


def test_gaps_between_rides(spark, fleet):
    assert plain(queries.ride_gaps(spark, fleet)) == [
        ("r2", "a", "r1", 0, 0, False),
        ("r3", "a", "r2", -3600, 111_320.032, False),
        ("r4", "a", "r3", 27_000, None, False),
        ("r5", "a", "r4", 37_800, None, True),
    ]


def test_duplicate_vehicle_qr_code_pairs_are_counted_once(spark, stickers):
    assert plain(queries.qr_one_to_one(spark, stickers)) == [
        (7, 5, 5, 2, 2, False, False)
    ]


def test_reused_qr_code_starts_new_period(spark, stickers):
    expected = [
        ("a", 1, "X", 2, 1, 3, False),
        ("a", 2, "Y", 1, 3, 3, True),
        ("a", 3, "X", 1, 3, None, False),
    ]
    assert plain(queries.qr_history(spark, stickers))[:3] == expected


def test_reports_each_endpoint_mismatch_type(spark, stickers):
    assert plain(queries.endpoint_disagreements(spark, stickers)) == [
        ("T", "report_only", 0, None, "g"),
        ("W", "different", 1, "e", "X"),
        ("Y", "ambiguous", 2, "a", "a"),
        ("Z", "api_only", 1, "b", None),
    ]


def test_identity_groups_link_by_shared_qr_code_and_ignore_id_code_collisions(
    spark, stickers
):
    expected = [
        ("X", "X", 2, 1),
        *((vehicle, "a", 3, 3) for vehicle in "abc"),
        ("e", "X", 2, 1),
        ("g", "g", 1, 1),
    ]
    assert plain(queries.vehicle_identity_groups(spark, stickers)) == expected


def test_qr_code_repairs_use_latest_scan(spark, stickers):
    expected = [
        ("W", "reassign", "X", "e", 1),
        ("Y", "reassign", "a", "b", 5),
        ("Z", "insert", None, "c", 7),
    ]
    assert plain(queries.qr_code_repairs(spark, stickers)) == expected


def test_idle_time_starts_at_latest_end_time_and_ignores_future_rides(spark, tmp_path):
    data_dir = write_fleet(
        tmp_path,
        deployments=[
            deployment(vehicle, vehicle, 0, 1)
            for vehicle in ("long", "parked", "unused", "gone", "busy")
        ],
        pickups=[pickup("p", "gone", 50, 51)],
        rides=[
            ride("l1", "long", 2, minutes=97 * 60),
            ride("l2", "long", 3),
            ride("p1", "parked", 75, minutes=60, route=(1, 2, 3, 4)),
            *(ride(f"b{n}", "busy", 100) for n in range(200)),
            ride("future", "busy", 10_000),
        ],
    )
    get_idle_vehicles = partial(queries.idle_vehicles, spark, data_dir)
    assert plain(get_idle_vehicles()) == [
        ("parked", "parked", 76, 24, 3, 4),
        ("unused", "unused", 1, 99, None, None),
    ]
    assert plain(get_idle_vehicles(as_of=at(30)), "vehicle_id idle_hours") == [
        (v, 29) for v in ("busy", "gone", "parked", "unused")
    ]


def test_passed_over_vehicles_counts_only_nearby_starts_strictly_inside_idle_period(
    spark, tmp_path
):
    starts = [
        (1, 0),
        (2, -0.002),
        (3, 0.0039),
        (3, 0.004),
        (3, -0.0021),
        (5, 0),
        (7, 0),
        (8, 0),
    ]
    data_dir = write_fleet(
        tmp_path,
        pickups=[pickup("p1", "v", 0, 0), pickup("p2", "v", 5, 5)],
        rides=[
            *(
                ride(f"v{hour}", "v", hour, None, minutes, (9, 9, 0, 0))
                for hour, minutes in ((0, 60), (6, -60))
            ),
            *(
                ride(f"o{n}", "other", hour, route=(lat, 0, None, None))
                for n, (hour, lat) in enumerate(starts)
            ),
        ],
    )
    assert plain(queries.passed_over_vehicles(spark, data_dir)) == [
        ("v0", "v", 1, 5, 2),
        ("v6", "v", 6, 8, 1),
    ]
