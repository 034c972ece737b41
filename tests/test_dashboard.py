"""Tests for dashboard metrics and maps on small, hand-checkable fleets. Times are hour offsets from a Monday."""

import pytest

from kerbside.plans.dashboard import queries
from tests.building import deployment, pickup, ride, write_fleet
from tests.comparing import plain

# Points in the grid cells (0, 0), (0, -1) and (0, 1).
HOME, WEST, EAST = (0, 0), (0, -0.001), (0, 0.01)


@pytest.fixture(scope="module")
def fleet(tmp_path_factory) -> str:
    """Write a fleet where `a` is deployed twice at hour 1, `c` is never deployed and `e` has no rides."""
    return write_fleet(
        tmp_path_factory.mktemp("dashboard"),
        deployments=[
            deployment(*task)
            for task in (("d1", "a", 0, 1), ("d2", "a", 0, 1), ("d3", "b", 23, 24))
        ]
        + [deployment("d4", "e", 167, 167)],
        pickups=[pickup("p1", "a", 23, 25)],
        rides=[
            ride("r0", "a", 0.5, -2, 30, HOME + HOME),
            ride("r1", "a", 1, 2, 30, HOME + EAST),
            ride("r2", "a", 2, 2, -60, HOME + EAST),
            ride("r3", "a", 2, 2, 30, HOME + HOME),
            ride("r4", "a", 3, None, 30, (*WEST, None, None)),
            *(ride(f"r{ride_no}", "a", 168, ride_no - 4, 30) for ride_no in (5, 6)),
            ride("r7", "b", 26, 7, 30),
            ride("r8", "c", 26, 6, 30),
        ],
    )


def test_simultaneous_deployments_assign_rides_to_highest_task_id(spark, fleet):
    assert plain(queries.cycle_performance(spark, fleet)) == [
        ("d1", "a", 1, 0, 0, 0, 0, None),
        ("d2", "a", 2, 6, 9, 1.5, 2226.401, 0),
        ("d3", "b", 1, 1, 7, 0.5, 0, 2),
        ("d4", "e", 1, 0, 0, 0, 0, None),
    ]


def test_top_rides_rank_unbilled_first_and_break_ties_by_latest_start(spark, fleet):
    top_rides = plain(
        queries.top_rides_per_cycle(spark, fleet), "task_id revenue_rank ride_id"
    )
    assert top_rides == [
        *(
            ("d2", rank, ride_id)
            for rank, ride_id in enumerate("r4 r6 r2 r3 r1".split(), 1)
        ),
        ("d3", 1, "r7"),
    ]


def test_fleet_daily_performance(spark, fleet):
    assert plain(queries.fleet_daily_performance(spark, fleet)) == [
        ("04-01", 5, 2, 1, 1, 1, 4, 1),
        ("04-02", 2, 1, 0, 2, 0, 13, 2),
        ("04-07", 0, 1, 0, 0, 0, 0, 1),
        ("04-08", 2, 0, 0, 1, 0, 3, 0),
    ]


def test_tied_vehicles_share_rank_and_running_total(spark, fleet):
    expected = [("a", 7, 7, 1, 14, 0.7), ("b", 1, 7, 1, 14, 0.7), ("c", 1, 6, 3, 20, 1)]
    assert plain(queries.vehicle_revenue_ranking(spark, fleet)) == expected


def test_cohort_size_includes_vehicles_without_rides(spark, fleet):
    expected = [
        ("04-01", 0, 3, 2, 0.667, 5, 13, 4.333),
        ("04-01", 1, 3, 1, 0.333, 2, 3, 5.333),
    ]
    assert plain(queries.vehicle_cohorts(spark, fleet)) == expected


def test_map_cells_ride_flows_and_fleet_drift(spark, fleet):
    expected_cells = [
        (0, -1, 1, 0, -1, 1, 0),
        (0, 0, 4, 2, -2, 1, 4),
        (0, 1, 0, 2, 2, 0, 0),
    ]
    assert plain(queries.ride_map_cells(spark, fleet)) == expected_cells
    assert plain(queries.ride_flows(spark, fleet)) == [
        (0, 0, 0, 0, 2, 0, 30, 0.5),
        (0, 0, 0, 1, 2, 4, -15, 0.5),
    ]
    drift_df = queries.fleet_drift(spark, fleet).selectExpr(
        "cell_lng", "start_share", "1024 * final_share AS of_1024"
    )
    assert plain(drift_df) == [(0, 1, 1), (1, 0, 1023)]


def test_low_traffic_cell_does_not_connect_chain_and_star_hotspots(spark, tmp_path):
    chain = [(step, step) for step in range(-3, 30)]
    star = [(32, 32), (31, 31), (31, 33), (33, 31), (33, 33)]
    cells = [*chain * 2, (30, 30), *star * 2, *[(90, 0)] * 3]
    rides = [
        ride(str(i), "v", 0, route=(lat / 500, lng / 500, None, None))
        for i, (lat, lng) in enumerate(cells)
    ]
    assert plain(queries.ride_hotspots(spark, write_fleet(tmp_path, rides=rides))) == [
        *((*cell, 2, -3, -3, 33, 66) for cell in chain),
        *((*cell, 2, 31, 31, 5, 10) for cell in sorted(star)),
        (90, 0, 3, 90, 0, 1, 3),
    ]


def test_rebalancing_arrivals_offset_only_later_departures(spark, tmp_path):
    concurrent = [
        ride(f"t{i}", f"v{i}", 10.1, minutes=30, route=HOME * 2) for i in range(10)
    ]
    sequential = [
        ride(f"i{i}", "v", 34 + i, minutes=30, route=HOME * 2) for i in range(10)
    ]
    arrivals = [
        ride("a1", "v", 1, route=(None, None, *EAST)),
        ride("a2", "v", 2, route=EAST + HOME),
    ]
    arrivals += [ride("a3", "v", 3, route=(*HOME, None, None))]
    needs_df = queries.rebalancing_needs(
        spark, write_fleet(tmp_path, rides=concurrent + sequential + arrivals)
    )
    assert plain(needs_df) == [(0, 0, 2, 2, 5.5, 10)]
