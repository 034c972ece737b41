"""Tests for the audits on fleets small enough to verify by hand. All records, including the corrupt one, are synthetic."""

import pytest

from kerbside.plans.quality import queries
from kerbside.plans.serving.queries import last_cycle_rides
from kerbside.schemas import RIDE_FEED
from tests.building import (
    deployment,
    pickup,
    ride,
    make_staged_rows,
    make_stored_ride,
    make_raw_record,
    write_fleet,
)
from tests.comparing import plain


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> str:
    """Write a fleet with ride `s` already loaded and three staged deliveries, the second of which is rejected."""

    def make_record(key: str, **overrides) -> list:
        return make_raw_record(RIDE_FEED, key, **overrides)

    rows = make_staged_rows(
        [
            make_record("s", gross_amount="3.250"),
            make_record("s", gross_amount="4", end_lat="0"),
            make_record("a"),
        ],
        [*map(make_record, "abcs"), make_record("x", vehicle_id="short")],
        [make_record("b", gross_amount=None)],
    )
    return write_fleet(
        tmp_path_factory.mktemp("deliveries"),
        rides=[make_stored_ride("s")],
        staged_rides=rows,
    )


@pytest.fixture(scope="module")
def history(tmp_path_factory) -> str:
    ride_args = zip(
        "aaaaaabc",
        (1, 2, 2, 2, 5, 7, 2, 2),
        (1, None, 2, 4, 8, 16, 32, 64),
        strict=True,
    )
    return write_fleet(
        tmp_path_factory.mktemp("history"),
        deployments=[deployment("d1", "a", 0, 1), deployment("d2", "b", 0, 1)],
        pickups=[pickup("p1", "a", 5, 6), pickup("p2", "e", 5, 6)],
        rides=[ride(f"r{i}", *args) for i, args in enumerate(ride_args)],
        qr_codes=[("CODE01", "a")],
    )


def test_key_audit_counts_formatting_differences_as_versions(spark, deliveries):
    assert [row[1:] for row in plain(queries.key_audit(spark, deliveries))] == [
        ("a", 2, 2, 1, "05-01", "05-02"),
        ("b", 2, 2, 2, "05-02", "05-03"),
        ("s", 3, 2, 3, "05-01", "05-02"),
    ]


def test_changed_duplicates_ignores_formatting_differences(spark, deliveries):
    assert plain(queries.changed_duplicates(spark, deliveries)) == [
        (1, "s", "05-01", "end_lat,gross_amount", 3.25, 4)
    ]


def test_lag_is_measured_only_for_first_arrival_of_new_records(spark, deliveries):
    assert plain(queries.late_arrivals(spark, deliveries)) == [
        ("ride", 1, 1, 0.333),
        ("ride", 2, 2, 1),
    ]


def test_delivery_drift_reports_amount_statistics(spark, deliveries):
    assert plain(queries.delivery_drift(spark, deliveries)) == [
        ("05-01", 3, 0, 3.5, 0, 3.25, 0.333),
        ("05-02", 4, 0, 3.25, 0, 3.25, 0),
        ("05-03", 1, 1, None, 0, 3.25, None),
    ]


def test_counts_rejected_records_by_recovery_status(spark, deliveries):
    assert plain(queries.refused_record_recovery(spark, deliveries)) == [
        ("ride", "05-02", 4, 2, 1, 1)
    ]


def test_coverage_flags_vehicles_with_rides_missing_deployments_or_pickups(
    spark, history
):
    assert plain(queries.vehicle_coverage(spark, history)) == [
        ("b", 1, 0, 1, 0, "pickups,qr_codes", True, 32),
        ("c", 0, 0, 1, 0, "deployments,pickups,qr_codes", True, 64),
        ("e", 0, 1, 0, 0, "deployments,rides,qr_codes", False, 0),
    ]


def test_current_cycle_excludes_rides_on_its_boundaries(spark, history):
    assert plain(queries.cycle_reconciliation(spark, history)) == [
        ("after_pickup", 2, 1, 0, 24, 1),
        ("current", 3, 1, 1, 6, 0),
        ("no_deployment", 1, 1, 0, 64, 0),
        ("no_pickup", 1, 1, 0, 32, 0),
        ("older_cycle", 1, 1, 0, 1, 0),
    ]


def test_current_totals_reconcile_with_last_cycle_rides(spark, sample_fleet):
    current_df = queries.cycle_reconciliation(spark, sample_fleet).filter(
        "category = 'current'"
    )
    expected_df = last_cycle_rides(spark, sample_fleet).selectExpr(
        "count(*) AS n_rides", "sum(gross_amount) AS revenue"
    )
    assert plain(current_df, "n_rides revenue") == plain(expected_df)


def test_double_bookings_reference_lowest_ride_id(spark, history):
    expected = [("r2", "r1", "a", 2, 2, 3), ("r3", "r1", "a", 2, 4, 3)]
    assert plain(queries.double_booked_rides(spark, history)) == expected


def test_placeholder_detection_requires_min_count_and_ratio_of_dispersed_days(
    spark, tmp_path
):
    day_counts = {"placeholder": (3, 9), "unlucky": (3, 10), "new": (2, 2)}
    rides = [
        ride(f"{vehicle}{day}{lat}", vehicle, 24 * day, route=(lat, 5, lat, 5))
        for vehicle, (n_dispersed_days, n_days) in day_counts.items()
        for day in range(n_days)
        for lat in (50, 51.1 if day < n_dispersed_days else 51)
    ]
    assert plain(
        queries.placeholder_vehicles(spark, write_fleet(tmp_path, rides=rides))
    ) == [("placeholder", 18, 9, 3)]


def test_flags_out_of_area_and_swapped_coordinates_but_not_small_towns(spark, tmp_path):
    towns = [(10.2 + 2 * (i // 30), -100.2 + 2 * (i % 30)) for i in range(210)]
    town_rides = [
        ride(f"{town}{n}", f"v{n}", 0, route=town * 2)
        for town in towns
        for n in range(3)
    ]
    capital_rides = [
        ride(f"capital{n}", f"v{n}", 0, route=(48.1, 2.1) * 2) for n in range(100)
    ]
    swapped_rides = [
        ride(f"swapped{n}", f"v{n}", 0, route=(2.1, 48.1, None, None)) for n in range(4)
    ]
    outlier_rides = [
        ride(f"out{n}", f"v{n}", 0, route=(48.1, 2.1, 48.64, 2.1)) for n in range(4)
    ]
    actual = plain(
        queries.misplaced_ride_ends(
            spark,
            write_fleet(
                tmp_path,
                rides=town_rides + capital_rides + swapped_rides + outlier_rides,
            ),
        )
    )
    assert actual[:4] == [(f"out{n}", "end", 48.64, 2.1, "far_off") for n in range(4)]
    assert actual[4:] == [
        (f"swapped{n}", "start", 2.1, 48.1, "swapped") for n in range(4)
    ]
