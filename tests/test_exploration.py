"""Tests for the exploratory analyses on a small, hand-checkable fleet. Its invalid records are synthetic.

Vehicle `a` is last in service at hour 10. Its pickup ends at hour 12, and a deployment is created at hour 14.
Vehicle `b` has no tasks. Rides run along the equator, where 0.01 degrees is 1.112 km.
"""

import pytest

from kerbside.plans.exploration import queries
from kerbside.schemas import DEPLOYMENT_FEED, PICKUP_FEED, RIDE_FEED
from kerbside.sources.warehouse import Warehouse
from tests.building import (
    day,
    deliver_csv,
    deployment,
    pickup,
    ride,
    make_raw_record,
    write_fleet,
)
from tests.comparing import assert_same_rows, plain


@pytest.fixture(scope="module")
def fleet(tmp_path_factory) -> str:
    def make_staged_ride(
        line_id: int, day_no: int, key: str, amount: str | None, **overrides
    ) -> tuple:
        return (
            line_id,
            day(day_no),
            *make_raw_record(RIDE_FEED, key, gross_amount=amount, **overrides),
        )

    lines = [",".join(DEPLOYMENT_FEED.columns), "1,,2.5,x", '2,"",3,4', "cut,off"]
    return write_fleet(
        tmp_path_factory.mktemp("exploration"),
        deployments=[deployment("d1", "a", 0, 1), deployment("d2", "a", 14, 0.5)],
        pickups=[pickup("p1", "a", 10, 12)],
        rides=[
            ride("r1", "a", 10, 1, 10, (0, 0, 0, 0.01)),
            ride("r2", "a", 12, None, 20, (0, 0, 0, 0.02)),
            ride("r3", "a", 13, None, 30),
            ride("r4", "a", 13.5, 3, 30, (0, 0, 0, 0.03)),
            ride("r5", "a", 15, 0, -0.5, (0, 0, 0, 1)),
            ride("r6", "b", 20, 2, 50, (0, 0, 0, 0.02)),
        ],
        staged_rides=[
            make_staged_ride(0, 2, "a", "0.0", vehicle_id="é"),
            (1, day(1), *RIDE_FEED.columns),
            make_staged_ride(2, 1, "a", None),
            make_staged_ride(3, 1, "b", "0", start_lat="0.0"),
            make_staged_ride(4, 1, "", "", ride_id=None),
            make_staged_ride(5, 2, "c", "3,25", time_ride_end="soon"),
            make_staged_ride(6, 2, "a", "1", vehicle_id="é"),
        ],
        csv_lines=[
            (line_id, day(1), "deployment", line) for line_id, line in enumerate(lines)
        ],
    )


def test_preview_orders_by_batch_date_then_line_id(spark, fleet):
    expected = [(1, 2, "a"), (2, 3, "b"), (3, 4, None), (4, 0, "a"), (5, 5, "c")]
    assert (
        plain(queries.feed_preview(spark, fleet), "row_no line_id record_id")
        == expected
    )


def test_profiles_compare_strings_exactly_and_include_empty_feeds(spark, fleet):
    column_stats, text_stats = (
        plain(query(spark, fleet))
        for query in (queries.column_profile, queries.describe_text)
    )
    assert len(column_stats) == len(text_stats) == 18
    assert {
        ("ride", "gross_amount", 6, 5, 1, 5),
        ("pickup", "qr_code", 0, 0, 0, 0),
    } < set(column_stats)
    assert {
        ("ride", "gross_amount", 5, 5, "", 1),
        ("ride", "ride_id", 5, 3, "a", 3),
    } < set(text_stats)
    assert ("pickup", "qr_code", 0, 0, None, 0) in text_stats


def test_length_profile_counts_characters(spark, fleet):
    expected = ("ride", "vehicle_id", 6, 13.667, 9.812, 1, 5.75, 20, 20, 20, 2)
    assert plain(queries.length_profile(spark, fleet))[6:] == [expected]


def test_schema_inference_selects_narrowest_type(spark, fleet):
    assert [row[2:] for row in plain(queries.infer_csv_schema(spark, fleet))] == [
        ("task_id", 2, 2, "integer", 0),
        ("time_task_created", 2, 2, "decimal", 0),
        ("time_task_resolved", 2, 2, "text", 1),
        ("vehicle_id", 2, 0, "empty", 0),
    ]


def test_zero_coordinate_becomes_null_without_parse_error(spark, fleet):
    parsed = plain(
        queries.parse_rides_lenient(spark, fleet),
        "line_id start_lat gross_amount n_unreadable",
    )
    assert parsed == [
        (0, 48.5, 0, 0),
        (2, 48.5, None, 0),
        (3, None, 0, 0),
        (5, 48.5, None, 2),
        (6, 48.5, 1, 0),
    ]


def test_deduplication_preserves_nulls_in_first_row(spark, fleet):
    deduplicated = plain(
        queries.dedup_first_rides(spark, fleet), "ride_id line_id gross_amount n_copies"
    )
    assert deduplicated == [("a", 2, None, 3), ("b", 3, "0", 1), ("c", 5, "3,25", 1)]


def test_simultaneous_events_are_ordered_deterministically(spark, fleet):
    events = plain(
        queries.event_log(spark, fleet).filter("vehicle_id = 'a'"),
        "event_no record_id event",
    )
    labels = [
        record_id + ("+" if event.endswith("start") else "-")
        for _, record_id, event in events
    ]
    assert (
        labels
        == "d1+ d2- d1- r1+ p1+ r1- r2+ p1- r2- r3+ r4+ r3- r4- d2+ r5- r5+".split()
    )
    assert [event_no for event_no, *_ in events] == list(range(1, 17))


def test_status_is_forward_filled_only_to_strictly_later_rides(spark, fleet):
    assert plain(
        queries.explore_event_status(spark, fleet),
        "record_id ts status gross_amount kms mins",
    ) == [
        ("d2", 14, "deploy_start", None, None, None),
        ("p1", 12, "pickup_end", None, None, None),
        ("r2", 12, None, None, 2.224, 20),
        ("r3", 13, "pickup_end", None, None, 30),
        ("r4", 13.5, "pickup_end", 3, 3.336, 30),
        ("r5", 15, "deploy_start", 0, 111.195, 1439.5),
    ]


def test_offending_rides_and_summary_statistics(spark, fleet):
    offending = plain(
        queries.offending_rides(spark, fleet), "ride_id status status_since"
    )
    assert offending == [
        ("r3", "pickup_end", 12),
        ("r4", "pickup_end", 12),
        ("r5", "deploy_start", 14),
    ]
    by_status = plain(queries.offending_breakdown(spark, fleet))
    assert by_status == [
        ("deploy_start", 1, 1, 0, 0, 111.195, 1439.5),
        ("pickup_end", 2, 1, 1, 3, 3.336, 30),
    ]
    assert plain(queries.missing_amount_overlap(spark, fleet)) == [(4, 2, 3, 1, 0.5)]
    assert plain(
        queries.describe_suspect_rides(spark, fleet), "ride_set measure n p25 max_value"
    ) == [
        ("offending", "gross_amount", 2, 0.75, 3),
        ("offending", "kms", 2, 30.301, 111.195),
        ("offending", "mins", 3, 30, 1439.5),
        ("unbilled", "gross_amount", 0, None, None),
        ("unbilled", "kms", 1, 2.224, 2.224),
        ("unbilled", "mins", 2, 22.5, 30),
    ]


def test_offending_rides_match_event_log_rides_with_non_null_status(
    spark, sample_fleet
):
    log_df = queries.explore_event_status(spark, sample_fleet).filter(
        "event = 'ride_start' AND status IS NOT NULL"
    )
    offending_df = queries.offending_rides(spark, sample_fleet).select(
        "ride_id", "status"
    )
    assert_same_rows(offending_df, log_df.selectExpr("record_id AS ride_id", "status"))
    assert not offending_df.isEmpty()


def test_pricing_by_distance_and_duration(spark, fleet):
    assert plain(queries.pricing_points(spark, fleet)) == [
        ("r2", None, 2.224, 20),
        ("r4", 3, 3.336, 30),
    ]
    assert plain(queries.price_correlation(spark, fleet)) == [
        ("kms", 3, 1, 1),
        ("mins", 3, 0.5, 0.5),
    ]
    bands = plain(queries.missing_amount_by_distance(spark, fleet))
    assert bands == [
        (-1, 1, 1, 1, 3),
        (1, 1, 0, 0, 0),
        (2, 2, 1, 0.5, 1.5),
        (3, 1, 0, 0, 0),
        (20, 1, 0, 0, 0),
    ]


def test_full_run_retains_duplicate_and_invalid_rows(spark, tmp_path):
    late_start = {"time_ride_start": "2024-04-30 09:00:00 UTC"}
    unbilled_ride = make_raw_record(RIDE_FEED, "a", gross_amount="n/a", **late_start)
    other_rides = [
        make_raw_record(
            RIDE_FEED, "b", end_lat="0", time_ride_start="2024-04-30 10:00:00 UTC"
        ),
        make_raw_record(RIDE_FEED, "c", vehicle_id=None, **late_start),
        make_raw_record(RIDE_FEED, "d", time_ride_start="soon"),
    ]
    deployment_record = make_raw_record(
        DEPLOYMENT_FEED, "d", time_task_resolved="2024-04-30 08:20:00 UTC"
    )
    deliver_csv(
        tmp_path / "csv_lines",
        RIDE_FEED,
        1,
        unbilled_ride,
        unbilled_ride,
        *other_rides,
        ["cut", "off"]
    )
    deliver_csv(tmp_path / "csv_lines", DEPLOYMENT_FEED, 1, deployment_record)
    deliver_csv(
        tmp_path / "csv_lines",
        PICKUP_FEED,
        1,
        *(make_raw_record(PICKUP_FEED, "p", qr_code=code) for code in "XY")
    )
    summary_df = queries.explore_full_run(
        spark, str(tmp_path), report=str(tmp_path / "report")
    )
    assert plain(summary_df) == [(1, 2, 5, 5, 3, 2, 1, 1, 1, 1)]
    report = Warehouse(spark, str(tmp_path / "report"))
    assert len(report.snapshot().names) == 8
    assert plain(report.read("pricing_points"), "ride_id kms") == [("a", 1.112)]
