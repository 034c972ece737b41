"""Tests for the lookup table, event table, both endpoints and the dashboard.

The test fleet is small enough to verify by hand:

- `closed` was picked up after its last deployment, and has rides before, during and after that cycle.
- `open` is still deployed and has had two QR codes, one of which was reassigned to `busy`.
- `busy` has more rides and deployments than fit in a response, with null and tied amounts.
- `fresh` was never picked up, and `stray` was never deployed.
"""

import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, input_file_name, raise_error

from kerbside.plans.dashboard.queries import (
    vehicle_daily_performance,
    vehicle_dashboard,
)
from kerbside.plans.ingest.loading import load_feeds, clone_warehouse
from kerbside.plans.ingest.table_setup import create_tables
from kerbside.plans.serving import (
    answer_history,
    event_table,
    lookup_table,
    queries,
    requests,
)
from kerbside.plans.serving.recent_events import get_current_cycle_rides
from kerbside.schemas import REQUESTS_SCHEMA, RIDES
from kerbside.session import session_settings
from kerbside.sources.tables import FleetTables
from tests.building import at, make_df, padded, ride, write_fleet
from tests.comparing import (
    assert_same_rows,
    plain,
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
)

CLOSED, OPEN, BUSY, FRESH, STRAY = map(
    padded, ("closed", "open", "busy", "fresh", "stray")
)

REQUESTS = [
    (84, "report", "SHARED"),
    (252, "report", OPEN),
    (252.01, "report", "OPENED"),
    (252.5, "report", " astray"),
    (252, "api", "ASTRAY"),
    (252, "api", " astray"),
    (252, "api", "closed"),
    (253, "api", "CLOSED"),
    (253, "api", None),
]
ONE_FILE_PER_TASK = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory) -> FleetTables:
    deployments = [
        ("d1", CLOSED, 10),
        ("d2", CLOSED, 58),
        ("d3", OPEN, 82),
        ("d4", FRESH, 34),
    ]
    deployments += [(f"e{i}", BUSY, i) for i in range(1, 7)]
    pickups = [
        (CLOSED, "CLOSED", 34),
        (CLOSED, "CLOSED", 106),
        (OPEN, "OPENED", 58),
        (OPEN, "SHARED", 34),
    ]
    pickups += [(STRAY, "ASTRAY", 106), (BUSY, "SHARED", 200)]
    closed_vehicle_rides = [(12, 9), (58.5, 8), (60, 2), (61, None), (84, 5), (108, 7)]
    folder = write_fleet(
        tmp_path_factory.mktemp("serving"),
        deployments=[
            (task_id, vehicle_id, at(hour), at(hour + 1))
            for task_id, vehicle_id, hour in deployments
        ],
        pickups=[
            (f"p{i}", vehicle_id, code, at(hour), at(hour + 1))
            for i, (vehicle_id, code, hour) in enumerate(pickups)
        ],
        rides=[
            *(
                ride(f"r{i}", CLOSED, hour, amount)
                for i, (hour, amount) in enumerate(closed_vehicle_rides)
            ),
            *(
                ride(f"s{i}", BUSY, 100 + i, amount)
                for i, amount in enumerate([1, 2, 3, 3, 5, None, 0], start=1)
            ),
            ride("r6", OPEN, 84, 1.5, route=(48.5, None, 48.25, -2)),
            ride("r7", FRESH, 60, 4),
            ride("r8", STRAY, 60, 4),
        ],
        qr_codes=[("SHARED", OPEN), ("OPENED", OPEN), ("ASTRAY", STRAY)],
        lookup_requests=[
            (request_id, at(hour), *fields)
            for request_id, (hour, *fields) in enumerate(REQUESTS)
        ]
        * 2,
    )
    return FleetTables(spark, folder)


@pytest.fixture(scope="module")
def lookups(spark, fleet):
    return queries.build_performance_mart(spark, fleet.folder)


def make_requests(spark, endpoint: str, *keys):
    return make_df(
        spark,
        REQUESTS_SCHEMA,
        [(request_id, at(0), endpoint, key) for request_id, key in enumerate(keys)] * 2,
    )


def test_last_cycle_rides_rank_null_amounts_first_and_break_ties_by_recency(
    spark, fleet
):
    ranked_rows = collect_sorted_rows(
        queries.last_cycle_rides(spark, fleet.folder),
        "vehicle_id",
        "revenue_rank",
        "ride_id",
    )
    assert (
        " ".join(row[-1] for row in ranked_rows) == "s6 s5 s4 s3 s2 s1 s7 r3 r4 r2 r6"
    )


def test_lookup_rows_are_keyed_by_vehicle_id_and_every_qr_code(lookups):
    busy_events = "s6,s5,s4,s3,s2"
    closed_events = "r4,r3,r2,d2,d1"
    open_events = "r6,d3"
    by_code = [
        ("CLOSED", closed_events),
        ("OPENED", open_events),
        ("SHARED", open_events),
        ("SHARED", busy_events),
    ]
    by_id = [
        (BUSY, busy_events),
        (CLOSED, closed_events),
        (FRESH, "d4"),
        (OPEN, open_events),
    ]
    assert collect_sorted_rows(lookups, "lookup", "event_ids") == by_code + by_id


def test_response_omits_null_fields(lookups):
    assert json.loads(lookups.filter("lookup = 'OPENED'").first().response) == [
        {"vehicle_id": OPEN, "event": "ride", "ride_id": "r6", "revenue": 1.5}
        | {"start_lat": 48.5, "end_lat": 48.25, "end_lng": -2},
        {"vehicle_id": OPEN, "event": "deployment", "task_id": "d3"},
    ]


def test_json_endpoint_status_codes(spark, lookups):
    expected = {
        FRESH: 200,
        "CLOSED": 200,
        "SHARED": 500,
        "ASTRAY": 404,
        "closed": 404,
        "CLOSED ": 400,
        None: 400,
    }
    responses = collect_sorted_rows(
        requests.answer_lookups(make_requests(spark, "api", *expected), lookups),
        "request_id",
        "status",
        "body",
    )
    assert [status for _, status, _ in responses] == list(expected.values())
    assert all(
        json.loads(body)["error"].startswith(str(status))
        for _, status, body in responses
        if status != 200
    )


def test_report_endpoint_redirects_to_given_dashboard_url(spark, fleet):
    requests_df = make_requests(spark, "report", "SHARED", OPEN, CLOSED, "")
    responses_df = requests.answer_reports(
        requests_df, fleet.qr_codes, "https://bi.example/d"
    )
    redirect_url = (
        'https://bi.example/d?standalone=true&preselect_filters={"2": {"vehicle_id": "'
        + OPEN
        + '"}}'
    )
    expected = [
        (0, 308, redirect_url),
        (1, 308, redirect_url),
        (2, 404, None),
        (3, 400, None),
    ]
    assert (
        collect_sorted_rows(responses_df, "request_id", "status", "location")
        == expected
    )


def test_failed_rebuild_preserves_existing_lookup_table(fleet, warehouse, lookups):
    with warehouse.transaction() as txn:
        lookup_table.publish_lookup_table(
            txn, fleet.deployments, fleet.pickups, fleet.rides
        )
    failing_rides_df = fleet.rides.withColumn(
        "ride_id", raise_error("unreadable").cast("string")
    )
    with pytest.raises(SparkRuntimeException), warehouse.transaction() as txn:
        lookup_table.publish_lookup_table(
            txn, fleet.deployments, fleet.pickups, failing_rides_df
        )
    assert_same_rows(warehouse.read(lookup_table.LOOKUP_TABLE), lookups)
    assert "EqualTo(lookup,CLOSED)" in get_physical_plan(
        lookup_table.look_up(warehouse.snapshot(), "CLOSED")
    )


def test_vehicle_events_are_sorted_newest_first_with_last_deployment_id(
    fleet, warehouse
):
    with warehouse.transaction() as txn:
        event_table.publish_event_table(txn, fleet.rides, fleet.deployments)

    def format_history(vehicle_id: str) -> str:
        events = event_table.get_vehicle_events(
            warehouse.snapshot(), vehicle_id
        ).collect()
        return " ".join(
            f"{event.event_id}:{event.last_deployment_id}" for event in events
        )

    assert format_history(CLOSED) == "r5:d2 r4:d2 r3:d2 r2:d2 d2:d2 r1:d1 r0:d1 d1:d1"
    assert format_history(STRAY) == "r8:None"


def test_event_view_pushes_down_vehicle_filter_to_both_scans(fleet):
    filtered_df = event_table.build_event_rows(fleet.rides, fleet.deployments).filter(
        col("vehicle_id") == OPEN
    )
    assert get_physical_plan(filtered_df).count(f"EqualTo(vehicle_id,{OPEN})") == 2


def test_event_table_is_clustered_by_vehicle_for_data_skipping(
    spark, sample_fleet, warehouse
):
    source = FleetTables(spark, sample_fleet)
    with session_settings(spark, ONE_FILE_PER_TASK), warehouse.transaction() as txn:
        events_df = event_table.publish_event_table(
            txn, source.rides, source.deployments
        )
    file_counts_df = (
        events_df.select("vehicle_id", input_file_name())
        .distinct()
        .groupBy("vehicle_id")
        .count()
    )
    assert len(events_df.inputFiles()) > 4 and collect_sorted_rows(
        file_counts_df.select("count").distinct()
    ) == [(1,)]
    assert (
        count_scanned_rows(
            event_table.get_vehicle_events(
                txn, file_counts_df.first().vehicle_id
            ).limit(999)
        )
        < events_df.count() / 4
    )


def test_incremental_refresh_skips_rides_older_than_new_records(
    spark, sample_fleet, warehouse, as_if_large
):
    source = FleetTables(spark, sample_fleet)
    with session_settings(spark, ONE_FILE_PER_TASK):
        create_tables(warehouse, {RIDES: source.rides})
    rides_df = warehouse.read(RIDES.name)
    new_deployments_df = source.deployments.filter(
        col("time_task_resolved") > at(24 * 40)
    )
    affected_df = event_table.get_affected_timeline_rows(
        rides_df,
        new_deployments_df,
        event_table.build_cycle_timeline(rides_df.limit(0), new_deployments_df),
    )
    assert (
        count_scanned_rows(affected_df) - 2 * source.deployments.count()
        < rides_df.count() / 4
    )
    assert (
        0
        < count_scanned_rows(
            get_current_cycle_rides(new_deployments_df, source.pickups, rides_df)
        )
        < rides_df.count() / 4
    )


def test_request_traffic_deduplicates_requests(spark, fleet):
    assert plain(queries.request_traffic(spark, fleet.folder)) == [
        ("api", "04-11", 5, 1, 2, 2, 3, 3),
        ("report", "04-04", 1, 1, 0, 0, 1, 1),
        ("report", "04-11", 3, 2, 0, 1, 1, 2),
    ]


def test_report_week_is_start_inclusive_and_end_exclusive(spark, fleet):
    expected = [
        (0, "open", 0, 0, 0, None),
        (1, "open", 1, 1.5, 0.167, 84),
        (2, "open", 0, 0, 0, None),
    ]
    assert plain(queries.report_request_metrics(spark, fleet.folder)) == expected


def test_near_misses_match_endpoint_specific_keys(spark, fleet):
    expected = [
        ("api", "closed", 1, "CLOSED", 1),
        ("report", " astray", 1, "ASTRAY", 1),
    ]
    assert plain(queries.lookup_near_misses(spark, fleet.folder)) == expected


def test_serve_by_key_returns_same_results_for_single_and_bulk_lookups(spark, fleet):
    bulk_df = queries.serve_by_key(spark, fleet.folder)
    assert plain(bulk_df.drop("location")) == [
        (" astray", 400, None, 400, None, None, None),
        ("ASTRAY", 404, None, 308, "stray", 1, "r8"),
        ("CLOSED", 200, "r4,r3,r2,d2,d1", 404, None, None, None),
        ("OPENED", 200, "r6,d3", 308, "open", 2, "r6"),
        ("SHARED", 500, None, 308, "open", 2, "r6"),
        ("closed", 404, None, 404, None, None, None),
        ("open", 200, "r6,d3", 308, "open", 2, "r6"),
    ]
    for key in ("SHARED", "CLOSED"):
        assert_same_rows(
            queries.serve_by_key(spark, fleet.folder, key),
            bulk_df.filter(col("lookup") == key),
        )


def test_answer_history_is_point_in_time_correct(fleet, warehouse):
    with warehouse.transaction() as txn:
        history_df = answer_history.publish_answer_history(
            txn, fleet.deployments, fleet.pickups, fleet.rides
        )
    assert plain(history_df) == [
        ("busy", "04-01", "04-09", "e6,e5,e4,e3,e2"),
        ("busy", "04-09", None, "s6,s5,s4,s3,s2"),
        ("closed", "04-01", "04-02", "d1"),
        ("closed", "04-02", "04-03", "r0,d1"),
        ("closed", "04-03", "04-04", "r3,r2,d2,d1"),
        ("closed", "04-04", None, "r4,r3,r2,d2,d1"),
        ("fresh", "04-02", None, "d4"),
        ("open", "04-04", None, "r6,d3"),
    ]
    assert plain(answer_history.get_answers_as_of(txn, at(24).date()), "event_ids")[
        1:
    ] == [("e6,e5,e4,e3,e2",), ("r0,d1",)]


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_fleet
):
    source = FleetTables(spark, awkward_fleet)
    warehouse = clone_warehouse(source, "refresh")

    def refresh_tables() -> list[int]:
        with warehouse.transaction() as txn:
            return [
                lookup_table.refresh_lookup_table(txn).count(),
                event_table.refresh_event_table(txn).count(),
            ]

    assert all(refresh_tables())
    for batch_filter in ("batch_date < '2024-04-11'", "true"):
        load_feeds(
            warehouse,
            {feed: df.filter(batch_filter) for feed, df in source.staged_feeds.items()},
        )
        assert all(refresh_tables())
    assert refresh_tables() == [0, 0]
    loaded = FleetTables(spark, warehouse.root)
    rebuilt_df = lookup_table.build_lookup_rows(
        loaded.deployments, loaded.pickups, loaded.rides
    )
    assert_same_rows(warehouse.read(lookup_table.LOOKUP_TABLE), rebuilt_df)
    assert_same_rows(
        warehouse.read(event_table.EVENT_TABLE),
        event_table.build_event_rows(loaded.rides, loaded.deployments),
    )


@pytest.mark.parametrize(
    "filters, expected",
    [
        ({"vehicle_id": CLOSED}, [(CLOSED, 2, 6, 31)]),
        ({"deployment_id": "d2"}, [(CLOSED, 1, 4, 14)]),
        ({"since": at(83), "until": at(101)}, [(CLOSED, 0, 1, 5), (OPEN, 1, 1, 1.5)]),
        ({"deployment_id": "d2", "since": at(84)}, [(CLOSED, 0, 2, 12)]),
        ({"vehicle_id": OPEN, "deployment_id": "d2"}, []),
    ],
)
def test_dashboard_filters(spark, fleet, filters, expected):
    metrics_df = vehicle_dashboard(spark, fleet.folder, **filters)
    assert (
        collect_sorted_rows(
            metrics_df, "vehicle_id", "n_deployments", "n_rides", "revenue"
        )
        == expected
    )


def test_deployment_filter_is_pushed_down_to_both_scans_as_vehicle_filter(spark, fleet):
    plan = get_physical_plan(vehicle_dashboard(spark, fleet.folder, deployment_id="d2"))
    assert plan.count(f"EqualTo(vehicle_id,{CLOSED})") == 2
    assert vehicle_dashboard(spark, fleet.folder, deployment_id="unknown").isEmpty()


def test_trailing_window_counts_days_without_rides(spark, fleet):
    daily_df = vehicle_daily_performance(spark, fleet.folder, window_days=2).filter(
        col("vehicle_id") == CLOSED
    )
    assert [
        n for _, n in collect_sorted_rows(daily_df, "ride_date", "window_rides")
    ] == [1, 3, 4, 2]
