"""Tests that streaming jobs produce the same tables regardless of batch boundaries, restarts or retries.

All records, including the corrupt ones, are synthetic.
"""

from dataclasses import replace
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from kerbside.plans.ingest.ledger import get_finished_runs
from kerbside.plans.ingest.quarantine import quarantine_table_name
from kerbside.plans.serving.lookup_table import LOOKUP_TABLE, build_lookup_rows
from kerbside.schemas import (
    DEPLOYMENTS,
    DUPLICATE_LOG,
    PICKUP_FEED,
    PICKUPS,
    REQUEST_LOG,
    REQUESTS_SCHEMA,
    RIDE_FEED,
    RIDES,
)
from kerbside.sources.tables import FleetTables
from kerbside.streaming import alerts, cycles, ingestion, requests, sessions, vehicles
from kerbside.streaming.inbox import Inbox
from kerbside.streaming.increments import MAX_DATE_RANGES, filter_overlapping_history
from kerbside.streaming.job import StreamJob
from kerbside.streaming.replay import split_by_hash, replay
from tests.building import (
    at,
    day,
    deliver_csv,
    make_df,
    padded,
    ride,
    staged,
    make_raw_record,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, count_scanned_rows


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def arrive(spark, inbox, warehouse):
    """Return a helper that delivers a table's rows to the inbox and runs a job to process them."""

    def deliver_and_process(job: StreamJob, table, *rows) -> None:
        inbox.deliver(table.name, make_df(spark, table.schema.toDDL(), rows))
        job.catch_up(warehouse)

    return deliver_and_process


class CrashAfterCommit(StreamJob):
    """A job that fails after committing a batch to the warehouse, before Spark checkpoints its progress."""

    def commit_batch(self, warehouse, batch_df, batch_id) -> None:
        super().commit_batch(warehouse, batch_df, batch_id)
        raise ConnectionError


def dying_before_committing(job: StreamJob) -> StreamJob:
    def apply_then_fail(txn, batch_df) -> None:
        job.apply(txn, batch_df)
        raise ConnectionError

    return replace(job, apply=apply_then_fail)


def dying_after_committing(job: StreamJob) -> StreamJob:
    return CrashAfterCommit(job.name, job.rows, job.apply)


parametrize_crashes = pytest.mark.parametrize(
    "dying", [dying_before_committing, dying_after_committing]
)


@parametrize_crashes
def test_requests_are_counted_exactly_once_despite_late_duplicates_and_crash(
    spark, inbox, warehouse, dying
):
    job = requests.rates_job(inbox)

    def deliver_requests(*request_ids: int) -> None:
        inbox.deliver(
            REQUEST_LOG,
            make_df(
                spark,
                REQUESTS_SCHEMA,
                [(n, at(0), "api", "CODE01") for n in request_ids],
            ),
        )

    deliver_requests(1, 2, 2)
    with pytest.raises(StreamingQueryException):
        dying(job).catch_up(warehouse)
    deliver_requests(2, 3)
    job.catch_up(warehouse)
    deliver_requests(1, 3)
    job.catch_up(warehouse)
    assert (
        collect_sorted_rows(warehouse.read(requests.REQUEST_WINDOWS), "n_requests")
        == [(3,)] * 5
    )


def test_answers_job_deduplicates_requests_across_batches(
    spark, inbox, warehouse, empty_fleet
):
    job = requests.answers_job(inbox, FleetTables(spark, empty_fleet))
    requests_df = make_df(
        spark, REQUESTS_SCHEMA, [(1, at(0), "api", None), (2, at(0), "api", "CODE01")]
    )
    for _ in range(2):
        inbox.deliver(REQUEST_LOG, requests_df)
        job.catch_up(warehouse)
    assert collect_sorted_rows(
        warehouse.read(requests.ANSWERS), "request_id", "status"
    ) == [(1, 400), (2, 404)]


@parametrize_crashes
def test_csv_load_is_idempotent_on_retry(inbox, warehouse, tmp_path, dying):
    job = ingestion.csv_load_job(inbox)
    landing_dir = tmp_path / "inbox" / "csv_lines"
    for day_number in (1, 2):
        deliver_csv(landing_dir, RIDE_FEED, day_number, make_raw_record(RIDE_FEED, "a"))
    deliver_csv(
        landing_dir, RIDE_FEED, 3, make_raw_record(RIDE_FEED, "b"), ["cut", "off"]
    )
    with pytest.raises(StreamingQueryException):
        dying(job).catch_up(warehouse)
    job.catch_up(warehouse)
    assert collect_sorted_rows(warehouse.read(RIDES.name), "ride_id") == [
        (padded("a"),)
    ]
    assert collect_sorted_rows(warehouse.read(DUPLICATE_LOG.name), "run_id") == [
        ("ride_2024-05-02",)
    ]
    assert [
        run.accepted for run in get_finished_runs(warehouse.snapshot(), RIDE_FEED)
    ] == [True, True, False]


def test_csv_load_job_defined_on_empty_inbox_resumes_across_restarts(
    inbox, warehouse, tmp_path
):
    job = ingestion.csv_load_job(inbox)
    for day_number, feed in enumerate((RIDE_FEED, PICKUP_FEED, RIDE_FEED), start=1):
        deliver_csv(
            tmp_path / "inbox" / "csv_lines",
            feed,
            day_number,
            make_raw_record(feed, str(day_number)),
        )
        job.catch_up(warehouse)
    job.catch_up(warehouse)
    assert collect_sorted_rows(warehouse.read(RIDES.name), "ride_id", "loaded_on") == [
        (padded("1"), day(1)),
        (padded("3"), day(3)),
    ]


def test_invalid_row_is_quarantined_and_excluded_from_deduplication(
    spark, inbox, warehouse, empty_fleet
):
    job = ingestion.new_rides_job(inbox, FleetTables(spark, empty_fleet).rides)
    staged_df = staged(
        spark,
        RIDE_FEED,
        *(
            [make_raw_record(RIDE_FEED, "a", gross_amount=amount)]
            for amount in ("1,5", "2", "3")
        ),
    )
    for day_number in (1, 2, 3):
        inbox.deliver(
            RIDE_FEED.staging_name,
            staged_df.filter(staged_df.batch_date == day(day_number)),
        )
        job.catch_up(warehouse)
    assert collect_sorted_rows(warehouse.read(ingestion.NEW_RIDES), "gross_amount") == [
        (2,)
    ]
    quarantined_df = warehouse.read(quarantine_table_name(RIDE_FEED))
    assert collect_sorted_rows(quarantined_df, "gross_amount", "violation") == [
        ("1,5", "number_syntax")
    ]


def test_late_rides_are_counted_separately_and_written_to_late_rides_table(
    spark, inbox, warehouse
):
    inbox.deliver(
        RIDE_FEED.staging_name,
        staged(spark, RIDE_FEED, *([make_raw_record(RIDE_FEED, key)] for key in "abc")),
    )
    ingestion.hourly_revenue_job(inbox).catch_up(warehouse)
    assert [
        row[1:] for row in collect_sorted_rows(warehouse.read(ingestion.HOURLY_REVENUE))
    ] == [(2, 6.5, 1, Decimal("3.25"))]
    assert collect_sorted_rows(warehouse.read(ingestion.LATE_RIDES), "ride_id") == [
        (padded("c"),)
    ]


def test_late_ride_merges_two_sessions(inbox, warehouse, arrive):
    job = sessions.sessions_job(inbox)
    arrive(
        job, RIDES, ride("a", "v", 0, 1), ride("c", "v", 2, 1), ride("d", "v", 3.001)
    )
    assert warehouse.read(sessions.SESSIONS).count() == 3
    arrive(job, RIDES, ride("b", "v", 1, 1))
    assert collect_sorted_rows(warehouse.read(sessions.SESSIONS)) == [
        ("v", at(0), at(2), 3, 3),
        ("v", at(3.001), at(3.001), 1, 0),
    ]


def test_rides_are_reassigned_to_late_deployment(inbox, warehouse, arrive):
    job = cycles.cycle_totals_job(inbox)
    arrive(job, RIDES, *(ride(str(hour), "v", hour, hour) for hour in (1, 3, 5, 7)))
    for task_id, hour in (("first", 2), ("second", 5)):
        arrive(job, DEPLOYMENTS, (task_id, "v", at(0), at(hour)))
    totals = collect_sorted_rows(
        warehouse.read(cycles.CYCLE_TOTALS),
        "task_id",
        "n_rides",
        "revenue",
        "last_ride",
    )
    assert totals == [("first", 1, 3, at(3)), ("second", 2, 12, at(7))]


def test_late_deployment_does_not_change_later_cycles(inbox, warehouse, arrive):
    job = cycles.cycle_totals_job(inbox)
    arrive(job, RIDES, *(ride(str(hour), "v", hour, hour) for hour in (1, 3, 5, 7)))
    arrive(job, DEPLOYMENTS, ("first", "v", at(0), at(0)), ("third", "v", at(0), at(5)))
    arrive(job, DEPLOYMENTS, ("second", "v", at(0), at(2)))
    revenues = collect_sorted_rows(
        warehouse.read(cycles.CYCLE_TOTALS), "task_id", "revenue"
    )
    assert revenues == [("first", 1), ("second", 3), ("third", 12)]


@pytest.mark.parametrize(
    "days, n_days_read",
    [((0, 99), 2), (range(0, 2 * MAX_DATE_RANGES + 1, 2), MAX_DATE_RANGES + 2)],
)
def test_history_scan_is_pruned_to_affected_date_ranges(
    spark, warehouse, days, n_days_read
):
    hourly_df = spark.range(0, 2400, 1, 100).selectExpr(
        "'v' AS vehicle_id", f"timestampadd(HOUR, id, '{at(0)}') AS ts"
    )
    with warehouse.transaction() as txn:
        history_df = txn.append("history", hourly_df)
    time_ranges = [
        ("v", at(24 * day_offset + 3), at(24 * day_offset + 4)) for day_offset in days
    ]
    time_ranges_df = make_df(
        spark, "vehicle_id string, since timestamp, until timestamp", time_ranges
    )
    overlapping_df = filter_overlapping_history(
        history_df, time_ranges_df, "ts", "ts", "ts"
    )
    assert (overlapping_df.count(), count_scanned_rows(overlapping_df)) == (
        2 * len(days),
        24 * n_days_read,
    )


def test_late_pickups_raise_single_alert_for_existing_ride(inbox, warehouse, arrive):
    job = alerts.pickup_alerts_job(inbox)
    arrive(job, RIDES, ride("during", "v", 1), ride("after", "v", 2))
    for task_id, hour in (("first", 0), ("second", 1)):
        arrive(job, PICKUPS, (task_id, "v", "CODE01", at(hour), at(2)))
    assert collect_sorted_rows(
        warehouse.read(alerts.PICKUP_ALERTS), "ride_id", "n_open_pickups"
    ) == [("during", 2)]


def test_late_pickup_adds_qr_code_and_existing_ride_to_lookup_table(
    spark, inbox, warehouse, arrive
):
    job = vehicles.lookup_table_job(inbox)
    inbox.deliver(RIDES.name, make_df(spark, RIDES.schema.toDDL(), [ride("r", "v", 3)]))
    arrive(job, DEPLOYMENTS, ("d", "v", at(1), at(2)))
    assert collect_sorted_rows(warehouse.read(LOOKUP_TABLE), "lookup", "event_ids") == [
        ("v", "d")
    ]
    arrive(job, PICKUPS, ("p", "v", "CODE01", at(0), at(1)))
    assert collect_sorted_rows(warehouse.read(LOOKUP_TABLE), "lookup", "event_ids") == [
        ("CODE01", "r,d"),
        ("v", "r,d"),
    ]


def test_pruning_lookup_history_does_not_change_lookup_table(
    spark, warehouse, sample_fleet
):
    source_dfs = {
        feed.table.name: df
        for feed, df in FleetTables(spark, sample_fleet).stored_feeds.items()
    }
    replay(
        warehouse,
        partial(vehicles.lookup_table_job, batches_per_pruning=1),
        split_by_hash(source_dfs, 3),
    )
    assert_same_rows(
        warehouse.read(LOOKUP_TABLE), build_lookup_rows(*source_dfs.values())
    )
    assert (
        warehouse.read(vehicles.LOOKUP_HISTORY).count()
        < sum(df.count() for df in source_dfs.values()) / 3
    )


def test_running_job_processes_new_files_on_arrival(spark, inbox, warehouse):
    query = vehicles.status_job(inbox).start(warehouse, every="100 milliseconds")
    try:
        for table, row in (
            (DEPLOYMENTS, ("d", "v", at(5), at(6))),
            (PICKUPS, ("p", "v", "CODE01", at(1), at(2))),
        ):
            inbox.deliver(table.name, make_df(spark, table.schema.toDDL(), [row]))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read(vehicles.VEHICLE_STATUS)) == [
        ("v", "deploy_end", at(6), "d", True, 2)
    ]
