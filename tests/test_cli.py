"""End-to-end CLI tests, from an empty warehouse to query results. All records are synthetic."""

import json
from pathlib import Path

import pytest

from kerbside.catalogue import STREAM_JOBS, get_all_queries
from kerbside.cli import main
from kerbside.schemas import FEEDS, RIDE_FEED
from kerbside.sources.tables import FleetTables
from kerbside.streaming.inbox import Inbox
from tests.building import deliver_csv, padded, make_raw_record
from tests.comparing import run_sql


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def config(warehouse, tmp_path):
    feeds = {feed.name: {"source": f"{tmp_path}/feed={feed.name}"} for feed in FEEDS}
    (tmp_path / "load.json").write_text(
        json.dumps({"warehouse": warehouse.root, "feeds": feeds})
    )
    return tmp_path / "load.json"


def test_load_and_query_end_to_end(run, warehouse, config, tmp_path):
    for feed in FEEDS:
        deliver_csv(tmp_path, feed, 1, make_raw_record(feed, feed.name))
    run("create", warehouse.root)
    assert "Loaded 3 of 3 deliveries" in run("load", config)
    assert "0 lookup rows and 2 dashboard events" in run("refresh", warehouse.root)
    assert "/rides/" in run("compact", warehouse.root, "rides")
    assert "pickup_2024-05-01" in run("runs", warehouse.root)
    lookup_output = run(
        "lookup", warehouse.root, "CODE01", "--dashboard-url", "https://bi.example/d"
    )
    assert all(
        part in lookup_output
        for part in ("|200", '"event":"deployment"', "|308", "https://bi.example/d?")
    )
    assert "404 Not Found" in run("lookup", warehouse.root, "CODE02")
    assert "400 Bad Request" in run("lookup", warehouse.root, "CODE")
    assert padded("ride") in run("events", warehouse.root, padded("vehicle"))
    assert "1113" in run(
        "sql", warehouse.root, "SELECT sum(distance_meters) FROM dashboard_events"
    )
    assert "3.25" in run("query", "vehicle_dashboard", warehouse.root)
    with pytest.raises(SystemExit, match="--replace"):
        run("create", warehouse.root)


def test_load_exits_with_error_on_rejected_file(run, warehouse, config, tmp_path):
    deliver_csv(
        tmp_path, RIDE_FEED, 1, make_raw_record(RIDE_FEED, "a", vehicle_id="short")
    )
    with pytest.raises(SystemExit, match="refused_lines"):
        run("load", config)
    assert "short" in run("sql", warehouse.root, "SELECT bad_value FROM refused_lines")


def test_missing_table_exits_with_message_instead_of_traceback(run, warehouse):
    with pytest.raises(SystemExit, match="no table vehicle_lookups"):
        run("lookup", warehouse.root, "CODE01")
    with pytest.raises(SystemExit, match="no table rides"):
        run("query", "ride_measures", warehouse.root)


def test_query_parameters_are_exposed_as_cli_options(
    spark, run, sample_fleet, tmp_path
):
    run(
        "query",
        "vehicle_dashboard",
        sample_fleet,
        "--since",
        "2024-05-01",
        "--output",
        tmp_path / "out",
    )
    (n_rides,) = (
        spark.read.parquet(str(tmp_path / "out")).groupBy().sum("n_rides").first()
    )
    assert (
        n_rides
        == run_sql(
            "FROM rides WHERE time_ride_start >= '2024-05-01'", sample_fleet
        ).num_rows
    )


def test_all_queries_are_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in get_all_queries().items()
        if not query.__doc__ or f"`{name}`" not in query_docs
    ] == []


def test_stream_jobs_checkpoint_under_their_registered_names(
    spark, empty_fleet, tmp_path
):
    inbox = Inbox(spark, str(tmp_path))
    tables = FleetTables(spark, empty_fleet)
    assert [make_job(inbox, tables).name for make_job in STREAM_JOBS.values()] == list(
        STREAM_JOBS
    )
