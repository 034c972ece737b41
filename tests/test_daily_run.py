"""Tests for the daily CSV load. All records, including the corrupt ones, are synthetic."""

import json

import pytest

from kerbside.plans.ingest import table_setup
from kerbside.plans.ingest.daily_run import (
    REFUSED_LINES,
    HalfLoadedDay,
    InvalidConfig,
    LoadConfig,
    get_lookup_build_date,
    run_load,
    run_refresh,
)
from kerbside.plans.ingest.queries import load_csv_staging
from kerbside.plans.ingest.staging import MALFORMED_LINES, stage_feeds
from kerbside.plans.serving.event_table import EVENT_TABLE
from kerbside.plans.serving.lookup_table import LOOKUP_TABLE
from kerbside.schemas import (
    DEPLOYMENT_FEED,
    DUPLICATE_LOG,
    FEEDS,
    PICKUP_FEED,
    RIDE_FEED,
    VALIDATED_TABLES,
)
from kerbside.session import session_settings
from kerbside.sources.csv_files import feed_folder, read_deliveries, write_deliveries
from kerbside.sources.tables import FleetTables
from kerbside.sources.warehouse import Warehouse
from tests.building import day, deliver_csv, padded, make_raw_record, write_csv
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def landing(tmp_path):
    """Write three days of CSV files. Day 2 has no ride file; the ride file for day 3 has a truncated line."""
    landing_dir = tmp_path / "csv_lines"
    for day_num in (1, 2, 3):
        overrides = {
            "vehicle_id": padded(f"vehicle{day_num}"),
            "qr_code": f"CODE0{day_num}",
        }
        for feed in (DEPLOYMENT_FEED, PICKUP_FEED):
            deliver_csv(
                landing_dir,
                feed,
                day_num,
                make_raw_record(feed, f"task{day_num}", **overrides),
                make_raw_record(feed, "task1"),
            )
    deliver_csv(landing_dir, RIDE_FEED, 1, make_raw_record(RIDE_FEED, "ride1"))
    deliver_csv(
        landing_dir, RIDE_FEED, 3, make_raw_record(RIDE_FEED, "ride3"), ["cut", "off"]
    )
    return landing_dir


@pytest.fixture
def config(warehouse, landing) -> LoadConfig:
    return LoadConfig.for_landing(warehouse.root, str(landing))


def get_served_codes(warehouse) -> list[str]:
    return [
        code
        for (code,) in collect_sorted_rows(
            warehouse.read(LOOKUP_TABLE).filter("lookup LIKE 'CODE%'"), "lookup"
        )
    ]


def test_rejected_file_blocks_lookup_refresh_but_not_other_files(
    spark, warehouse, config
):
    runs = run_load(spark, config)
    assert [(run.run_id, run.violation) for run in runs if not run.accepted] == [
        ("ride_2024-05-03", "line_syntax")
    ]
    assert collect_sorted_rows(
        warehouse.read(REFUSED_LINES), "run_id", "bad_value"
    ) == [("ride_2024-05-03", "cut,off")]
    assert [warehouse.read(table.name).count() for table in VALIDATED_TABLES] == [
        3,
        3,
        1,
        3,
    ]
    assert (
        get_lookup_build_date(warehouse.snapshot()),
        get_served_codes(warehouse),
    ) == ("2024-05-02", ["CODE01", "CODE02"])
    with pytest.raises(HalfLoadedDay, match="2024-05-03"):
        run_refresh(warehouse)
    assert get_served_codes(warehouse) == ["CODE01", "CODE02"]
    run_refresh(warehouse, despite_refusals=True)
    assert get_served_codes(warehouse) == ["CODE01", "CODE02", "CODE03"]


def test_corrected_file_loads_only_on_explicit_rerun(spark, warehouse, landing, config):
    run_load(spark, config)
    deliver_csv(landing, RIDE_FEED, 3, make_raw_record(RIDE_FEED, "ride3"))
    assert run_load(spark, config) == []
    assert all(run.accepted for run in run_load(spark, config, only=day(3), again=True))
    assert warehouse.read("rides").count() == 2
    assert get_lookup_build_date(warehouse.snapshot()) == "2024-05-03"


def test_late_arriving_file_does_not_clear_same_day_rejection(
    spark, warehouse, landing, config
):
    deliver_csv(landing, RIDE_FEED, 4, ["cut", "off"])
    run_load(spark, config)
    deliver_csv(landing, PICKUP_FEED, 4, make_raw_record(PICKUP_FEED, "task4"))
    assert [run.accepted for run in run_load(spark, config)] == [True]
    assert get_lookup_build_date(warehouse.snapshot()) == "2024-05-02"


def test_backfill_matches_daily_loads(spark, warehouse, landing, config, tmp_path):
    daily_warehouse = Warehouse(spark, str(tmp_path / "daily"))
    for day_num in (1, 2, 3):
        run_load(
            spark,
            LoadConfig.for_landing(daily_warehouse.root, str(landing)),
            only=day(day_num),
        )
    run_load(spark, config)
    for name in daily_warehouse.snapshot().names:
        assert_same_rows(warehouse.read(name), daily_warehouse.read(name))
    assert set(
        collect_sorted_rows(
            daily_warehouse.read(PICKUP_FEED.staging_name), "batch_date"
        )
    ) == {(day(3),)}


def test_processed_deliveries_are_not_reread(spark, landing, config):
    run_load(spark, config, only=day(1))
    (landing / "feed=ride" / "batch_date=2024-05-01" / "unreadable.csv.gz").write_text(
        "not compressed"
    )
    assert {run.batch_date for run in run_load(spark, config)} == {day(2), day(3)}


def test_single_file_sources_load_into_custom_target_tables(spark, warehouse, tmp_path):
    for feed in FEEDS:
        write_csv(tmp_path / f"{feed.name}.csv", feed, make_raw_record(feed, "a"))
    feed_configs = {
        feed.name: {
            "source": f"{tmp_path}/{feed.name}.csv",
            "target": f"all_{feed.name}",
        }
        for feed in FEEDS
    }
    config = LoadConfig.from_json(
        json.dumps({"warehouse": warehouse.root, "feeds": feed_configs})
    )
    table_setup.create_tables(
        warehouse,
        {table: table_setup.no_rows(spark, table) for table in VALIDATED_TABLES},
    )
    assert run_refresh(warehouse) == (0, 0)
    for day_num in (7, 8):
        run_load(spark, config, only=day(day_num))
    assert collect_sorted_rows(warehouse.read("all_ride"), "ride_id", "loaded_on") == [
        (padded("a"), day(7))
    ]
    assert collect_sorted_rows(warehouse.read(DUPLICATE_LOG.name), "run_id") == [
        (f"{feed.name}_2024-05-08",) for feed in FEEDS
    ]
    assert run_refresh(warehouse) == (0, 2)
    assert get_served_codes(warehouse) == ["CODE01"]
    assert collect_sorted_rows(warehouse.read(EVENT_TABLE), "event_type") == [
        ("deployment",),
        ("ride",),
    ]
    assert FleetTables(spark, warehouse.root).rides.count() == 1


def test_refresh_does_not_treat_compacted_rows_as_new(spark, warehouse, config):
    run_load(spark, config, only=day(1))
    run_refresh(warehouse)
    run_load(spark, config, only=day(2))
    with warehouse.transaction() as txn:
        txn.compact("deployments")
    assert run_refresh(warehouse) == (0, 1)


@pytest.mark.parametrize(
    "settings", [{}, {"warehouse": "w", "feeds": {"ride": {"source": "rides"}}}]
)
def test_rejects_incomplete_config(settings):
    with pytest.raises(InvalidConfig):
        LoadConfig.from_json(json.dumps(settings))


def test_staging_query_reads_csv_deliveries_from_data_directory(spark, landing):
    lines_df = load_csv_staging(spark, str(landing.parent)).filter("feed = 'ride'")
    expected = [
        (day(1), padded("ride1")),
        (day(1), "ride_id"),
        (day(3), padded("ride3")),
        (day(3), "ride_id"),
    ]
    assert collect_sorted_rows(lines_df, "batch_date", "record_id") == [
        *expected,
        (day(3), None),
    ]


def test_staging_overwrites_tables_and_logs_malformed_lines_with_source(
    spark, warehouse, landing
):
    lines_df = FleetTables(spark, str(landing.parent)).csv_lines
    for day_num in (3, 1):
        with warehouse.transaction() as txn:
            stage_feeds(txn, lines_df.filter(lines_df.batch_date == day(day_num)))
    assert collect_sorted_rows(warehouse.read(RIDE_FEED.staging_name), "ride_id") == [
        (padded("ride1"),),
        ("ride_id",),
    ]
    assert collect_sorted_rows(
        warehouse.read(MALFORMED_LINES), "feed", "batch_date", "line"
    ) == [("ride", day(3), "cut,off")]


@pytest.mark.parametrize("block_bytes", ["700", "128m"])
def test_line_order_is_preserved_across_part_files_and_input_splits(
    spark, awkward_fleet, tmp_path, block_bytes
):
    def collect_ordered_lines(df) -> list[tuple]:
        return [
            (batch_date, line)
            for batch_date, _, line in collect_sorted_rows(
                df, "batch_date", "line_id", "line"
            )
        ]

    lines_df = FleetTables(spark, awkward_fleet).csv_lines.filter("feed = 'ride'")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_deliveries(lines_df, str(tmp_path))
    settings = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, settings):
        assert collect_ordered_lines(
            read_deliveries(spark, feed_folder(str(tmp_path), RIDE_FEED), RIDE_FEED)
        ) == collect_ordered_lines(lines_df)
