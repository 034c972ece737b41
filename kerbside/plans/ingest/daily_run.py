"""Entry point for the end-to-end load: CSV files to staging, validated tables, QR table and lookup table."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.types import StructType

from kerbside.functions.times import date_literal
from kerbside.plans.ingest.ledger import (
    Run,
    is_in_runs,
    get_finished_runs,
    get_rejected_dates,
    run_id_column,
)
from kerbside.plans.ingest.loading import (
    get_accepted_rows,
    ensure_tables,
    insert_new_qr_codes,
    load_feed,
)
from kerbside.plans.ingest.staging import stage
from kerbside.plans.ingest.validation import first_violation
from kerbside.plans.serving.event_table import refresh_event_table
from kerbside.plans.serving.lookup_table import (
    publish_lookup_table,
    refresh_lookup_table,
)
from kerbside.schemas import FEEDS, PICKUP_FEED, QR_CODES, Feed
from kerbside.session import map_concurrently, run_concurrently
from kerbside.sources.csv_files import (
    feed_folder,
    is_single_file,
    read_deliveries,
    read_single_file,
)
from kerbside.sources.scratch import short_lived_steps
from kerbside.sources.warehouse import Snapshot, Transaction, Warehouse

REFUSED_LINES = "refused_lines"

_REFUSED_LINES_SCHEMA = "run_id string, line_id bigint, record_id string, violation string, column_name string, bad_value string"
_BUILT_ON_METADATA_KEY = "lookup_table.built_on"


class InvalidConfig(ValueError):
    """Raised when the load configuration is missing a required setting or names an unknown feed."""


class HalfLoadedDay(RuntimeError):
    """Raised when the latest batch date has a rejected file, so publishing would expose incomplete data."""


@dataclass(frozen=True)
class LoadConfig:
    """The warehouse location and the source folder or file for each feed. Each feed specifies its target table."""

    warehouse: str
    sources: Mapping[Feed, str]

    @classmethod
    def for_landing(cls, warehouse: str, landing_path: str) -> "LoadConfig":
        """Build a config that loads the default tables from `<landing_path>/feed=<name>`."""
        return cls(warehouse, {feed: feed_folder(landing_path, feed) for feed in FEEDS})

    @classmethod
    def from_json(cls, text: str) -> "LoadConfig":
        """Parse `{"warehouse": ..., "feeds": {"ride": {"source": ..., "target": ...}, ...}}`; targets are optional."""
        settings = json.loads(text)
        feed_configs = settings.get("feeds", {})
        if "warehouse" not in settings or not all(
            "source" in feed_config for feed_config in feed_configs.values()
        ):
            raise InvalidConfig("a warehouse and every feed's source must be given")
        if set(feed_configs) != {feed.name for feed in FEEDS}:
            raise InvalidConfig(
                f"feeds must be exactly {[feed.name for feed in FEEDS]}, not {list(feed_configs)}"
            )
        feeds = [
            feed.into(feed_configs[feed.name].get("target", feed.table.name))
            for feed in FEEDS
        ]
        return cls(
            settings["warehouse"],
            {feed: feed_configs[feed.name]["source"] for feed in feeds},
        )


def _record_violations(
    tables: Transaction, feed: Feed, staged: DataFrame, rejected_runs: list[Run]
) -> None:
    """Persist the violations in rejected files, since the next load overwrites the staging tables."""
    checked = staged.filter(is_in_runs(rejected_runs)).withColumn(
        "fault", first_violation(feed)
    )
    columns = [
        run_id_column(rejected_runs).alias("run_id"),
        "line_id",
        col(feed.key).alias("record_id"),
        "fault.*",
    ]
    tables.append(REFUSED_LINES, checked.filter(isnotnull("fault")).select(*columns))


def _load_lines(tables: Transaction, feed: Feed, lines: DataFrame) -> list[Run]:
    staged = stage(tables, lines, feed)
    runs = load_feed(tables, feed, staged, again=True)
    if feed.name == PICKUP_FEED.name and any(run.accepted for run in runs):
        insert_new_qr_codes(tables, get_accepted_rows(staged, feed, runs))
    if rejected_runs := [run for run in runs if not run.accepted]:
        _record_violations(tables, feed, staged, rejected_runs)
    return runs


def load_files(tables: Transaction, lines: Mapping[Feed, DataFrame]) -> list[Run]:
    """Stage, validate and load the given files for all feeds concurrently, and insert new QR codes.

    A malformed line or invalid row rejects only its own file and is recorded in `refused_lines`.
    """
    ensure_tables(tables, [*(feed.table for feed in lines), QR_CODES])
    if not tables.has(REFUSED_LINES):
        tables.create(REFUSED_LINES, StructType.fromDDL(_REFUSED_LINES_SCHEMA))
    load_tasks = [
        partial(_load_lines, tables, feed, feed_lines)
        for feed, feed_lines in lines.items()
    ]
    return [
        run
        for feed_runs in run_concurrently(tables.spark, *load_tasks)
        for run in feed_runs
    ]


def _trim_staging(tables: Transaction, feeds: list[Feed], runs: list[Run]) -> None:
    """Keep only the latest batch date in staging after a backlog load, since daily runs overwrite these tables."""
    latest_date = max((run.batch_date for run in runs), default=None)

    def keep_latest_batch(name: str) -> None:
        tables.replace(
            name,
            tables.read(name).filter(col("batch_date") == date_literal(latest_date)),
        )

    feeds_to_trim = {run.feed for run in runs if run.batch_date < latest_date}
    map_concurrently(
        tables.spark,
        keep_latest_batch,
        (feed.staging_name for feed in feeds if feed.name in feeds_to_trim),
    )


def _rebuild_lookup_table(
    tables: Transaction, feeds: list[Feed], runs: list[Run]
) -> None:
    """Rebuild the lookup table as of the latest batch date in `runs` with no rejected files.

    Each build overwrites the whole table, so builds for earlier dates are skipped.
    """
    accepted_dates = {run.batch_date for run in runs} - get_rejected_dates(tables)
    if not accepted_dates:
        return
    build_date = max(accepted_dates)

    def read_as_of_build_date(feed: Feed) -> DataFrame:
        later_runs = [
            run for run in runs if run.feed == feed.name and run.batch_date > build_date
        ]
        return tables.read(feed.table.name).filter(
            isnull("loaded_on") | ~is_in_runs(later_runs, "loaded_on")
        )

    feed_dfs = {feed.name: read_as_of_build_date(feed) for feed in feeds}
    is_complete = all(run.batch_date <= build_date for run in runs)
    publish_lookup_table(
        tables,
        feed_dfs["deployment"],
        feed_dfs["pickup"],
        feed_dfs["ride"],
        complete=is_complete,
    )
    tables.notes[_BUILT_ON_METADATA_KEY] = build_date.isoformat()


def run_load(
    spark: SparkSession,
    config: LoadConfig,
    only: date | None = None,
    again: bool = False,
) -> list[Run]:
    """Load all unprocessed files and rebuild the lookup table in a single commit.

    A day with a rejected file leaves the lookup table unchanged until the file is corrected or a later day loads
    in full. Loading a multi-day backlog gives the same result as loading each day in order.
    `only` restricts the load to one batch date. `again` also reloads processed files, e.g. after a correction.
    A single-file source is treated as the delivery for `only`, or for today (UTC) if `only` is not set.
    """
    with short_lived_steps(spark), Warehouse(
        spark, config.warehouse
    ).transaction() as tables:

        def read_pending_lines(feed: Feed, source: str) -> DataFrame:
            batch_filter = ~is_in_runs([] if again else get_finished_runs(tables, feed))
            if only:
                batch_filter &= col("batch_date") == date_literal(only)
            if is_single_file(source):
                return read_single_file(
                    spark, source, feed, only or datetime.now(UTC).date(), batch_filter
                )
            return read_deliveries(spark, source, feed, batch_filter)

        runs = load_files(
            tables,
            {
                feed: read_pending_lines(feed, source)
                for feed, source in config.sources.items()
            },
        )
        post_load_steps = (_trim_staging, _rebuild_lookup_table)
        run_concurrently(
            spark,
            *(
                partial(step, tables, list(config.sources), runs)
                for step in post_load_steps
            ),
        )
    return runs


def run_refresh(
    warehouse: Warehouse, despite_refusals: bool = False
) -> tuple[int, int]:
    """Refresh the lookup and event tables in a single commit, and return the changed row count for each.

    Like the load, this publishes nothing while the latest batch date has a rejected file. It raises
    `HalfLoadedDay` instead, unless `despite_refusals` is set.
    """
    with short_lived_steps(warehouse.spark), warehouse.transaction() as tables:
        latest_date = max(
            (
                run.batch_date
                for feed in FEEDS
                for run in get_finished_runs(tables, feed)
            ),
            default=None,
        )
        if latest_date in get_rejected_dates(tables) and not despite_refusals:
            raise HalfLoadedDay(
                f"A file of {latest_date} was refused, so nothing was published."
            )
        return refresh_lookup_table(tables).count(), refresh_event_table(tables).count()


def get_lookup_build_date(tables: Snapshot) -> str | None:
    """Return the batch date (`YYYY-MM-DD`) of the run that last rebuilt the lookup table."""
    return tables.notes.get(_BUILT_ON_METADATA_KEY)
