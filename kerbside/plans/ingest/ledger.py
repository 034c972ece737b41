"""Ledger of processed deliveries, committed atomically with the loaded rows so the two stay consistent."""

import logging
from collections import Counter
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, create_map, lit

from kerbside.functions.times import date_literal
from kerbside.operators.frames import create_local_dataframe
from kerbside.schemas import FEEDS, Feed
from kerbside.sources.warehouse import Snapshot, Transaction

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = (
    "run_id string, feed string, batch_date date, accepted boolean, n_rows bigint, n_faulty bigint, "
    "first_line_id bigint, violation string, column_name string, withdrawn boolean"
)


@dataclass(frozen=True)
class Run:
    """A finished attempt to load one delivery, committed in `version`. A rejected run records its first violation."""

    run_id: str
    feed: str
    batch_date: date
    accepted: bool
    n_rows: int
    n_faulty: int
    first_line_id: int | None
    violation: str | None
    column_name: str | None
    version: int = 0
    withdrawn: bool = False

    def __str__(self) -> str:
        if self.accepted:
            return f"Accepted {self.run_id}: {self.n_rows} lines"
        return f"Refused {self.run_id}: {self.violation} in {self.column_name} at line_id {self.first_line_id}"


def get_finished_runs(tables: Snapshot, feed: Feed) -> list[Run]:
    entries = tables.notes.get(f"runs.{feed.name}", [])
    return [
        Run(**{**entry, "batch_date": date.fromisoformat(entry["batch_date"])})
        for entry in entries
    ]


def get_rejected_dates(tables: Snapshot) -> set[date]:
    """Return the batch dates for which any feed's latest attempt was rejected."""
    latest_runs = {
        (run.feed, run.batch_date): run
        for feed in FEEDS
        for run in get_finished_runs(tables, feed)
    }
    return {run.batch_date for run in latest_runs.values() if not run.accepted}


def is_in_runs(runs: Iterable[Run], date_column: str = "batch_date") -> Column:
    """Return a predicate matching rows whose `date_column` is the batch date of one of `runs`."""
    return col(date_column).isin([date_literal(run.batch_date) for run in runs])


def run_id_column(runs: Iterable[Run]) -> Column:
    """Return a column that maps each row's batch date to its run ID."""
    run_ids_by_date = create_map(
        *(
            lit(text)
            for run in runs
            for text in (run.batch_date.isoformat(), run.run_id)
        )
    )
    return run_ids_by_date[col("batch_date").cast("string")]


def create_runs(
    tables: Snapshot, feed: Feed, validation_results: Iterable[Row]
) -> list[Run]:
    """Create a run for each validation result, ordered by batch date.

    Run IDs look like `ride_2024-05-14` for the first attempt and `ride_2024-05-14_2` for the second.
    """
    attempts_by_date = Counter(
        run.batch_date for run in get_finished_runs(tables, feed)
    )

    def build_run(result: Row) -> Run:
        prior_attempts = attempts_by_date[result.batch_date]
        return Run(
            run_id=f"{feed.name}_{result.batch_date}"
            + (f"_{prior_attempts + 1}" if prior_attempts else ""),
            feed=feed.name,
            batch_date=result.batch_date,
            accepted=result.accepted,
            n_rows=result.n_rows,
            n_faulty=result.n_faulty,
            first_line_id=result.first_line_id,
            violation=result.violation,
            column_name=result.column_name,
            version=tables.version,
        )

    return [
        build_run(result)
        for result in sorted(validation_results, key=lambda result: result.batch_date)
    ]


def record_runs(tables: Transaction, runs: Iterable[Run]) -> None:
    """Record runs as finished in the ledger, logging a warning for each rejected run."""
    for run in runs:
        entry = {**asdict(run), "batch_date": run.batch_date.isoformat()}
        tables.notes.setdefault(f"runs.{run.feed}", []).append(entry)
        log.log(logging.INFO if run.accepted else logging.WARNING, "%s", run)


def mark_retracted(tables: Transaction, runs: Iterable[Run]) -> None:
    """Mark runs as retracted. They still count as finished, so their files are not reloaded."""
    for run in runs:
        for entry in tables.notes[f"runs.{run.feed}"]:
            if entry["run_id"] == run.run_id:
                entry["withdrawn"] = True


def read_run_history(tables: Snapshot) -> DataFrame:
    """Return the finished runs of all feeds, one row per delivery and attempt."""
    runs = [asdict(run) for feed in FEEDS for run in get_finished_runs(tables, feed)]
    return create_local_dataframe(tables.spark, runs, _LEDGER_SCHEMA)
