"""Recovery drills that simulate a crash partway through a delivery and the replay of loaded deliveries.

Run them on a copy of the production tables to verify that the load recovers on the storage it is deployed on.
"""

from collections.abc import Mapping
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    zeroifnull,
)

from kerbside.functions.amounts import total
from kerbside.functions.times import date_literal
from kerbside.operators.frames import create_local_dataframe, union_by_name
from kerbside.plans.ingest.ledger import read_run_history
from kerbside.plans.ingest.loading import load_feed, load_feeds
from kerbside.plans.ingest.validation import summarise_validation
from kerbside.schemas import DUPLICATE_LOG, Feed
from kerbside.sources.warehouse import Snapshot, Transaction, Warehouse


class SimulatedCrash(RuntimeError):
    """Raised to simulate a crash during a load."""


class _CrashBeforeLogWrite(Transaction):
    """A transaction that fails after writing new rows but before writing to the duplicate log."""

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        if table == DUPLICATE_LOG.name:
            raise SimulatedCrash
        return super().append(table, rows)


def get_middle_accepted_delivery(staged: DataFrame, feed: Feed) -> date | None:
    """Return the middle accepted batch date, for crashing midway through a load, or None if none is accepted."""
    accepted_dates = sorted(
        row.batch_date
        for row in summarise_validation({feed: staged})
        .filter("accepted")
        .select("batch_date")
        .collect()
    )
    return accepted_dates[len(accepted_dates) // 2] if accepted_dates else None


def load_until_crash(
    warehouse: Warehouse, feed: Feed, staged: DataFrame, crash_on: date
) -> None:
    """Load the deliveries before `crash_on`, then simulate a crash partway through that date's delivery."""
    crash_date = date_literal(crash_on)
    load_feeds(warehouse, {feed: staged.filter(col("batch_date") < crash_date)})
    with suppress(SimulatedCrash), _CrashBeforeLogWrite(warehouse) as tables:
        load_feed(tables, feed, staged.filter(col("batch_date") == crash_date))


def compute_delivery_totals(tables: Snapshot, feed: Feed) -> DataFrame:
    """Compute rows added, duplicates logged and cumulative row count per processed delivery from the stored tables."""
    runs = read_run_history(tables).filter(col("feed") == feed.name)
    stored = tables.read(feed.table.name)
    added_counts = stored.groupBy(col("loaded_on").alias("batch_date")).agg(
        count("*").alias("added")
    )
    duplicate_counts = (
        tables.read(DUPLICATE_LOG.name)
        .groupBy("run_id")
        .agg(count("*").alias("logged"))
    )
    daily_totals = (
        union_by_name(added_counts, runs.join(duplicate_counts, "run_id", "left"))
        .groupBy("batch_date")
        .agg(
            bool_or("accepted").alias("accepted"),
            total("added").alias("rows_added"),
            total("logged").alias("duplicates_logged"),
        )
    )
    # The unpartitioned window is small: one row per delivery, preceded by a null-date row for pre-existing data.
    with_table_size = daily_totals.withColumn(
        "table_rows", F.sum("rows_added").over(Window.orderBy("batch_date"))
    )
    return with_table_size.filter(isnotnull("accepted"))


def replay(
    warehouse: Warehouse, staged: Mapping[Feed, DataFrame], passes: int = 2
) -> DataFrame:
    """Load the same deliveries `passes` times as new runs, and return per-pass row counts from the stored tables.

    Loads are append-only, so each data folder is counted once and the table size is a running total over passes.
    """
    metrics = ["rows_at_start", "rows_added", "duplicates_logged"]
    feeds = create_local_dataframe(
        warehouse.spark, [{"feed": feed.name} for feed in staged], "feed string"
    )
    pass_dfs = []
    for pass_no in range(1, passes + 1):
        base_version = warehouse.snapshot().version
        load_feeds(warehouse, staged, again=True)
        snapshot = warehouse.snapshot()
        duplicates = snapshot.added_after(DUPLICATE_LOG.name, base_version)
        metric_dfs = [
            feeds,
            duplicates.select(
                col("table_name").alias("feed"), lit("duplicates_logged").alias("count")
            ),
        ]
        for feed in staged:
            rows_by_metric = {
                "rows_added": snapshot.added_after(feed.table.name, base_version)
            }
            if pass_no == 1:
                rows_by_metric["rows_at_start"] = snapshot.added_until(
                    feed.table.name, base_version
                )
            for metric, rows in rows_by_metric.items():
                metric_dfs.append(
                    rows.select(
                        lit(feed.name).alias("feed"), lit(metric).alias("count")
                    )
                )
        pass_dfs.append(union_by_name(*metric_dfs).withColumn("pass_no", lit(pass_no)))
    totals = (
        union_by_name(*pass_dfs)
        .groupBy("feed", "pass_no")
        .agg(*(count_if(col("count") == m).alias(m) for m in metrics))
    )
    table_size = F.sum(col("rows_at_start") + col("rows_added")).over(
        Window.partitionBy("feed").orderBy("pass_no")
    )
    return totals.withColumn("table_rows", zeroifnull(table_size)).drop("rows_at_start")
