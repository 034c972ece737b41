"""Permissive load mode: quarantine individual invalid rows and load the rest of the delivery."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit, when

from kerbside.operators.frames import union_by_name
from kerbside.operators.skew import lookup_join, salted_join
from kerbside.plans.ingest.loading import (
    insert_new_keys,
    to_duplicate_log_entries,
    ensure_tables,
)
from kerbside.plans.ingest.staging import with_common_column_names
from kerbside.plans.ingest.validation import (
    ARRIVAL_ORDER,
    first_violation,
    is_data_row,
    is_header,
)
from kerbside.schemas import DUPLICATE_LOG, Feed
from kerbside.session import run_concurrently
from kerbside.sources.scratch import materialise
from kerbside.sources.warehouse import Transaction, Warehouse


def quarantine_table_name(feed: Feed) -> str:
    return f"quarantined_{feed.table.name}"


def quarantine_invalid_rows(
    tables: Transaction, feed: Feed, staged: DataFrame
) -> DataFrame:
    """Quarantine invalid rows unchanged, with their first violation. Return all rows with an `is_quarantined` flag.

    The flag is derived from the written rows, so the expensive validation runs once however often the result is read.
    """
    invalid_rows = staged.withColumn("fault", first_violation(feed)).filter(
        isnotnull("fault")
    )
    entries = invalid_rows.select(
        *feed.staging_schema.names, "fault.violation", "fault.column_name"
    )
    flags = tables.append(quarantine_table_name(feed), entries).select(
        *ARRIVAL_ORDER, lit(True).alias("is_quarantined")
    )
    return lookup_join(
        staged, flags, list(ARRIVAL_ORDER), "left", spread_by="line_id"
    ).fillna(False, "is_quarantined")


def is_valid(feed: Feed) -> Column:
    """Return a predicate matching valid data rows in the output of `quarantine_invalid_rows`."""
    return is_data_row(feed) & ~col("is_quarantined")


def _with_outcome(
    flagged_rows: DataFrame, feed: Feed, first_lines: DataFrame
) -> DataFrame:
    """Label each row with its load outcome, given each new key's `first_line` in the delivery that inserted it.

    Skipped rows are `no_key`, `header` or `quarantined`. The first valid row for a new key is `inserted`, and
    its other valid rows in the same delivery are `repeat`. All remaining valid rows are `duplicate`.
    """
    outcome = (
        when(col("is_quarantined"), "quarantined")
        .when(isnull(feed.key), "no_key")
        .when(is_header(feed), "header")
        .when(isnull("first_line"), "duplicate")
        .when(col("line_id") != col("first_line"), "repeat")
        .otherwise("inserted")
    )
    joined = salted_join(
        flagged_rows, first_lines, [feed.key, "batch_date"], "left", spread_by="line_id"
    )
    return joined.select("line_id", "batch_date", feed.key, outcome.alias("outcome"))


def _load_rows(tables: Transaction, feed: Feed, staged: DataFrame) -> DataFrame:
    flagged_rows = quarantine_invalid_rows(tables, feed, staged)
    valid_rows = flagged_rows.filter(is_valid(feed))
    inserted_keys = insert_new_keys(tables, feed, valid_rows)
    first_lines = (
        valid_rows.groupBy(*inserted_keys.columns)
        .agg(F.min("line_id").alias("first_line"))
        .join(inserted_keys, inserted_keys.columns)
    )
    outcomes = materialise(_with_outcome(flagged_rows, feed, first_lines))
    run_id = concat_ws("_", lit(feed.name), col("batch_date").cast("string"))
    tables.append(
        DUPLICATE_LOG.name,
        to_duplicate_log_entries(
            outcomes.filter(col("outcome") == "duplicate"), feed, run_id
        ),
    )
    return with_common_column_names(outcomes, feed).select(
        "feed", "line_id", "batch_date", "record_id", "outcome"
    )


def load_with_quarantine(
    warehouse: Warehouse, staged: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Load the feeds in a single commit, quarantining invalid rows. Return the outcome of every staged row."""
    with warehouse.transaction() as tables:
        ensure_tables(tables, [feed.table for feed in staged])
        load_tasks = [
            partial(_load_rows, tables, feed, rows) for feed, rows in staged.items()
        ]
        return union_by_name(*run_concurrently(warehouse.spark, *load_tasks))
