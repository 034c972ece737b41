"""Roll back a delivery that passed validation but proved incorrect, as if it had never been loaded."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from kerbside.operators.frames import union_by_name
from kerbside.operators.ranking import first_per_key
from kerbside.operators.skew import lookup_join
from kerbside.plans.ingest.key_index import to_index_entries, index_table_name
from kerbside.plans.ingest.ledger import (
    Run,
    is_in_runs,
    get_finished_runs,
    mark_retracted,
    run_id_column,
)
from kerbside.plans.ingest.loading import (
    get_accepted_rows,
    to_duplicate_log_entries,
    to_table_rows,
)
from kerbside.plans.ingest.validation import ARRIVAL_ORDER, typed_columns
from kerbside.schemas import DUPLICATE_LOG, RIDE_FEED, Feed
from kerbside.sources.scratch import materialise
from kerbside.sources.warehouse import Snapshot, Transaction


def roll_back_delivery(
    tables: Transaction, feed: Feed, staged: DataFrame, batch_date: date | None
) -> DataFrame:
    """Roll back a delivery in the feed's table, its key index and the duplicate log. Return the rows it had inserted.

    A key that also appears in a later delivery in `staged` is reinserted from that delivery, whose duplicate log
    entries for it are removed. Only data written since the retracted delivery is rewritten. Tables derived from the
    feed are fully rebuilt on their next refresh.
    This is a no-op if the delivery was never accepted or is already retracted.
    """
    active_runs = [
        run
        for run in get_finished_runs(tables, feed)
        if run.accepted and not run.withdrawn
    ]
    retracted_runs = [run for run in active_runs if run.batch_date == batch_date]
    if not retracted_runs:
        return tables.read(feed.table.name).limit(0)
    affected_runs = active_runs[active_runs.index(retracted_runs[0]) :]
    later_runs = list(
        {
            run.batch_date: run
            for run in reversed(affected_runs)
            if run.batch_date != batch_date
        }.values()
    )
    base_version = retracted_runs[0].version - 1
    is_retracted = coalesce(is_in_runs(retracted_runs, "loaded_on"), lit(False))
    retracted_rows = tables.added_after(feed.table.name, base_version).filter(
        is_retracted
    )
    candidates = first_per_key(
        get_accepted_rows(staged, feed, later_runs), [feed.key], ARRIVAL_ORDER
    )
    replacement_rows = materialise(
        candidates.join(retracted_rows, feed.key, "left_semi")
    )

    def replace_retracted_rows(table: str, replacements: DataFrame) -> None:
        tables.replace_after(
            table,
            base_version,
            union_by_name(
                tables.added_after(table, base_version).filter(~is_retracted),
                replacements,
            ),
        )

    replace_retracted_rows(feed.table.name, to_table_rows(replacement_rows, feed))
    if tables.has(index_table_name(feed)):
        replace_retracted_rows(
            index_table_name(feed), to_index_entries(replacement_rows, feed)
        )
    duplicate_log = tables.added_after(DUPLICATE_LOG.name, base_version).filter(
        ~col("run_id").isin([run.run_id for run in retracted_runs])
    )
    if later_runs:
        stale_entries = to_duplicate_log_entries(
            replacement_rows, feed, run_id_column(later_runs)
        )
        duplicate_log = lookup_join(
            duplicate_log,
            stale_entries,
            stale_entries.columns,
            "left_anti",
            spread_by="id",
        )
    tables.replace_after(DUPLICATE_LOG.name, base_version, duplicate_log)
    mark_retracted(tables, retracted_runs)
    tables.bookmarks.clear()
    return retracted_rows


def find_highest_mean_amount_delivery(
    staged: DataFrame, runs: list[Run]
) -> date | None:
    """Return the date of the accepted ride delivery with the highest mean gross amount. Ties go to the earliest."""
    amounts = get_accepted_rows(staged, RIDE_FEED, runs).select(
        "batch_date", *typed_columns(RIDE_FEED)
    )
    # Safe to collect: one row per delivery.
    totals = (
        amounts.groupBy("batch_date")
        .agg(F.sum("gross_amount"), count("gross_amount"))
        .collect()
    )
    return min(
        ((-Fraction(amount) / n, batch_date) for batch_date, amount, n in totals if n),
        default=(0, None),
    )[1]


def get_retracted_ride_outcomes(
    tables: Snapshot, retracted_rows: DataFrame
) -> DataFrame:
    """Return each retracted ride's outcome (deleted or replaced), old and new amounts, and duplicate log count."""

    def select_with_aliases(
        rides: DataFrame, date_alias: str, amount_alias: str
    ) -> DataFrame:
        return rides.select(
            "ride_id",
            col("loaded_on").alias(date_alias),
            col("gross_amount").alias(amount_alias),
        )

    current_rides = select_with_aliases(
        tables.read(RIDE_FEED.table.name).filter(isnotnull("loaded_on")),
        "loaded_on",
        "new_amount",
    )
    duplicate_log = tables.read(DUPLICATE_LOG.name).filter(
        col("table_name") == RIDE_FEED.name
    )
    duplicate_counts = duplicate_log.groupBy(col("id").alias("ride_id")).count()
    old_rides = select_with_aliases(retracted_rows, "retracted_batch", "old_amount")
    return (
        old_rides.join(current_rides, "ride_id", "left")
        .join(duplicate_counts, "ride_id", "left")
        .select(
            *old_rides.columns,
            when(isnull("loaded_on"), "deleted").otherwise("replaced").alias("outcome"),
            "loaded_on",
            "new_amount",
            zeroifnull("count").alias("times_logged"),
        )
    )
