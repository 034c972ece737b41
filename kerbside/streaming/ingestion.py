"""Streaming ingestion of the raw feeds: load CSV files as they land and deduplicate rides across deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from kerbside.functions.amounts import total_amount
from kerbside.functions.times import HOUR, truncate_timestamp, utc_date
from kerbside.operators.frames import union_by_name
from kerbside.operators.skew import lookup_join
from kerbside.plans.ingest.daily_run import load_files
from kerbside.plans.ingest.key_index import register_new_keys
from kerbside.plans.ingest.quarantine import is_valid, quarantine_invalid_rows
from kerbside.plans.ingest.staging import with_common_column_names
from kerbside.plans.ingest.validation import (
    ARRIVAL_ORDER,
    typed_columns,
    get_valid_rows,
)
from kerbside.schemas import DUPLICATE_LOG, FEEDS, RIDE_FEED
from kerbside.session import run_concurrently
from kerbside.sources.csv_files import assign_line_ids
from kerbside.sources.scratch import materialise
from kerbside.sources.warehouse import Snapshot, Transaction
from kerbside.streaming.inbox import Inbox
from kerbside.streaming.increments import increment_totals, deduplicate_stream
from kerbside.streaming.job import StreamJob

NEW_RIDES = "new_rides"
LATE_RIDES = "late_rides"
HOURLY_REVENUE = "hourly_revenue"


def csv_load_job(inbox: Inbox) -> StreamJob:
    """Load incoming CSV files using the batch load rules. A second file for the same day is a separate run."""

    def process_batch(tables: Transaction, batch: DataFrame) -> None:
        load_files(tables, dict.fromkeys(FEEDS, assign_line_ids(batch)))

    return StreamJob("csv_load", inbox.csv_lines(), process_batch)


def get_ingested_records(tables: Snapshot) -> DataFrame:
    """Return stored records that a load inserted or logged as duplicates, with their load date and log entry count."""
    records = union_by_name(
        *(
            with_common_column_names(tables.read(feed.table.name), feed)
            for feed in FEEDS
        )
    )
    duplicate_log = tables.read(DUPLICATE_LOG.name).withColumnsRenamed(
        {"table_name": "feed", "id": "record_id"}
    )
    join_keys = ["feed", "record_id"]
    return (
        lookup_join(
            records,
            duplicate_log.groupBy(*join_keys).count(),
            join_keys,
            "left",
            spread_by="record_id",
        )
        .filter(isnotnull("loaded_on") | isnotnull("count"))
        .withColumn("times_logged", zeroifnull("count"))
        .select(
            "feed",
            "record_id",
            "vehicle_id",
            "time_from",
            "time_to",
            "loaded_on",
            "times_logged",
        )
    )


def new_rides_job(inbox: Inbox, stored_rides: DataFrame) -> StreamJob:
    """Append the first valid row of each ride that is not yet stored to `new_rides`, and quarantine invalid rows.

    The job needs no streaming state because previously emitted rides are treated as stored.
    """

    def process_batch(tables: Transaction, batch: DataFrame) -> None:
        valid_rides = quarantine_invalid_rows(tables, RIDE_FEED, batch).filter(
            is_valid(RIDE_FEED)
        )
        existing_rides = (
            union_by_name(stored_rides, tables.read(NEW_RIDES))
            if tables.has(NEW_RIDES)
            else stored_rides
        )
        new_rides = register_new_keys(
            tables, RIDE_FEED.into(NEW_RIDES), valid_rides, existing_rides
        )
        tables.append(
            NEW_RIDES, new_rides.select(*ARRIVAL_ORDER, *typed_columns(RIDE_FEED))
        )

    return StreamJob("new_rides", inbox.staged(RIDE_FEED), process_batch)


def hourly_revenue_job(inbox: Inbox, days_allowed: int = 2) -> StreamJob:
    """Maintain `hourly_revenue` from the first valid row of each ride.

    A ride is late if it is delivered more than `days_allowed` days after its UTC start date. Late rides are
    aggregated separately so that published totals do not change, and are also written to `late_rides`.
    """
    first_row = F.min(
        struct(*ARRIVAL_ORDER, "vehicle_id", "time_ride_start", "gross_amount")
    ).alias("first")
    unique_rides = deduplicate_stream(
        get_valid_rows(inbox.staged(RIDE_FEED), RIDE_FEED), ["ride_id"], first_row
    )
    is_late = datediff("batch_date", utc_date("time_ride_start")) > days_allowed

    def process_batch(tables: Transaction, batch: DataFrame) -> None:
        rides = materialise(batch)
        hourly_totals = rides.groupBy(
            truncate_timestamp("time_ride_start", HOUR).alias("hour_start")
        ).agg(
            count_if(~is_late).alias("n_rides"),
            total_amount(when(~is_late, col("gross_amount"))).alias("revenue"),
            count_if(is_late).alias("n_late"),
            total_amount(when(is_late, col("gross_amount"))).alias("late_revenue"),
        )
        run_concurrently(
            tables.spark,
            lambda: increment_totals(
                tables, HOURLY_REVENUE, hourly_totals, ["hour_start"]
            ),
            lambda: tables.append(LATE_RIDES, rides.filter(is_late)),
        )

    return StreamJob(
        "hourly_revenue", unique_rides.select("ride_id", "first.*"), process_batch
    )
