"""Streaming jobs on the request log. The log has at-least-once delivery, so each job deduplicates requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window

from kerbside.functions.keys import is_valid_lookup
from kerbside.functions.times import MINUTE, truncate_timestamp
from kerbside.operators.new_keys import prefilter_by_keys
from kerbside.plans.serving.lookup_table import build_lookup_keys
from kerbside.plans.serving.requests import (
    API,
    REPORT,
    build_endpoint_matches,
    with_status,
)
from kerbside.sources.scratch import materialise
from kerbside.sources.tables import FleetTables
from kerbside.sources.warehouse import Snapshot, Transaction
from kerbside.streaming.inbox import Inbox
from kerbside.streaming.increments import increment_totals, deduplicate_stream
from kerbside.streaming.job import StreamJob

ANSWERS = "request_answers"
REQUEST_WINDOWS = "request_windows"
WINDOW_SECONDS = 300


def answers_job(inbox: Inbox, stored: FleetTables) -> StreamJob:
    """Append each request's status and vehicle to `request_answers` once, using the tables as of job startup."""
    matches = materialise(
        build_endpoint_matches(
            build_lookup_keys(stored.deployments, stored.pickups), stored.qr_codes
        )
    )
    requests = inbox.requests().filter(col("endpoint").isin(API, REPORT))
    # Invalid keys can be very long and all get the same response, so keep them out of the state store.
    lookup_key = when(is_valid_lookup(), col("lookup")).alias("lookup")

    def process_batch(tables: Transaction, batch: DataFrame) -> None:
        new_requests = materialise(batch)
        tables.append(
            ANSWERS,
            with_status(
                new_requests, prefilter_by_keys(matches, new_requests, "lookup")
            ).drop("lookup"),
        )

    return StreamJob(
        "answers",
        deduplicate_stream(requests, ["request_id", "endpoint", lookup_key]),
        process_batch,
    )


def rates_job(inbox: Inbox) -> StreamJob:
    """Maintain `request_windows`: request and invalid key counts per endpoint in 5-minute windows sliding by 1 minute."""
    request_columns = [
        "endpoint",
        truncate_timestamp("requested_at", MINUTE).alias("minute"),
        is_valid_lookup().alias("is_valid"),
    ]

    def process_batch(tables: Transaction, batch: DataFrame) -> None:
        # Pre-aggregate by minute so that only the counts are replicated across overlapping windows.
        minute_counts = batch.groupBy("endpoint", "minute").agg(
            count("*").alias("n_requests"),
            count_if(~col("is_valid")).alias("n_invalid"),
        )
        window_start = window("minute", f"{WINDOW_SECONDS} seconds", "1 minute")[
            "start"
        ].alias("window_start")
        sums = [F.sum(name).alias(name) for name in ("n_requests", "n_invalid")]
        window_counts = minute_counts.groupBy("endpoint", window_start).agg(*sums)
        increment_totals(
            tables, REQUEST_WINDOWS, window_counts, ["endpoint", "window_start"]
        )

    return StreamJob(
        "rates",
        deduplicate_stream(inbox.requests(), ["request_id", *request_columns]),
        process_batch,
    )


def get_request_rates(tables: Snapshot) -> DataFrame:
    """Return the stored windows with their request rate in a `per_second` column."""
    return tables.read(REQUEST_WINDOWS).withColumn(
        "per_second", col("n_requests") / WINDOW_SECONDS
    )
