"""Resolve lookup keys against the published tables to their JSON answer, report link and dashboard statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when, zeroifnull

from kerbside.operators.frames import create_local_dataframe
from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.skew import salted_join
from kerbside.plans.serving.event_table import EVENT_TABLE
from kerbside.plans.serving.lookup_table import LOOKUP_TABLE, look_up
from kerbside.plans.serving.requests import DEFAULT_DASHBOARD_URL, answer_keys
from kerbside.schemas import QR_CODES
from kerbside.sources.warehouse import Snapshot


def serve_keys(
    snapshot: Snapshot, keys: DataFrame, dashboard_url: str = DEFAULT_DASHBOARD_URL
) -> DataFrame:
    """Return both endpoints' answers for each distinct `lookup`, with its dashboard's event count and latest event."""
    answers = answer_keys(
        keys, snapshot.read(LOOKUP_TABLE), snapshot.read(QR_CODES.name), dashboard_url
    )
    return _with_dashboard_stats(
        materialise_if_large(answers), snapshot.read(EVENT_TABLE)
    )


def resolve_key(
    snapshot: Snapshot, key: str, dashboard_url: str = DEFAULT_DASHBOARD_URL
) -> DataFrame:
    """Return both endpoints' answers for one key as a single row. The key filter is pushed down to the scans."""
    lookups = look_up(snapshot, key)
    qr_codes = snapshot.read(QR_CODES.name).filter(
        (col("qr_code") == key) | (col("vehicle_id") == key)
    )
    keys = create_local_dataframe(snapshot.spark, [{"lookup": key}], "lookup string")
    return answer_keys(keys, lookups, qr_codes, dashboard_url)


def serve_key(
    snapshot: Snapshot, key: str, dashboard_url: str = DEFAULT_DASHBOARD_URL
) -> DataFrame:
    """Return the `serve_keys` row for one key, reading only the matching vehicle's events."""
    answer = resolve_key(snapshot, key, dashboard_url)
    return _with_dashboard_stats(
        answer,
        snapshot.read(EVENT_TABLE).filter(
            col("vehicle_id") == answer.first().vehicle_id
        ),
    )


def _with_dashboard_stats(answers: DataFrame, events: DataFrame) -> DataFrame:
    dashboard_stats = events.groupBy("vehicle_id").agg(
        count("*").alias("n_events"),
        F.max(struct("ts", "event_id"))["event_id"].alias("newest_event_id"),
    )
    n_events = when(isnotnull("vehicle_id"), zeroifnull("n_events")).alias("n_events")
    joined = salted_join(
        answers, dashboard_stats, "vehicle_id", "left", spread_by="lookup"
    )
    return joined.select(*answers.columns, n_events, "newest_event_id")
