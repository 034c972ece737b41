"""End-to-end exploratory analysis of the raw files, including invalid and duplicate rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, isnull

from kerbside.functions.amounts import total
from kerbside.functions.geo import MAX_PLAUSIBLE_KM
from kerbside.functions.parsing import parse_field
from kerbside.operators.frames import union_by_name
from kerbside.operators.ranking import first_per_key
from kerbside.plans.exploration import event_logs, raw_feeds
from kerbside.plans.ingest.staging import split_lines
from kerbside.plans.ingest.validation import is_data_row
from kerbside.plans.operations.qr_codes import check_one_to_one
from kerbside.schemas import FEEDS, PICKUP_FEED, Feed
from kerbside.session import map_concurrently
from kerbside.sources.scratch import materialise
from kerbside.sources.warehouse import Transaction


def run_exploration(transaction: Transaction, csv_lines: DataFrame) -> DataFrame:
    """Write the profiles, event log and analysis results for `csv_lines`, and return the single-row `summary`.

    Malformed lines are dropped, and unparseable values become null.
    """
    spark = transaction.spark

    def extract_data_rows(feed: Feed) -> DataFrame:
        return materialise(split_lines(csv_lines, feed).filter(is_data_row(feed)))

    def parse_feed(feed: Feed) -> DataFrame:
        return materialise(
            raw_dfs[feed].select(
                *(parse_field(field).alias(field.name) for field in feed.table.fields)
            )
        )

    raw_dfs = map_concurrently(spark, extract_data_rows, FEEDS)
    parsed_dfs = map_concurrently(spark, parse_feed, FEEDS)
    event_log = transaction.replace(
        "event_log", event_logs.get_measured_events_after_service(*parsed_dfs.values())
    )
    analyses: dict[str, Callable[[], DataFrame]] = {
        "column_profile": lambda: raw_feeds.profile_columns(raw_dfs),
        "length_profile": lambda: raw_feeds.profile_id_lengths(raw_dfs),
        "offending_breakdown": lambda: event_logs.summarise_offending_by_status(
            event_log
        ),
        "suspect_rides": lambda: event_logs.describe_flagged_rides(event_log),
        "pricing_points": lambda: _get_pricing_points(event_log),
        "qr_one_to_one": lambda: check_one_to_one(
            raw_dfs[PICKUP_FEED].dropna(subset=["vehicle_id", "qr_code"])
        ),
    }
    results = map_concurrently(
        spark, lambda name: transaction.replace(name, analyses[name]()), analyses
    )
    counts = union_by_name(
        *(
            df.agg(count("*").alias(f"n_{feed.name}_rows"))
            for feed, df in raw_dfs.items()
        ),
        _count_events(event_log),
        results["pricing_points"].agg(count("*").alias("n_pricing_points")),
        results["qr_one_to_one"].select("n_multi_code_vehicles"),
    )
    return transaction.replace(
        "summary", counts.agg(*(total(name).alias(name) for name in counts.columns))
    )


def _is_ride() -> Column:
    return col("event") == "ride_start"


def _get_pricing_points(event_log: DataFrame) -> DataFrame:
    """Filter to plausible distances, then deduplicate by ride ID, keeping the earliest record."""
    plausible_rides = event_log.filter(col("kms") < MAX_PLAUSIBLE_KM).withColumnRenamed(
        "record_id", "ride_id"
    )
    measure_cols = ["gross_amount", "kms", "mins"]
    return first_per_key(plausible_rides, ["ride_id"], ["ts", *measure_cols]).select(
        "ride_id", *measure_cols
    )


def _count_events(event_log: DataFrame) -> DataFrame:
    record_stats = event_log.groupBy("record_id").agg(
        count("*").alias("events"),
        count_if(_is_ride() & isnotnull("status")).alias("offences"),
        bool_or(_is_ride() & isnull("gross_amount")).alias("is_unbilled"),
    )
    is_offending = col("offences") > 0
    return record_stats.agg(
        total("events").alias("n_events"),
        total("offences").alias("n_offending_events"),
        count_if(is_offending).alias("n_offending"),
        count_if("is_unbilled").alias("n_no_amount"),
        count_if(is_offending & col("is_unbilled")).alias("n_both"),
    )
