"""Helpers for incremental jobs, whose cost per micro-batch scales with the batch rather than the history."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    floor,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from kerbside.functions.decimals import add_exact
from kerbside.functions.times import DAY
from kerbside.operators.sizing import materialise_if_large
from kerbside.operators.skew import lookup_join
from kerbside.sources.warehouse import Transaction

# Maximum number of date ranges in a scan filter. Above this limit, the oldest ranges are merged into one.
MAX_DATE_RANGES = 32


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """In update mode, emit each key once, in the micro-batch where it first appears, however late duplicates arrive.

    Unlike `dropDuplicates`, partial aggregation combines duplicates before the shuffle, so a heavily duplicated row
    does not skew one task, and `aggregates` can choose which row to keep. All rows of a micro-batch share one
    `current_timestamp`, so a key is new exactly when its first-seen and last-seen timestamps are equal.
    """
    grouped = stream.withColumn("_sighted", current_timestamp()).groupBy(*keys)
    aggregated = grouped.agg(
        (F.min("_sighted") == F.max("_sighted")).alias("_is_new"), *aggregates
    )
    return aggregated.filter("_is_new").drop("_is_new")


def increment_totals(
    tables: Transaction, table: str, increments: DataFrame, keys: Sequence[str]
) -> None:
    """Add `increments` (one row per key) to a table of running totals, upserting only those keys."""
    metric_types = {
        field.name: field.dataType
        for field in increments.schema
        if field.name not in keys
    }
    if tables.has(table):
        stored_totals = tables.read(table).select(
            *keys, struct(*metric_types).alias("so_far")
        )

        def increment_metric(name: str) -> Column:
            return add_exact(col("so_far")[name], col(name), metric_types[name]).alias(
                name
            )

        increments = increments.join(stored_totals, list(keys), "left").select(
            *keys, *map(increment_metric, metric_types)
        )
    tables.upsert(table, increments, keys)


def affected_days_filter(
    time_ranges: DataFrame, start_col: str, end_col: str
) -> Column:
    """Build a scan filter for rows whose `start_col`..`end_col` overlaps a day of any `since`..`until` range."""
    since_day, until_day = (
        floor(unix_micros(bound) / DAY) for bound in ("since", "until")
    )
    # Collects at most one row per calendar day.
    day_ranges = (
        time_ranges.groupBy(since_day)
        .agg(F.max(coalesce(until_day + 1, lit(math.inf))))
        .collect()
    )
    merged_ranges = []
    for start, stop in sorted(day_ranges):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], stop)
        else:
            merged_ranges.append([start, stop])
    if len(merged_ranges) > MAX_DATE_RANGES:
        merged_ranges[: 1 - MAX_DATE_RANGES] = [
            [merged_ranges[0][0], merged_ranges[-MAX_DATE_RANGES][1]]
        ]

    def day_to_timestamp(day: float) -> Column:
        return timestamp_micros(lit(int(day) * DAY))

    def overlaps(start: int, stop: float) -> Column:
        return (col(end_col) >= day_to_timestamp(start)) & (
            lit(True) if math.isinf(stop) else col(start_col) < day_to_timestamp(stop)
        )

    return reduce(
        or_, (overlaps(*day_range) for day_range in merged_ranges), lit(False)
    )


def filter_overlapping_history(
    history: DataFrame,
    time_ranges: DataFrame,
    start_col: str,
    end_col: str,
    salt_col: str,
) -> DataFrame:
    """Return the `history` rows whose `start_col`..`end_col` overlaps their vehicle's `since`..`until` range.

    If the history files are sorted by time, `affected_days_filter` prunes the scan to the affected days,
    so a late row only requires reading its own day.
    """
    time_ranges = materialise_if_large(time_ranges)
    pruned_history = history.filter(
        affected_days_filter(time_ranges, start_col, end_col)
    )
    joined = lookup_join(pruned_history, time_ranges, "vehicle_id", spread_by=salt_col)
    within_upper_bound = isnull("until") | (col(start_col) <= col("until"))
    return joined.filter((col(end_col) >= col("since")) & within_upper_bound).select(
        *history.columns
    )
