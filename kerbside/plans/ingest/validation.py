"""Validation rules applied to staged rows before loading.

A *header row* has the key column's name as its key value. A *data row* has any other non-null key; only
data rows are validated and loaded. A data row that violates a rule is *faulty*; all others are *valid*.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from kerbside.functions.parsing import (
    is_plain_decimal,
    matches_timestamp_format,
    parse_timestamp,
    zero_as_null,
)
from kerbside.operators.frames import union_by_name
from kerbside.schemas import Feed, Field

# Sort columns for arrival order. Deduplication keeps the first row per key in this order.
ARRIVAL_ORDER = ("batch_date", "line_id")


def is_header(feed: Feed) -> Column:
    return col(feed.key).eqNullSafe(feed.key)


def is_data_row(feed: Feed) -> Column:
    """Return a predicate matching data rows. A null key evaluates to null, which filters treat as false."""
    return col(feed.key) != feed.key


def _iter_validation_rules(feed: Feed) -> Iterator[tuple[str, str, Column]]:
    """Yield (violation, column name, failure condition) for each rule, in evaluation order."""
    fields = feed.table.fields
    for field in fields:
        raw_value = col(field.name)
        if field.kind == "timestamp":
            yield "time_syntax", field.name, ~matches_timestamp_format(raw_value)
            yield "time_range", field.name, raw_value.isNotNull() & parse_timestamp(
                raw_value
            ).isNull()
        elif field.kind == "decimal":
            yield "number_syntax", field.name, ~is_plain_decimal(raw_value)
    for field in fields[1:]:
        if field.required:
            yield "not_null", field.name, isnull(field.name)
    # Sort by required length so QR codes are checked before IDs.
    for field in sorted(
        (field for field in fields if field.length), key=lambda field: field.length
    ):
        yield "length", field.name, length(field.name) != field.length


def first_violation(feed: Feed) -> Column:
    """Return a staged row's first violation as a (violation, column_name, bad_value) struct, or null if it has none."""

    def build_violation(violation: str, column: str) -> Column:
        return expr(
            f"struct('{violation}' AS violation, '{column}' AS column_name, {column} AS bad_value)"
        )

    case_expr = when(
        isnotnull("malformed_line"), build_violation("line_syntax", "malformed_line")
    )
    case_expr = case_expr.when(isnull(feed.key) | is_header(feed), None)
    for violation, column, is_violated in _iter_validation_rules(feed):
        case_expr = case_expr.when(is_violated, build_violation(violation, column))
    return case_expr


def typed_columns(feed: Feed) -> list[Column]:
    """Cast the feed's columns to their declared types. Use only on validated rows, as the casts are too permissive."""

    def cast_field(field: Field) -> Column:
        value = col(field.name).try_cast(field.data_type)
        return (zero_as_null(value) if field.zero_is_missing else value).alias(
            field.name
        )

    return [cast_field(field) for field in feed.table.fields]


def get_valid_rows(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return valid rows from all deliveries, cast to their declared types, with the `ARRIVAL_ORDER` columns."""
    return staged.filter(is_data_row(feed) & first_violation(feed).isNull()).select(
        *ARRIVAL_ORDER, *typed_columns(feed)
    )


def find_violations(staged: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the first violation for each faulty row across the feeds."""
    feed_violations = [
        df.select(
            lit(feed.name).alias("feed"),
            "line_id",
            first_violation(feed).alias("fault"),
        )
        for feed, df in staged.items()
    ]
    return (
        union_by_name(*feed_violations)
        .filter(isnotnull("fault"))
        .select("feed", "line_id", "fault.*")
    )


def summarise_validation(staged: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row per delivery with its row counts, acceptance status and first violation by line, if any."""
    checked_feeds = [
        df.select(
            lit(feed.name).alias("feed"),
            *ARRIVAL_ORDER,
            is_header(feed).alias("header"),
            isnull(feed.key).alias("keyless"),
            first_violation(feed).alias("fault"),
        )
        for feed, df in staged.items()
    ]
    # Pre-aggregating by rule needs only numeric buffers, so Spark uses hash aggregation instead of sort aggregation.
    by_rule = (
        union_by_name(*checked_feeds)
        .groupBy("feed", "batch_date", "fault.violation", "fault.column_name")
        .agg(
            count("*").alias("n_rows"),
            count_if("header").alias("n_headers"),
            count_if("keyless").alias("n_keyless"),
            count("fault").alias("n_faulty"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    by_delivery = by_rule.groupBy("feed", "batch_date").agg(
        *(
            F.sum(column).alias(column)
            for column in ("n_rows", "n_headers", "n_keyless", "n_faulty")
        ),
        (F.sum("n_faulty") == 0).alias("accepted"),
        F.min(
            when(
                col("n_faulty") > 0, struct("first_line_id", "violation", "column_name")
            )
        ).alias("first"),
    )
    return by_delivery.select("*", "first.*").drop("first")
