"""Data profiling of the raw feeds before validation. String comparisons are exact."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    row_number,
    struct,
    when,
)

from kerbside.functions.amounts import total
from kerbside.functions.parsing import is_plain_decimal, parse_field, zero_as_null
from kerbside.operators.frames import create_local_dataframe, union_by_name
from kerbside.operators.quantiles import (
    mean_value,
    quartiles,
    rank_distinct_values,
    sample_stddev,
)
from kerbside.operators.sizing import materialise_if_large
from kerbside.plans.ingest.staging import with_common_column_names
from kerbside.plans.ingest.validation import ARRIVAL_ORDER, is_data_row, is_header
from kerbside.schemas import ID_LENGTH, QR_CODE_LENGTH, Feed, Field

_COLUMN_KEY = ["feed", "column_name"]


def _unpivot_columns(df: DataFrame, feed: Feed, columns: list[str]) -> DataFrame:
    """Drop header rows and unpivot `columns` to long format."""
    records = df.filter(~is_header(feed)).withColumn("feed", lit(feed.name))
    return records.unpivot(["feed", "batch_date"], columns, "column_name", "value")


def _value_counts(
    staged_feeds: Mapping[Feed, DataFrame],
    value_fn: Callable[[str], Column] = col,
    field_filter: Callable[[Field], bool] = lambda field: True,
) -> DataFrame:
    """Count occurrences (`n`) of each `value_fn` result, including null, in the columns matching `field_filter`.

    Every selected column gets at least one row, even if its feed is empty.
    """
    columns_by_feed = {
        feed: [field.name for field in feed.table.fields if field_filter(field)]
        for feed in staged_feeds
    }
    unpivoted_df = union_by_name(
        *(
            _unpivot_columns(df, feed, columns_by_feed[feed])
            for feed, df in staged_feeds.items()
        )
    )
    counts = unpivoted_df.groupBy(*_COLUMN_KEY, value_fn("value").alias("value")).agg(
        count("*").alias("n")
    )
    placeholder_rows = [
        {"feed": feed.name, "column_name": name, "n": 0}
        for feed, names in columns_by_feed.items()
        for name in names
    ]
    return union_by_name(
        counts,
        create_local_dataframe(
            unpivoted_df.sparkSession,
            placeholder_rows,
            "feed string, column_name string, n bigint",
        ),
    )


def _count_rows_where(condition: Column) -> Column:
    return total(when(condition, col("n")))


def profile_columns(staged_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return row, non-null, empty and distinct counts for every column of every feed."""
    return (
        _value_counts(staged_feeds)
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum("n").alias("n_rows"),
            _count_rows_where(isnotnull("value")).alias("n_non_null"),
            _count_rows_where(col("value") == "").alias("n_empty"),
            count("value").alias("n_distinct"),
        )
    )


def get_most_frequent_values(staged_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the most frequent non-null value in every column of every feed, breaking ties by smallest value."""
    mode = F.min(
        when(isnotnull("value"), struct((-col("n")).alias("negated"), "value"))
    )
    return (
        _value_counts(staged_feeds)
        .groupBy(*_COLUMN_KEY)
        .agg(
            _count_rows_where(isnotnull("value")).alias("n"),
            count("value").alias("n_distinct"),
            mode["value"].alias("top_value"),
            coalesce(-mode["negated"], lit(0)).alias("top_count"),
        )
    )


def profile_id_lengths(staged_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the length distribution and violation count for every column with a length rule."""
    length_counts = materialise_if_large(
        _value_counts(staged_feeds, length, lambda field: field.length is not None)
    )
    expected_length = when(col("column_name") == "qr_code", QR_CODE_LENGTH).otherwise(
        ID_LENGTH
    )
    return (
        rank_distinct_values(length_counts, _COLUMN_KEY, "value", weight="n")
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.max("n_total").alias("n"),
            mean_value().alias("mean"),
            sample_stddev("value").alias("std"),
            F.min("value").alias("min_length"),
            *quartiles("value"),
            F.max("value").alias("max_length"),
            total(when(col("value") != expected_length, col("n_at"))).alias("n_wrong"),
        )
    )


def get_first_records(
    staged_feeds: Mapping[Feed, DataFrame], limit: int = 5
) -> DataFrame:
    """Return the first `limit` records of each feed in arrival order."""
    previews = [
        with_common_column_names(
            df.filter(~is_header(feed)).orderBy(*ARRIVAL_ORDER).limit(limit), feed
        )
        for feed, df in staged_feeds.items()
    ]
    row_no = (
        row_number()
        .over(Window.partitionBy("feed").orderBy(*ARRIVAL_ORDER))
        .alias("row_no")
    )
    return union_by_name(*previews).select(
        "feed", row_no, "line_id", "record_id", "vehicle_id", "time_from", "time_to"
    )


def deduplicate_keep_first(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate by key, keeping the first row to arrive unchanged. `n_copies` is the row count for the key."""
    first_row = F.min(struct(*ARRIVAL_ORDER, *feed.columns[1:])).alias("first")
    deduplicated_df = (
        staged_df.filter(is_data_row(feed))
        .groupBy(feed.key)
        .agg(first_row, count("*").alias("n_copies"))
    )
    return deduplicated_df.select("*", "first.*").select(
        feed.key, "line_id", "batch_date", *feed.columns[1:], "n_copies"
    )


def parse_leniently(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse all data rows, converting unparseable values to null and counting them in `n_unreadable`."""
    parse_exprs = {
        field.name: parse_field(field)
        for field in feed.table.fields
        if field.kind != "text"
    }
    n_non_null = sum(isnotnull(name).cast("int") for name in parse_exprs)
    parsed_df = staged_df.filter(is_data_row(feed)).withColumns(
        {**parse_exprs, "n_given": n_non_null}
    )
    output_cols = [
        (
            zero_as_null(col(field.name)).alias(field.name)
            if field.zero_is_missing
            else field.name
        )
        for field in feed.table.fields
    ]
    return parsed_df.select(
        "line_id", *output_cols, (col("n_given") - n_non_null).alias("n_unreadable")
    )


def infer_column_types(split_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Infer the narrowest type (`empty`, `integer`, `decimal` or `text`) that fits each column of each file."""
    unpivoted_df = union_by_name(
        *(
            _unpivot_columns(df.filter(isnull("malformed_line")), feed, feed.columns)
            for feed, df in split_feeds.items()
        )
    )
    value = col("value")
    counts = unpivoted_df.groupBy("feed", "batch_date", "column_name").agg(
        count("*").alias("n_rows"),
        count_if(value != "").alias("n_values"),
        count_if((value != "") & ~is_plain_decimal(value)).alias("n_not_numeric"),
        count_if(value.contains(".")).alias("n_with_point"),
    )
    inferred_type = (
        when(col("n_values") == 0, "empty")
        .when(col("n_not_numeric") > 0, "text")
        .when(col("n_with_point") > 0, "decimal")
        .otherwise("integer")
    )
    return counts.select(
        "feed",
        "batch_date",
        "column_name",
        "n_rows",
        "n_values",
        inferred_type.alias("inferred_type"),
        "n_not_numeric",
    )
