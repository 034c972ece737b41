"""Parse raw CSV lines into string-typed staging tables, without trimming, casting or dropping any data."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, isnotnull, isnull, lit, when

from kerbside.functions.parsing import split_csv_line, unquote_csv_field
from kerbside.operators.frames import with_columns_no_pushdown, union_by_name
from kerbside.schemas import COORDINATES, FEEDS, Feed
from kerbside.session import map_concurrently
from kerbside.sources.warehouse import Transaction

MALFORMED_LINES = "malformed_lines"


def split_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's lines into its staging schema.

    Lines with invalid CSV or the wrong number of fields are preserved in `malformed_line`.
    """
    fields = split_csv_line(col("line"), len(feed.columns))
    parsed_lines = with_columns_no_pushdown(
        lines.filter(col("feed") == feed.name), fields=fields
    )
    return parsed_lines.select(
        "line_id",
        "batch_date",
        *(
            unquote_csv_field(get("fields", index)).alias(name)
            for index, name in enumerate(feed.columns)
        ),
        when(isnull("fields"), col("line")).alias("malformed_line"),
    )


def stage(tables: Transaction, lines: DataFrame, feed: Feed) -> DataFrame:
    """Overwrite a feed's staging table with its rows from `lines` and return the written table."""
    return tables.replace(feed.staging_name, split_lines(lines, feed))


def stage_feeds(tables: Transaction, lines: DataFrame) -> dict[Feed, DataFrame]:
    """Stage all feeds and append unparseable lines, with their feed and batch date, to `malformed_lines`."""
    staged = map_concurrently(tables.spark, partial(stage, tables, lines), FEEDS)
    all_lines = union_by_name(
        *(df.withColumn("feed", lit(feed.name)) for feed, df in staged.items())
    )
    malformed_lines = all_lines.select(
        "feed", "batch_date", "line_id", col("malformed_line").alias("line")
    )
    tables.append(MALFORMED_LINES, malformed_lines.filter(isnotnull("line")))
    return staged


def with_common_column_names(df: DataFrame, feed: Feed) -> DataFrame:
    """Rename the key and timestamp columns to `record_id`, `time_from` and `time_to`, and add a `feed` column."""
    renames = dict(
        zip([feed.key, *feed.times], ["record_id", "time_from", "time_to"], strict=True)
    )
    return df.withColumnsRenamed(renames).withColumn("feed", lit(feed.name))


def union_staging_tables(staged: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the three staging tables, filling missing columns with nulls."""
    return union_by_name(
        *(with_common_column_names(df, feed) for feed, df in staged.items())
    ).select(
        "line_id",
        "feed",
        "batch_date",
        isnotnull("malformed_line").alias("malformed"),
        "record_id",
        "vehicle_id",
        "qr_code",
        "time_from",
        "time_to",
        *COORDINATES,
        "gross_amount",
    )
