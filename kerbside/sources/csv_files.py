"""Read and write CSV delivery files.

A feed's folder contains one subfolder per delivery, named `batch_date=YYYY-MM-DD`. Each contains the day's file,
either whole or split into consecutive part files named `part-00000...`, `part-00001...` and so on. Files are read
as raw lines with the `csv_lines` schema and parsed into fields later.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    substring_index,
    zeroifnull,
)

from kerbside.functions.times import date_literal
from kerbside.operators.frames import create_local_dataframe
from kerbside.schemas import CSV_LINES_SCHEMA, FEEDS, Feed
from kerbside.sources.folders import Folder

log = logging.getLogger(__name__)

_MAX_PART_BYTES = 1 << 40

# The lower 33 bits of `monotonically_increasing_id` hold the row index within a task.
_ROW_IN_TASK_MASK = (1 << 33) - 1


def feed_folder(landing_path: str, feed: Feed) -> str:
    """Return the path of a feed's folder within the landing folder."""
    return f"{landing_path}/feed={feed.name}"


def is_single_file(source: str) -> bool:
    """Return whether `source` is a single file overwritten by each delivery, rather than a folder of deliveries."""
    return source.endswith((".csv", ".csv.gz", ".csv.bz2"))


def _with_file_metadata(
    text_df: DataFrame, feed: Feed, batch_date: Column
) -> DataFrame:
    """Tag each line with its feed, batch date, source file name and block offset."""
    return text_df.select(
        lit(feed.name).alias("feed"),
        batch_date.alias("batch_date"),
        col("value").alias("line"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
    )


def read_delivery_stream(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Stream the lines that land in a feed's folder. Apply `assign_line_ids` to each micro-batch.

    The batch date is parsed from the path because Spark cannot infer a partition column while the folder is empty.
    """
    text_df = spark.readStream.text(
        f"{folder}/batch_date=*", lineSep="\n", recursiveFileLookup=True
    )
    batch_date = substring_index(
        substring_index("_metadata.file_path", "batch_date=", -1), "/", 1
    )
    return _with_file_metadata(text_df, feed, batch_date.cast("date"))


def assign_line_ids(lines_df: DataFrame) -> DataFrame:
    """Assign freshly scanned lines a `line_id` that orders them within their delivery, without a shuffle.

    Each task numbers its lines starting from their block's byte offset. A task reads at most one block's worth of
    bytes, so its line count is less than the gap between block offsets. The IDs are not line numbers.
    """
    part_number = zeroifnull(
        regexp_extract("file_name", r"^part-([0-9]+)", 1).try_cast("bigint")
    )
    row_in_task = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK) + 1
    line_id = part_number * _MAX_PART_BYTES + col("block_start") + row_in_task
    return lines_df.select(line_id.alias("line_id"), "batch_date", "feed", "line")


def read_deliveries(
    spark: SparkSession, folder: str, feed: Feed, date_filter: Column | None = None
) -> DataFrame:
    """Read the lines in a feed's folder, pruning `batch_date` partitions that do not match `date_filter`."""
    if not Folder(spark, folder).matches("batch_date=*/[^._]*"):
        log.warning("The %s feed has no deliveries under %s", feed.name, folder)
        return create_local_dataframe(spark, [], CSV_LINES_SCHEMA)
    text_df = spark.read.schema("value string, batch_date date").text(
        folder, lineSep="\n"
    )
    lines_df = _with_file_metadata(text_df, feed, col("batch_date"))
    return assign_line_ids(
        lines_df if date_filter is None else lines_df.filter(date_filter)
    )


def read_single_file(
    spark: SparkSession, path: str, feed: Feed, batch_date: date, date_filter: Column
) -> DataFrame:
    """Read one file as the delivery for `batch_date`. The result is empty if that date does not match `date_filter`."""
    return assign_line_ids(
        _with_file_metadata(
            spark.read.text(path, lineSep="\n"), feed, date_literal(batch_date)
        ).filter(date_filter)
    )


def write_deliveries(lines_df: DataFrame, landing_path: str) -> None:
    """Append `csv_lines` rows to a landing folder as delivery files, splitting large deliveries into part files."""
    sort_columns = ["feed", "batch_date", "line_id"]
    known_feeds_df = lines_df.filter(col("feed").isin([feed.name for feed in FEEDS]))
    sorted_df = (
        known_feeds_df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("line", "feed", "batch_date")
    )
    sorted_df.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
        "feed", "batch_date"
    ).text(landing_path)
