"""The landing directory that streaming jobs use as their file source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from kerbside.operators.frames import union_by_name
from kerbside.schemas import CSV_LINES, FEEDS, REQUEST_LOG, REQUESTS_SCHEMA, Feed
from kerbside.sources.csv_files import (
    feed_folder,
    read_delivery_stream,
    write_deliveries,
)
from kerbside.sources.folders import Folder


class Inbox:
    """A landing directory with one subdirectory per table. Producers add Parquet files, or CSV files for `csv_lines`.

    Each file must appear atomically, and all files of a delivery together, for example by being moved into place.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def deliver(self, table: str, df: DataFrame) -> None:
        """Append rows to the table's directory as new files."""
        if table == CSV_LINES:
            write_deliveries(df, f"{self.folder}/{table}")
        else:
            df.write.mode("append").parquet(f"{self.folder}/{table}")

    def records(self, feed: Feed) -> DataFrame:
        """Return a stream of the feed's validated records."""
        return self._watch(feed.table.name, feed.table.schema)

    def tagged_records(self, *feeds: Feed) -> DataFrame:
        """Union the `records` streams of several feeds, adding a `feed` column for use with `filter_by_feed`."""
        return union_by_name(
            *(self.records(feed).withColumn("feed", lit(feed.name)) for feed in feeds)
        )

    def staged(self, feed: Feed) -> DataFrame:
        """Return a stream of the feed's raw, unvalidated staging rows."""
        return self._watch(feed.staging_name, feed.staging_schema)

    def requests(self) -> DataFrame:
        return self._watch(REQUEST_LOG, REQUESTS_SCHEMA)

    def csv_lines(self) -> DataFrame:
        """Return a stream of the CSV lines of all feeds, before line IDs are assigned."""
        landing_dir = f"{self.folder}/{CSV_LINES}"
        return union_by_name(
            *(
                read_delivery_stream(self.spark, feed_folder(landing_dir, feed), feed)
                for feed in FEEDS
            )
        )

    def _watch(self, table: str, schema: StructType | str) -> DataFrame:
        folder = Folder(self.spark, f"{self.folder}/{table}")
        folder.create()
        return self.spark.readStream.schema(schema).parquet(folder.path)


def filter_by_feed(tagged_df: DataFrame, feed: Feed) -> DataFrame:
    """Select one feed's rows and columns from the output of `tagged_records`."""
    return tagged_df.filter(col("feed") == feed.name).select(*feed.columns)
