"""Read the fleet's input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside.operators.frames import union_by_name
from kerbside.schemas import (
    CSV_LINES,
    CSV_LINES_SCHEMA,
    DEPLOYMENTS,
    FEEDS,
    PICKUPS,
    QR_CODES,
    REQUEST_LOG,
    REQUESTS_SCHEMA,
    RIDES,
    Feed,
    Table,
)
from kerbside.sources.csv_files import feed_folder, read_deliveries
from kerbside.sources.folders import Folder
from kerbside.sources.warehouse import MissingTable, Snapshot, Transaction, Warehouse

_TARGETS_METADATA_KEY = "targets"


def get_target_table(snapshot: Snapshot, name: str) -> str:
    """Resolve a default table name to the table that its feed was last loaded into."""
    return snapshot.notes.get(_TARGETS_METADATA_KEY, {}).get(name, name)


def record_target_table(transaction: Transaction, feed: Feed) -> None:
    """Record a feed's target table. If it changes, derived tables are fully rebuilt on their next refresh."""
    default_name = next(
        default_feed.table.name
        for default_feed in FEEDS
        if default_feed.name == feed.name
    )
    if get_target_table(transaction, default_name) != feed.table.name:
        transaction.notes.setdefault(_TARGETS_METADATA_KEY, {})[
            default_name
        ] = feed.table.name
        transaction.bookmarks.clear()


class FleetTables:
    """A reader for a folder of tables on any Hadoop file system.

    The folder is either a `Warehouse` root, read as of its latest commit, or contains each table as
    `<name>.parquet` (a file or a folder). Tables missing from the warehouse also fall back to that path.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = Folder(spark, self.folder)
        self._committed = Warehouse(spark, self.folder).snapshot()

    def paths(self, name: str) -> list[str]:
        """Return a table's data paths. Raises MissingTable if the table does not exist."""
        if self._committed.has(target := get_target_table(self._committed, name)):
            return self._committed.folders(target)
        if not self._files.has(f"{name}.parquet"):
            raise MissingTable(f"{self.folder} has no table {name}.")
        return [f"{self._files.full_path}/{name}.parquet"]

    def stored(self, table: Table) -> DataFrame:
        """Read a table's validated historical records."""
        return self._read(table.name, table.schema)

    def as_found(self, table: Table) -> DataFrame:
        """Read a table with the schema inferred from its files, ignoring the declared schema."""
        return self.spark.read.parquet(*self.paths(table.name))

    def staged(self, feed: Feed) -> DataFrame:
        """Read a feed's staging table: records parsed into string columns but not yet validated."""
        return self._read(feed.staging_name, feed.staging_schema)

    @property
    def staged_feeds(self) -> dict[Feed, DataFrame]:
        return {feed: self.staged(feed) for feed in FEEDS}

    @property
    def stored_feeds(self) -> dict[Feed, DataFrame]:
        return {feed: self.stored(feed.table) for feed in FEEDS}

    @property
    def rides(self) -> DataFrame:
        return self.stored(RIDES)

    @property
    def deployments(self) -> DataFrame:
        return self.stored(DEPLOYMENTS)

    @property
    def pickups(self) -> DataFrame:
        return self.stored(PICKUPS)

    @property
    def qr_codes(self) -> DataFrame:
        return self.stored(QR_CODES)

    @property
    def csv_lines(self) -> DataFrame:
        """Raw, unstaged CSV data with one row per line, read from the `csv_lines` landing folder or table."""
        landing_path = f"{self.folder}/{CSV_LINES}"
        if self._files.matches(f"{CSV_LINES}/feed=*"):
            return union_by_name(
                *(
                    read_deliveries(self.spark, feed_folder(landing_path, feed), feed)
                    for feed in FEEDS
                )
            )
        return self._read(CSV_LINES, CSV_LINES_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        """The request log for both endpoints. Delivery is at-least-once, so it may contain duplicates."""
        return self._read(REQUEST_LOG, REQUESTS_SCHEMA)

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*self.paths(name))
