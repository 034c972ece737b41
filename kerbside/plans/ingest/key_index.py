"""Per-table key index that maps each stored key to its source delivery and line, bucketed by key.

Loads deduplicate against this narrow table instead of the full records, so only the incoming keys are shuffled.
New keys are appended in the same commit as their rows. The index is created once a table is too large for one task.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kerbside.operators.frames import union_by_name
from kerbside.operators.ranking import first_per_key
from kerbside.operators.sizing import is_small
from kerbside.plans.ingest.validation import ARRIVAL_ORDER
from kerbside.schemas import Feed
from kerbside.sources.warehouse import Snapshot, Transaction


def index_table_name(feed: Feed) -> str:
    return f"{feed.table.name}_keys"


def init_key_index(tables: Transaction, feed: Feed, stored: DataFrame) -> None:
    """Index the existing keys in a feed's table. Their source lines are no longer known, so `line_id` is null."""
    loaded_on = (
        col("loaded_on") if "loaded_on" in stored.columns else lit(None).cast("date")
    )
    entries = stored.select(
        feed.key,
        loaded_on.alias("loaded_on"),
        lit(None).cast("bigint").alias("line_id"),
    )
    tables.replace(index_table_name(feed), entries, bucketed_by=feed.key)


def to_index_entries(staged: DataFrame, feed: Feed) -> DataFrame:
    """Project staged rows to the key index schema."""
    return staged.select(feed.key, col("batch_date").alias("loaded_on"), "line_id")


def register_new_keys(
    tables: Transaction, feed: Feed, valid_rows: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the first valid staged row for each key not in `stored`, and add the keys to the index if there is one.

    The caller must append the returned rows to the feed's table.
    """
    index_table = index_table_name(feed)
    if not tables.has(index_table) and not is_small(stored):
        init_key_index(tables, feed, stored)
    existing = (
        tables.matching(index_table, valid_rows) if tables.has(index_table) else stored
    )
    new_rows = first_per_key(valid_rows, [feed.key], ARRIVAL_ORDER).join(
        existing.select(feed.key), feed.key, "left_anti"
    )
    if not tables.has(index_table):
        return new_rows
    new_entries = tables.append(index_table, to_index_entries(new_rows, feed))
    # Empty buckets write no files, so no files means no new keys and the shuffle of full rows can be skipped.
    return new_rows if new_entries.inputFiles() else new_rows.limit(0)


def read_index_entries(tables: Snapshot, feeds: Iterable[Feed]) -> DataFrame:
    """Return the union of the given feeds' key indexes."""
    indexes = (
        tables.read(index_table_name(feed)).select(
            lit(feed.name), feed.key, "loaded_on", "line_id"
        )
        for feed in feeds
    )
    return union_by_name(
        *(
            entries.toDF("feed", "record_id", "loaded_on", "line_id")
            for entries in indexes
        )
    )
