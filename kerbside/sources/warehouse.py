"""Parquet tables with atomic multi-table commits.

Every change is written to a new, immutable folder. A versioned JSON manifest under `_commits` lists the folders
that make up each table, so publishing a manifest updates all tables atomically. Folders left by a job that fails
before committing are invisible to readers. A warehouse supports one writer at a time and any number of readers.

    with warehouse.transaction() as transaction:
        transaction.append("rides", new_rides_df)
        transaction.append("duplicate_log", duplicates_df)
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from kerbside.operators.frames import union_by_name
from kerbside.operators.ranking import first_per_key
from kerbside.operators.sizing import stored_bytes
from kerbside.session import session_settings
from kerbside.sources.buckets import BucketSpec
from kerbside.sources.folders import Folder
from kerbside.sources.scratch import materialise, new_scratch_folder

# An upsert writes only the changed rows, as a merge-on-read patch. Above MAX_PATCHES, patches are compacted into
# one, or into the base table once they reach MAX_PATCHED_FRACTION of its row count.
MAX_PATCHES = 8
MAX_PATCHED_FRACTION = 0.25

# A bucketed table gets one bucket per core, or more if its source exceeds this many bytes per bucket.
BYTES_PER_BUCKET = 1 << 30
MAX_BUCKETS = 65_536

# Spark's default timestamp encoding has no min/max statistics, which prevents data skipping on time filters.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
_FOLDER_NAME_PATTERN = re.compile(r"(?P<version>[0-9]{10})-[0-9a-f]{32}")
_PATCH_FIELDS = [
    StructField("_patch", IntegerType()),
    StructField("_removed", BooleanType()),
]


def _get_latest_patch_rows(
    patches_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    return first_per_key(patches_df, key_columns, [desc("_patch"), "_removed"])


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"


class MissingTable(LookupError):
    """Raised when a required table does not exist."""


class Warehouse:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, str(root)).full_path
        self.commits = Folder(spark, f"{self.root}/_commits")

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Warehouse":
        """Return a new, empty warehouse in shared scratch storage."""
        return cls(spark, new_scratch_folder(spark, prefix))

    def latest_version(self) -> int:
        """Return the latest commit version. Versions are contiguous, so exponential search finds it in O(log n)."""

        def is_missing(version: int) -> bool:
            return not self.commits.has(_commit_filename(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def snapshot(self) -> "Snapshot":
        return Snapshot(self)

    def transaction(self) -> "Transaction":
        return Transaction(self)

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites or failed commits. They can be deleted once no reader is using them."""
        snapshot = self.snapshot()
        referenced_paths = {
            path for table in snapshot.names for path in snapshot.folders(table)
        }
        return [
            path
            for table in Folder(self.spark, self.root).names()
            for name in Folder(self.spark, f"{self.root}/{table}").names()
            if (name_match := _FOLDER_NAME_PATTERN.fullmatch(name))
            and int(name_match["version"]) <= snapshot.version
            if (path := f"{self.root}/{table}/{name}") not in referenced_paths
        ]


class Snapshot:
    """A consistent view of all tables as of the latest commit.

    `notes` holds small JSON metadata values committed with the tables. `bookmarks` maps each derived table to the
    last source version it has processed.
    """

    def __init__(self, warehouse: Warehouse):
        self.version = warehouse.latest_version()
        manifest = (
            json.loads(warehouse.commits.read_text(_commit_filename(self.version)))
            if self.version
            else {}
        )
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self.notes: dict = manifest.get("notes", {})
        self.bookmarks: dict[str, int] = manifest.get("bookmarks", {})
        self._tables: dict = manifest.get("tables", {})

    @property
    def names(self) -> list[str]:
        return list(self._tables)

    def has(self, table: str) -> bool:
        return table in self._tables

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def folders(self, table: str) -> list[str]:
        """Return the paths of a table's base and patch folders."""
        entry = self._entry(table)
        return [
            self._resolve(path)
            for path in (*(part["path"] for part in entry["parts"]), *entry["patches"])
        ]

    def read(self, table: str) -> DataFrame:
        entry = self._entry(table)
        base_df = self.added_after(table, 0)
        if not entry["patches"]:
            return base_df
        patches_df = self._patches(table)
        unchanged_df = base_df.join(
            patches_df.select(*entry["key"]), entry["key"], "left_anti"
        )
        return union_by_name(
            unchanged_df,
            _get_latest_patch_rows(patches_df, entry["key"]).filter(~col("_removed")),
        ).select(*base_df.columns)

    def added_after(self, table: str, version: int) -> DataFrame:
        """Return the rows appended after `version`, or all rows if the table has been overwritten since."""
        parts = self._entry(table)["parts"]
        return self._scan(
            self.schema(table),
            [part["path"] for part in parts if part["version"] > version],
        )

    def added_until(self, table: str, version: int) -> DataFrame:
        """Return the rows of an append-only table added at or before `version`."""
        parts = self._entry(table)["parts"]
        return self._scan(
            self.schema(table),
            [part["path"] for part in parts if part["version"] <= version],
        )

    def buckets(self, table: str) -> BucketSpec | None:
        bucket_config = self._entry(table).get("buckets")
        return BucketSpec(**bucket_config) if bucket_config else None

    def matching(self, table: str, lookup_df: DataFrame) -> DataFrame:
        """Return the rows of a bucketed table whose key is in `lookup_df`, without shuffling the table."""
        with self.buckets(table).matching(
            self.folders(table), self.schema(table), lookup_df
        ) as matched_df:
            return materialise(matched_df)

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for table in self._tables:
            self.read(table).createOrReplaceTempView(table)

    def _entry(self, table: str) -> dict:
        if not self.has(table):
            raise MissingTable(
                f"The warehouse has no table {table}; it has {', '.join(self.names) or 'none'}."
            )
        return self._tables[table]

    def _patches(self, table: str) -> DataFrame:
        return self._scan(
            StructType([*self.schema(table), *_PATCH_FIELDS]),
            self._entry(table)["patches"],
        )

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._resolve, paths))

    def _resolve(self, path: str) -> str:
        """Resolve a manifest path. Internal paths are relative to the root so the warehouse can be moved or copied."""
        return self._warehouse.root + path[1:] if path.startswith("./") else path


class Transaction(Snapshot):
    """A pending commit. It can read its own writes, which are invisible to other readers until committed.

    As a context manager, it commits on exit unless the block raises. Committing raises FileExistsError if another
    writer has committed since the transaction started.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.version += 1
        self._settings = session_settings(self.spark, WRITE_SETTINGS)

    def __enter__(self) -> "Transaction":
        self._settings.__enter__()
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._settings.__exit__(None, None, None)
        if error is None:
            manifest = {
                "version": self.version,
                "tables": self._tables,
                "notes": self.notes,
                "bookmarks": self.bookmarks,
            }
            self._warehouse.commits.publish_text(
                _commit_filename(self.version), json.dumps(manifest)
            )

    def create(
        self, table: str, schema: StructType, source_paths: Sequence[str] = ()
    ) -> None:
        """Create or replace a table, either empty or as a shallow clone of the Parquet data at `source_paths`.

        The clone references the source files and never modifies them. Columns missing from them are read as null.
        """
        parts = [{"path": path, "version": self.version} for path in source_paths]
        self._tables[table] = {
            "schema": schema.jsonValue(),
            "parts": parts,
            "key": [],
            "patches": [],
        }

    def add_columns(self, table: str, fields: Sequence[StructField]) -> None:
        """Add any missing `fields` to a table's schema. The new columns are null for existing rows."""
        schema = self.schema(table)
        missing_fields = [field for field in fields if field.name not in schema.names]
        self._tables[table]["schema"] = StructType(
            [*schema, *missing_fields]
        ).jsonValue()

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed. Returns the written rows, read back from storage."""
        if not self.has(table):
            self.create(table, df.schema)
        if self._tables[table]["patches"]:
            raise ValueError(f"{table} is kept by key; use upsert")
        self._require_columns(table, df)
        path = self._write(table, df)
        self._tables[table]["parts"].append({"path": path, "version": self.version})
        return self._scan(self.schema(table), [path])

    def replace(
        self, table: str, df: DataFrame, bucketed_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with `df`, which may be derived from the same table. Returns the written rows."""
        self.create(table, df.schema)
        if bucketed_by:
            num_buckets = max(
                self.spark.sparkContext.defaultParallelism,
                stored_bytes(df) // BYTES_PER_BUCKET,
            )
            self._tables[table]["buckets"] = {
                "key": bucketed_by,
                "count": min(num_buckets, MAX_BUCKETS),
            }
        return self.append(table, df)

    def replace_after(self, table: str, version: int, df: DataFrame) -> None:
        """Overwrite the rows added after `version`, leaving earlier folders unchanged."""
        entry = self._entry(table)
        entry["parts"] = [part for part in entry["parts"] if part["version"] <= version]
        self.append(table, df)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert rows by their unique, non-null key, and delete the keys in `removed` that are not in `df`."""
        if not self.has(table):
            self.create(table, df.schema)
        entry = self._entry(table)
        entry["key"] = list(key_columns)
        if not self.folders(table):
            self.append(table, df)
            return
        self._require_columns(table, df)
        patch_df = df.withColumn("_removed", lit(False))
        if removed is not None:
            patch_df = union_by_name(
                patch_df, removed.select(*key_columns, lit(True).alias("_removed"))
            )
        entry["patches"].append(
            self._write(
                table, patch_df.withColumn("_patch", lit(len(entry["patches"])))
            )
        )
        if len(entry["patches"]) > MAX_PATCHES:
            self._merge_patches(table)

    def compact(self, table: str) -> None:
        """Compact a table into as few folders as possible. Appended parts are not merged across a bookmark."""
        entry = self._entry(table)
        if bucket_spec := self.buckets(table):
            self.replace(table, self.read(table), bucketed_by=bucket_spec.key)
        elif entry["patches"]:
            entry.update(
                parts=[
                    {
                        "path": self._write(table, self.read(table)),
                        "version": self.version,
                    }
                ],
                patches=[],
            )
        else:
            bookmark_versions = sorted(self.bookmarks.values())
            part_groups = groupby(
                entry["parts"],
                key=lambda part: bisect_left(bookmark_versions, part["version"]),
            )
            entry["parts"] = [
                self._merged(table, list(parts)) for _, parts in part_groups
            ]

    def drop_all(self) -> None:
        """Drop all tables, notes and bookmarks from the manifest without deleting any data files."""
        self._tables.clear()
        self.notes.clear()
        self.bookmarks.clear()

    def _merged(self, table: str, parts: list[dict]) -> dict:
        df = self._scan(self.schema(table), [part["path"] for part in parts])
        return {"path": self._write(table, df), "version": parts[-1]["version"]}

    def _merge_patches(self, table: str) -> None:
        entry = self._entry(table)
        patches_df = self._patches(table)
        if (
            patches_df.count()
            >= MAX_PATCHED_FRACTION * self.added_after(table, 0).count()
        ):
            self.compact(table)
        else:
            entry["patches"] = [
                self._write(
                    table,
                    _get_latest_patch_rows(patches_df, entry["key"]).withColumn(
                        "_patch", lit(0)
                    ),
                )
            ]

    def _write(self, table: str, df: DataFrame) -> str:
        """Write `df` to a new folder. Files are sorted by the table's key, if any, so filters can skip most pages."""
        key_columns = self._entry(table)["key"]
        path = f"./{table}/{self.version:010d}-{uuid.uuid4().hex}"
        if bucket_spec := self.buckets(table):
            bucket_spec.write(df, self._resolve(path))
        else:
            (
                df.sortWithinPartitions(*key_columns) if key_columns else df
            ).write.parquet(self._resolve(path))
        return path

    def _require_columns(self, table: str, df: DataFrame) -> None:
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in self.schema(table)
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{table} holds {expected_dtypes}, but the rows have {dict(df.dtypes)}"
            )
