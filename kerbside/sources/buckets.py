"""Bucketed Parquet folders that can be joined on the bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog, so folders are registered as external tables while in use.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hash-partitions rows into `count` buckets by the `key` column."""

    key: str
    count: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` to a new folder with at most one file per bucket."""
        writer = (
            df.repartition(self.count, self.key)
            .write.bucketBy(self.count, self.key)
            .sortBy(self.key)
        )
        with _temporary_catalog_table(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=path)

    @contextmanager
    def matching(
        self, paths: Sequence[str], schema: StructType, lookup_df: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield the rows in the bucketed folders whose key is in `lookup_df`. Only valid inside the `with` block.

        Only the lookup keys are shuffled, forming the build side of a hash join. The stored rows are the streamed side.
        """
        spark = lookup_df.sparkSession
        partition_specs = (
            f"PARTITION (part = {index}) LOCATION {_quote_sql_string(path)}"
            for index, path in enumerate(paths)
        )
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"""
                CREATE TABLE {table_name} ({schema.toNullable().toDDL()}, part int) USING parquet PARTITIONED BY (part)
                CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION {_quote_sql_string(paths[0].rpartition("/")[0])}"""
            )
            spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
            keys_df = (
                lookup_df.select(self.key).distinct().repartition(self.count, self.key)
            )
            yield spark.table(table_name).drop("part").join(
                keys_df.hint("shuffle_hash"), self.key, "left_semi"
            )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"kerbside_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
