"""DataFrame size estimation for operators that treat small and large inputs differently.

Work is measured in *slices*, each of which fits comfortably in one task. Size estimates and samples affect only how
rows are partitioned across tasks, never the results.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    octet_length,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from kerbside.session import PARTITIONS_SETTING
from kerbside.sources.scratch import materialise

MIN_SLICE_ROWS_SETTING = "spark.kerbside.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 200_000

MAX_BROADCAST_BYTES_SETTING = "spark.kerbside.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 48 << 20

# Caps the number of hot keys and range boundaries, and therefore the data collected or broadcast for them.
MAX_SLICES = 32_768
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32

# The number of per-task sketches that one task merges, and the maximum number of merge groups.
SKETCHES_PER_MERGE = 256
MAX_MERGE_GROUPS = 4096

# Lower bound on the core count, since executors may still be starting up when a job is planned.
_FEWEST_CORES = 8

_SLICES_OF_A_LARGE_KEY = 16
_STORED_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 16
_STORED_BYTES_PER_TASK = 128 << 20


def min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per slice. Smaller inputs are never split."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the size limit for broadcasts that grow with the input data."""
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


def stored_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's source files. Sources of unknown size are treated as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Check whether a DataFrame fits in one slice, based on its source file sizes. Does not run a job."""
    return (
        stored_bytes(rows) <= min_slice_rows(rows.sparkSession) * _STORED_BYTES_PER_ROW
    )


def materialise_if_large(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame for reuse, unless it is already stored or small enough that recomputing is cheaper."""
    is_stored = rows._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    return rows if is_stored or is_small(rows) else materialise(rows)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a DataFrame fits the broadcast limit. Measures the rows, since small files can expand in memory."""
    limit = max_broadcast_bytes(rows.sparkSession)
    if stored_bytes(rows) > limit:
        return False
    row_bytes = lit(_BYTES_PER_FIELD * len(rows.columns))
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType) or not isinstance(
            field.dataType, AtomicType
        ):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return rows.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= limit


def merge_group(rows: DataFrame) -> Column:
    """Return a column that assigns partitions round-robin to groups whose sketches one task can merge."""
    spark = rows.sparkSession
    task_bytes = _STORED_BYTES_PER_TASK * min_slice_rows(spark) / DEFAULT_MIN_SLICE_ROWS
    n_tasks = max(
        stored_bytes(rows) / task_bytes, int(spark.conf.get(PARTITIONS_SETTING))
    )
    n_groups = min(int(n_tasks // SKETCHES_PER_MERGE) + 1, MAX_MERGE_GROUPS)
    return (spark_partition_id() % n_groups).alias("merge_group")


@dataclass(frozen=True)
class SkewSample:
    """A sample of about `SAMPLES_PER_SLICE` rows per slice, and a mapping from hot key hash to slice count."""

    rows: DataFrame
    hot_slices: dict[int, int]


def _sample_fraction(slice_rows: float) -> float:
    return min(1.0, SAMPLES_PER_SLICE / slice_rows)


def _estimate_key_sizes(
    rows: DataFrame, key_hash: Column, min_rows: int
) -> dict[int | None, float]:
    """Estimate row counts for the largest keys, with the grand total under None. Omits counts below `min_rows`."""
    fraction = _sample_fraction(min_rows)
    counts = (
        rows.sample(fraction, seed=0)
        .select(key_hash.alias("key"))
        .rollup("key")
        .count()
    )
    largest = (
        counts.filter(col("count") >= round(fraction * min_rows))
        .orderBy(desc("count"), "key")
        .limit(MAX_SLICES + 1)
    )
    return {key: count / fraction for key, count in largest.collect()}


def sample_hot_keys(rows: DataFrame, key_hash: Column) -> SkewSample | None:
    """Return a sample and the hot keys, identified by their non-null `key_hash`, or None if no key is hot.

    The input is sized at a few slices per shuffle partition. Splitting adds overhead, so a key that exceeds a slice
    is hot only if it would cause a straggler task (more than one core's share of the rows) or is large in absolute
    terms. A single pass over the keys estimates both the per-key and total row counts.
    """
    if is_small(rows):
        return None
    spark = rows.sparkSession
    min_rows = min_slice_rows(spark)
    key_sizes = _estimate_key_sizes(rows, key_hash, min_rows)
    n_rows = key_sizes.pop(None, 0)
    cores = max(spark.sparkContext.defaultParallelism, _FEWEST_CORES)
    partitions = max(int(spark.conf.get(PARTITIONS_SETTING)), cores)
    slice_rows = max(
        min_rows, n_rows / min(SLICES_PER_PARTITION * partitions, MAX_SLICES)
    )
    hot_threshold = max(
        slice_rows, min(n_rows / cores, _SLICES_OF_A_LARGE_KEY * min_rows)
    )
    # A hot key fills at least one slice, so there are at most MAX_SLICES of them and `key_sizes` includes them all.
    hot_slices = {
        key: ceil(size / slice_rows)
        for key, size in key_sizes.items()
        if size >= hot_threshold
    }
    return (
        SkewSample(rows.sample(_sample_fraction(slice_rows), seed=0), hot_slices)
        if hot_slices
        else None
    )
