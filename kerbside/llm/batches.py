"""Helpers for running NumPy over text columns in slices that limit memory use per task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from kerbside.session import add_library_to_worker_path

SLICE_BYTES = 1 << 20

# Spark's default Arrow batches are up to eight times as large, and a task holds several off-heap copies of a batch.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def _configure_session(spark: SparkSession) -> None:
    """Make the library importable on workers, and cap the Arrow batch size unless it is already configured."""
    add_library_to_worker_path(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most `slice_bytes` plus one text. Nulls become empty strings."""
    texts = texts.fill_null("") if texts.null_count else texts
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)]):
        yield texts.slice(start, stop - start)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as an Arrow UDF."""

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    _configure_session(SparkSession.active())
    return arrow_udf(apply_to_batch, from_arrow_type(return_type))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies `func` to slices of a text column. Invalid UTF-8 is replaced with U+FFFD."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, slice_bytes)]
        )

    udf = make_arrow_udf(apply_to_slices, return_type)
    return lambda text: udf(make_valid_utf8(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's record batches through a generator function."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def struct_array(kind: pa.StructType, **fields) -> pa.StructArray:
    """Build a struct array of type `kind` from one sequence of values per field."""
    return pa.StructArray.from_arrays(
        [pa.array(fields[field.name], field.type) for field in kind], fields=list(kind)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment `values[offsets[i]:offsets[i + 1]]`. Segments must cover all values and may be empty."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `starts[i] .. starts[i] + lengths[i] - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
