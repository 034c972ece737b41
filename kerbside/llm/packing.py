"""Pack documents into fixed-length sequences of token ids, stored as NumPy files that a trainer can memory-map.

Only documents longer than a sequence are split, into full sequences plus a remainder, so nothing is truncated.
Each task applies best-fit bin packing to its own documents' segments, one size-bounded *shard* at a time. There is no
shuffle, so the document locality produced by a mix is preserved. A shard consists of these arrays, one file each:

- `input_ids`: the token matrix, one sequence per row, padded with the end-of-text id.
- `position_resets`: a bitmask over the same matrix, set where position ids reset to 0.
- `cu_seqlens`: the cumulative segment lengths over the flattened matrix. Padding counts as a segment.
- `segments`: each segment's `doc_id` and its `part` index within that document; padding has part -1.
"""

import io
import uuid
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from kerbside.llm.batches import (
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from kerbside.llm.best_fit import best_fit_decreasing
from kerbside.llm.files import (
    commit_index,
    create_file,
    folder_uri,
    open_file,
    read_index,
)
from kerbside.llm.tokenizer import Tokenizer

SEQUENCE_LENGTH = 2048
SHARD_TOKENS = 1 << 23
PADDING_ID = -1

_SEGMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("part", "<i4")])
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "n_documents": pa.int64(),
        "n_sequences": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "parts": pa.list_(pa.int32()),
        "cu_seqlens": pa.list_(pa.int32()),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
    }
)
_TOKENS_PER_BATCH = 1 << 19
_SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class Shard:
    """The arrays that make up one shard."""

    input_ids: np.ndarray
    position_resets: np.ndarray
    cu_seqlens: np.ndarray
    segments: np.ndarray

    @classmethod
    def load(cls, uri: str, name: str) -> "Shard":
        """Load the shard listed as `name` in a folder's index."""
        arrays = []
        for field in fields(cls):
            with open_file(uri, f"{name}.{field.name}.npy") as file:
                arrays.append(np.load(io.BytesIO(file.read())))
        return cls(*arrays)

    def save(self, uri: str, name: str) -> None:
        for field in fields(self):
            with create_file(uri, f"{name}.{field.name}.npy") as file:
                np.save(file, getattr(self, field.name))

    def position_ids(self, rows: slice = slice(None)) -> np.ndarray:
        """Return each token's position within its segment."""
        sequence_length = self.input_ids.shape[1]
        columns = np.arange(
            sequence_length, dtype="<u2" if sequence_length <= 1 << 16 else "<u4"
        )
        resets = np.unpackbits(
            self.position_resets[rows], axis=1, count=sequence_length
        )
        return columns - np.maximum.accumulate(columns * resets, axis=1)


def write_packed(
    documents: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenise and pack documents into shards of about `shard_tokens` tokens in a new folder, and return its index.

    Every row is packed, including duplicates. Each document ends with the end-of-text id; a null or empty text produces
    only that token. Invalid UTF-8 bytes are replaced with U+FFFD. Empty input produces an empty index. Columns other
    than `doc_id` and `text` are ignored.
    """
    spark = documents.sparkSession
    uri = folder_uri(spark, folder)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_tokenizer = copy(broadcast_tokenizer.value)
        for doc_ids, token_ids, lengths in _tokenise_by_shard(
            batches, task_tokenizer, shard_tokens
        ):
            shard = pack_documents(
                doc_ids, token_ids, lengths, sequence_length, task_tokenizer.end_id
            )
            name = f"shard-{uuid.uuid4().hex}"
            shard.save(uri, name)
            yield pa.record_batch(
                [[name], [len(lengths)], [len(shard.input_ids)], [len(token_ids)]],
                _INDEX_SCHEMA,
            )

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return commit_index(map_batches(texts, write_shards, _INDEX_SCHEMA), folder)


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's shards into a DataFrame with one row per sequence.

    `doc_ids`, `parts` and `cu_seqlens` (from 0 to `n_tokens`) describe the sequence's segments, excluding padding.
    `input_ids` and `position_ids` hold the matrix rows as little-endian bytes.
    """
    shard_names = read_index(spark, folder).select("shard")
    repartitioned = shard_names.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            shard_names.count() // _SHARDS_PER_TASK,
        )
    )
    return map_batches(
        repartitioned,
        partial(_read_shards, uri=folder_uri(spark, folder)),
        _SEQUENCES_SCHEMA,
    )


def pack_documents(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    lengths: np.ndarray,
    sequence_length: int,
    padding_id: int,
) -> Shard:
    """Pack documents into a shard, given their concatenated `token_ids` and per-document `lengths`."""
    n_parts = -(-lengths // sequence_length)
    doc_indices = np.repeat(np.arange(len(lengths)), n_parts)
    part_indices = concat_ranges(np.zeros_like(n_parts), n_parts)
    source_offsets = (
        lengths_to_offsets(lengths)[doc_indices] + part_indices * sequence_length
    )
    sizes = np.minimum(
        lengths[doc_indices] - part_indices * sequence_length, sequence_length
    )
    rows, columns = best_fit_decreasing(sizes, sequence_length)

    row_lengths = np.bincount(rows, sizes).astype(np.int64)
    matrix = np.full((len(row_lengths), sequence_length), padding_id, token_ids.dtype)
    for row, column, offset, size in zip(
        *(values.tolist() for values in (rows, columns, source_offsets, sizes)),
        strict=True,
    ):
        matrix[row, column : column + size] = token_ids[offset : offset + size]

    padded_rows = np.flatnonzero(row_lengths < sequence_length)
    starts = np.concatenate(
        [
            rows * sequence_length + columns,
            padded_rows * sequence_length + row_lengths[padded_rows],
        ]
    )
    segments = np.zeros(len(starts), _SEGMENT_DTYPE)
    segments["part"] = np.concatenate(
        [part_indices, np.full(len(padded_rows), PADDING_ID)]
    )
    segments["doc_id"][: len(part_indices)] = doc_ids.fill_null(0).to_numpy()[
        doc_indices
    ]
    segments["has_id"][: len(part_indices)] = doc_ids.is_valid().to_numpy(
        zero_copy_only=False
    )[doc_indices]
    resets = np.zeros(matrix.shape, bool)
    resets.flat[starts] = True
    order = np.argsort(starts)
    return Shard(
        matrix,
        np.packbits(resets, axis=1),
        np.append(starts[order], matrix.size),
        segments[order],
    )


def _tokenise_by_shard(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, shard_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and document lengths for one shard at a time."""
    buffer = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, token_ids, lengths = zip(*buffer, strict=True)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(lengths),
        )

    for batch in batches:
        offset = 0
        for texts in iter_text_slices(batch["text"], min(shard_tokens, 1 << 21)):
            buffer.append(
                (
                    pa.concat_arrays([batch["doc_id"].slice(offset, len(texts))]),
                    *tokenizer.encode(texts),
                )
            )
            offset += len(texts)
            if sum(len(token_ids) for _, token_ids, _ in buffer) >= shard_tokens:
                yield flush()
    if buffer:
        yield flush()


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name in batch["shard"].to_pylist():
            shard = Shard.load(uri, name)
            n_rows, sequence_length = shard.input_ids.shape
            rows_per_batch = max(1, _TOKENS_PER_BATCH // sequence_length)
            for start in range(0, n_rows, rows_per_batch):
                yield _build_sequence_batch(
                    shard, start, min(start + rows_per_batch, n_rows)
                )


def _build_sequence_batch(shard: Shard, start: int, stop: int) -> pa.RecordBatch:
    sequence_length = shard.input_ids.shape[1]
    segment_rows = shard.cu_seqlens[:-1] // sequence_length
    segment_mask = (
        (shard.segments["part"] != PADDING_ID)
        & (segment_rows >= start)
        & (segment_rows < stop)
    )
    segments = shard.segments[segment_mask]
    rows = segment_rows[segment_mask]
    ends = shard.cu_seqlens[1:][segment_mask] - rows * sequence_length
    offsets = np.searchsorted(rows, np.arange(start, stop + 1))
    columns = [
        ends[offsets[1:] - 1],
        pa.ListArray.from_arrays(
            offsets, pa.array(segments["doc_id"].copy(), mask=~segments["has_id"])
        ),
        pa.ListArray.from_arrays(offsets, segments["part"].copy()),
        pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets)), np.insert(ends, offsets[:-1], 0)
        ),
        [row.tobytes() for row in shard.input_ids[start:stop]],
        [row.tobytes() for row in shard.position_ids(slice(start, stop))],
    ]
    return pa.record_batch(columns, _SEQUENCES_SCHEMA.names).cast(_SEQUENCES_SCHEMA)
