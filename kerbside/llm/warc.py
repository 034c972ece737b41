"""Write pages to WARC archives and read any subset back through an index.

The index stores each record's file, offset, length, URL and payload digest, so records can be selected without opening
an archive. The reader sorts the selected entries and coalesces nearby records into a single range request.
"""

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    sha1,
    struct,
    substring_index,
    zeroifnull,
)

from kerbside.llm.batches import map_batches
from kerbside.llm.files import (
    commit_index,
    create_file,
    folder_uri,
    open_file,
    read_index,
)
from kerbside.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    RESPONSE,
    REVISIT,
    CorruptRecord,
    Record,
    build_http_header,
    payload_digest,
    record_id,
    scan_records,
    encode_target_uri,
)
from kerbside.operators.skew import lookup_join, salted_join
from kerbside.sources.scratch import materialise, short_lived_steps

FILE_BYTES = 1 << 30
MAX_GAP_BYTES = 1 << 16

# Records that start in the same chunk of a file are read by one task, and no request is much larger than a chunk.
CHUNK_BYTES = 1 << 21
_CHUNKS_PER_TASK = 16
_ROWS_PER_BATCH = 256

_LOCATION_COLUMNS = ("file", "offset", "length")
_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to `.warc.gz` files in a new folder and return the index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    response, and the others as revisits that refer to it. Null ids rank lowest, and rows tied for the largest id are
    all responses. Null HTML becomes an empty payload. Empty input produces an empty index. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_files,
        uri=folder_uri(pages.sparkSession, folder),
        date=date,
        file_bytes=file_bytes,
    )
    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha1(payload).alias("sha1"),
    )
    by_hash = hashed.filter(F.length("payload") >= min_revisit_bytes).groupBy("sha1")
    originals = by_hash.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n")
    ).filter("n > 1")
    with short_lived_steps(pages.sparkSession):
        with_originals = lookup_join(
            hashed, materialise(originals), "sha1", "left", spread_by="page_id"
        )
        return commit_index(
            map_batches(with_originals.drop("sha1", "n"), write, _INDEX_SCHEMA), folder
        )


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index the response and revisit records in a folder of externally produced `.warc.gz` files so they can be read.

    Each file is streamed once by a single task. A truncated or corrupt file fails the job.
    """
    listing = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    names = listing.select(substring_index("path", "/", -1).alias("file"))
    return commit_index(
        map_batches(
            names, partial(_index_files, uri=folder_uri(spark, folder)), _INDEX_SCHEMA
        ),
        folder,
    )


def read_records(
    entries: DataFrame, folder: str, max_gap_bytes: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read the record for each given entry of a folder's index. Revisit records have a null `payload`.

    Every payload is verified against the digest in the index; a corrupt record fails the task.
    """
    spark = entries.sparkSession
    n_bytes = entries.agg(zeroifnull(F.sum("length"))).first()[0]
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        n_bytes // (CHUNK_BYTES * _CHUNKS_PER_TASK),
    )
    chunk_id = floor(col("offset") / CHUNK_BYTES)
    partitioned = entries.select(
        *_LOCATION_COLUMNS, "url", "payload_digest"
    ).repartition(n_tasks, "file", chunk_id)
    read = partial(_read_files, uri=folder_uri(spark, folder), max_gap=max_gap_bytes)
    return map_batches(
        partitioned.sortWithinPartitions(*_LOCATION_COLUMNS), read, _RECORDS_SCHEMA
    )


def read_pages(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read records with their full `payload` and `payload_bytes`, optionally filtering the index by `where`.

    Each revisit is resolved to the payload of its response, which is read once for all revisits that refer to it.
    """
    index = read_index(spark, folder)
    selected = index if where is None else index.filter(where)
    is_revisit = col("record_type") == REVISIT
    revisit_digests = selected.filter(is_revisit).select("payload_digest").distinct()
    originals = (
        index.filter(~is_revisit)
        .join(revisit_digests, "payload_digest")
        .dropDuplicates(["payload_digest"])
    )

    def read_responses(entries: DataFrame) -> DataFrame:
        return read_records(entries, folder).withColumn(
            "payload_bytes", F.length("payload").cast("long")
        )

    revisits = salted_join(
        read_records(selected.filter(is_revisit), folder).drop("payload"),
        read_responses(materialise(originals)).select(
            "payload_digest", "payload", "payload_bytes"
        ),
        "payload_digest",
        "left",
        spread_by="page_id",
        sized_like=selected,
    )
    return read_responses(selected.filter(~is_revisit)).unionByName(revisits)


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_bytes: int = CHUNK_BYTES
) -> Iterator[list[dict]]:
    """Group one file's entries, sorted by `offset`, into runs of nearby records to fetch in a single range request."""
    run = []
    for entry in entries:
        if run and (
            entry["offset"] - _end(run[-1]) > max_gap
            or _end(entry) - run[0]["offset"] > max_bytes
        ):
            yield run
            run = []
        run.append(entry)
    if run:
        yield run


def _end(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_index_batches(entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for batch in batched(entries, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*batch, strict=True)), _INDEX_SCHEMA)


def _get_int_field(record: Record, field: str) -> int | None:
    return int(record.fields[field]) if field in record.fields else None


def _index_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        yield from _to_index_batches(_index_file(uri, row["file"]))


def _index_file(uri: str, name: str) -> Iterator[tuple]:
    with open_file(uri, name) as file:
        for offset, length, record in scan_records(
            io.BufferedReader(file, CHUNK_BYTES)
        ):
            if (record_type := record.fields["WARC-Type"]) in (RESPONSE, REVISIT):
                url = record.fields["WARC-Target-URI"]
                yield name, offset, length, url, record.payload_digest, _get_int_field(
                    record, "Page-ID"
                ), record_type


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = _rows(batches)
    for first_page in pages:
        yield from _to_index_batches(
            _write_file(chain([first_page], pages), uri, date, file_bytes)
        )


def _write_file(
    pages: Iterator[dict], uri: str, date: str, file_bytes: int
) -> Iterator[tuple]:
    """Write pages until the file reaches `file_bytes`, yielding an index entry for each."""
    name = f"pages-{uuid.uuid4().hex}.warc.gz"
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name,
    }
    warcinfo = Record(
        {**headers, "Content-Type": "application/warc-fields"},
        b"software: kerbside\r\n",
    )
    with create_file(uri, name) as file:
        offset = file.write(warcinfo.compressed())
        for page in pages:
            digest = payload_digest(page["payload"])
            record = _build_page_record(page, digest, date)
            length = file.write(record.compressed())
            yield name, offset, length, page["url"], digest, page[
                "page_id"
            ], record.fields["WARC-Type"]
            offset += length
            if offset >= file_bytes:
                break


def _build_page_record(page: dict, digest: str, date: str) -> Record:
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = build_http_header(len(page["payload"]))
    original = page["original"]
    if original is None or original["page_id"] == page["page_id"]:
        return Record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Type": REVISIT,
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": record_id(original["page_id"], original["url"], digest, date),
        "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return Record(fields | revisit_fields, http_header)


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, max_gap: int
) -> Iterator[pa.RecordBatch]:
    for name, entries in groupby(_rows(batches), key=lambda entry: entry["file"]):
        with open_file(uri, name) as file:
            for run in coalesce_ranges(entries, max_gap):
                start = run[0]["offset"]
                data = file.read_at(_end(run[-1]) - start, start)
                rows = [
                    _parse_record_row(
                        entry, data[entry["offset"] - start : _end(entry) - start]
                    )
                    for entry in run
                ]
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _parse_record_row(entry: dict, gzip_member: bytes) -> dict:
    record = Record.parse(gzip.decompress(gzip_member))
    if record.payload_digest != entry["payload_digest"]:
        raise CorruptRecord(
            f"The payload at byte {entry['offset']} of {entry['file']} is not the indexed one."
        )
    record_type = record.fields["WARC-Type"]
    return {
        "page_id": _get_int_field(record, "Page-ID"),
        "url": entry["url"],
        "record_type": record_type,
        "refers_to": _get_int_field(record, "Refers-To-Page-ID"),
        "payload_digest": entry["payload_digest"],
        "payload": None if record_type == REVISIT else record.payload,
    }
