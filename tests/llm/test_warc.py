"""Round-trip tests for WARC archives. All pages are synthetic and the file corruption is simulated."""

import gzip
import io
import re
import shutil
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from kerbside.llm.warc import (
    coalesce_ranges,
    index_archives,
    read_pages,
    read_records,
    write_archives,
)
from kerbside.llm.warc_records import CorruptRecord, Record, scan_records
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import random_words, text_of, with_clashing_columns

SCHEMA = "page_id long, url string, html string"
RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"

# (page_id, url, html, expected record type, expected ID of the referenced page)
PAGES = [
    (-1, "http://a.example/", "<p>zero</p>", "revisit", 0),
    (0, "http://a.example/", "<p>zero</p>", "response", None),
    (1, None, None, "revisit", 2),
    (2, "", "", "response", None),
    (
        3,
        "http://é.example/a b\r\nWARC-Type: revisit",
        RECORD_LIKE_PAYLOAD,
        "response",
        None,
    ),
    (
        4,
        "http://long.example/",
        text_of(random_words("long", 200_000)),
        "response",
        None,
    ),
    *(
        (page_id, f"http://{page_id}.example/", "<p>copy</p>", "revisit", 99)
        for page_id in range(10, 70)
    ),
    *[(99, "http://99.example/", "<p>copy</p>", "response", None)] * 2,
    (None, "http://nameless.example/", "<p>copy</p>", "revisit", 99),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archives")
    pages_df = with_clashing_columns(
        make_df(spark, SCHEMA, [page[:3] for page in PAGES])
    ).coalesce(2)
    index_df = write_archives(
        pages_df,
        str(archive_dir),
        captured_at=datetime(2024, 5, 1, tzinfo=UTC),
        file_bytes=5000,
    )
    return archive_dir, index_df


def test_all_pages_round_trip(spark, archives, as_if_large):
    pages_df = read_pages(spark, str(archives[0]))
    actual = collect_sorted_rows(
        pages_df, "page_id", "url", "payload", "record_type", "refers_to"
    )
    assert actual == [
        (page_id, url, (html or "").encode(), *record)
        for page_id, url, html, *record in PAGES
    ]
    empty_payload_digests = collect_sorted_rows(
        pages_df.filter("payload_bytes = 0"), "payload_digest"
    )
    assert empty_payload_digests == [("3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",)] * 2


def test_revisit_resolves_payload_from_filtered_out_response(spark, archives):
    filtered_df = read_pages(
        spark, str(archives[0]), col("url") == "http://42.example/"
    )
    assert collect_sorted_rows(filtered_df, "page_id", "payload", "payload_bytes") == [
        (42, b"<p>copy</p>", 11)
    ]


def test_files_are_valid_gzip_and_revisits_reference_existing_records(archives):
    archive_dir, index_df = archives
    files = sorted(archive_dir.glob("*.warc.gz"))
    assert len(files) > 4 and [(file.name,) for file in files] == collect_sorted_rows(
        index_df.select("file").distinct()
    )
    contents = [gzip.decompress(file.read_bytes()).decode() for file in files]
    assert all(
        content.startswith("WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in contents
    )
    record_ids, referenced_ids = (
        set(re.findall(f"WARC-{header}: (<.*>)", "".join(contents)))
        for header in ("Record-ID", "Refers-To")
    )
    assert len(referenced_ids) == 3 and referenced_ids < record_ids


def test_rebuilt_index_matches_original(spark, archives, tmp_path):
    archive_dir, index_df = archives
    for file in archive_dir.glob("*.warc.gz"):
        shutil.copy(file, tmp_path)
    assert collect_sorted_rows(
        index_archives(spark, str(tmp_path)).drop("url")
    ) == collect_sorted_rows(index_df.drop("url"))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark, SCHEMA, [(1, "a", "ab"), (2, "b", "ab"), (3, "c", "éa"), (4, "d", "éa")]
    )
    index_df = write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    assert collect_sorted_rows(
        index_df.filter("record_type = 'revisit'"), "page_id"
    ) == [(3,)]


def test_coalesces_nearby_byte_ranges():
    entries = [
        {"offset": offset, "length": 10}
        for offset in (0, 10, 25, 41, 51, 61, 71, 81, 200)
    ]
    offset_groups = [
        [entry["offset"] for entry in group]
        for group in coalesce_ranges(entries, max_gap=5, max_bytes=40)
    ]
    assert offset_groups == [[0, 10, 25], [41, 51, 61, 71], [81], [200]]


def test_digest_mismatch_or_truncation_raises_corrupt_record(archives):
    archive_dir, index_df = archives
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_records(
            index_df.filter("page_id = 3").withColumn("payload_digest", lit("OTHER")),
            str(archive_dir),
        ).collect()
    with pytest.raises(CorruptRecord):
        Record.parse(b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut\r\n\r\n")
    with pytest.raises(CorruptRecord, match="ends within"):
        list(
            scan_records(
                io.BytesIO(next(archive_dir.glob("*.warc.gz")).read_bytes()[:-1])
            )
        )
