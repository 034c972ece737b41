"""Tests for the corpus queries against reference SQL and labels on the sample tables, and on empty tables."""

import base64
import hashlib
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbside.llm import queries, sql
from kerbside.llm.entities import luhn_check_digit
from tests.building import make_df
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql

ALL_QUERIES = (
    queries.near_duplicate_groups,
    queries.pseudonymised_texts,
    queries.source_mix,
    queries.benchmark_contamination,
    queries.texts_without_boilerplate,
    queries.packed_sequences,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.archived_pages,
)


def read_sample_rows(data_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()
    ]


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "texts_without_boilerplate", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, sample_corpus, name):
    actual_df = getattr(queries, name)(spark, sample_corpus)
    assert_same_table(
        actual_df.toArrow(), run_sql(getattr(sql, name.upper()), sample_corpus)
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_corpus
):
    ids = [row[0] for row in read_sample_rows(sample_corpus, "documents")]
    folds_df = make_df(
        spark,
        "doc_id long, held_out boolean",
        [(n, zlib.crc32(str(n).encode()) % 7 == 2) for n in ids],
    )
    scores_df = queries.language_model_scores(spark, sample_corpus)
    expected = run_sql(sql.WORD_COUNT_SCORES, sample_corpus, folds=folds_df)
    assert_same_table(scores_df.drop("score", "perplexity").toArrow(), expected)
    assert (
        scores_df.filter("held_out")
        .selectExpr("avg(int(score > base_score))")
        .first()[0]
        > 0.85
    )


def test_quality_verdicts_match_labels(spark, sample_corpus):
    labels_df = queries.read_table(spark, sample_corpus, "labels")
    verdicts_df = (
        queries.quality_verdicts(spark, sample_corpus)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
    )
    pass_rates = dict(
        verdicts_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[0] < 0.02 and pass_rates[1] > 0.99


def test_only_documents_containing_benchmark_items_are_contaminated(
    spark, sample_corpus
):
    documents, items = (
        read_sample_rows(sample_corpus, table) for table in ("documents", "benchmark")
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text, *_ in documents
        for item_id, item in items
        if item in text
    ]
    actual_df = queries.benchmark_contamination(spark, sample_corpus).selectExpr(
        "doc_id", "explode(matches.item_id)"
    )
    assert expected and collect_sorted_rows(actual_df) == sorted(expected)


def test_pseudonymisation_replaces_pii_and_preserves_non_card_numbers(
    spark, sample_corpus
):
    pattern = r"'\\S+@\\S+|\\d{16}|\\(\\d{3}\\) \\d{3}-\\d{4}|(?:\\d+\\.){3}\\d+|AKIA\\w+|[\\da-f]{18,}'"

    def extract_pii_candidates(df) -> set[str]:
        return {
            value
            for (value,) in collect_sorted_rows(
                df.selectExpr(f"explode(regexp_extract_all(text, {pattern}, 0))")
            )
        }

    before = extract_pii_candidates(
        queries.read_table(spark, sample_corpus, "documents")
    )
    after = extract_pii_candidates(queries.pseudonymised_texts(spark, sample_corpus))
    numbers = {value for value in before if value.isdigit()}
    non_card_numbers = {
        number
        for number in numbers
        if number[0] not in "23456" or luhn_check_digit(number[:-1]) != number[-1]
    }
    assert (
        len(after) == len(before) > 50 and before & after == non_card_numbers < numbers
    )


def test_archived_pages_report_payload_size_and_digest(spark, sample_corpus):
    payloads = {
        page_id: html.encode()
        for page_id, _, html in read_sample_rows(sample_corpus, "pages")
    }
    expected = [
        (n, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        for n, data in payloads.items()
    ]
    actual_df = queries.archived_pages(spark, sample_corpus)
    assert collect_sorted_rows(
        actual_df, "page_id", "payload_bytes", "payload_digest"
    ) == sorted(expected)


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
