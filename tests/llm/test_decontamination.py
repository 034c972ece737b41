"""Tests for SimHash and its index against brute force, and for detecting synthetic benchmark items in documents."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from kerbside.llm.decontamination import MatchConfig, decontaminate, find_contamination
from kerbside.llm.simhash import (
    MAX_WEIGHT,
    MAX_WINDOW,
    HammingIndex,
    cumulative_bit_votes,
    window_fingerprints,
)
from kerbside.sources.scratch import get_checkpoint_folder
from tests.building import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents,
    replace_words,
    random_words,
    text_of,
    with_clashing_columns,
)

BENCHMARK_ITEMS = {
    length: random_words(f"item{length}", length) for length in (3, 5, 17, 40, 59, 5000)
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(length, text_of(words)) for length, words in BENCHMARK_ITEMS.items()]
    return make_df(
        spark, "item_id long, text string", [*items, items[2], (1, None), (2, " .")]
    )


def collect_benchmark_matches(
    spark, benchmark, texts, config=MatchConfig()
) -> list[tuple]:
    matches_df = find_contamination(make_documents(spark, texts), benchmark, config)
    return collect_sorted_rows(matches_df.selectExpr("doc_id", "inline(matches)"))


@pytest.mark.parametrize("width", [1, 20, MAX_WINDOW])
def test_sliding_window_fingerprints_match_brute_force(width):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 10_000, np.uint64)
    weights = rng.integers(1, 12, 10_000)
    signs = 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    votes = signs * weights.clip(max=MAX_WEIGHT)[:, None]
    fingerprints = window_fingerprints(cumulative_bit_votes(hashes, weights), width)
    for start in range(0, len(fingerprints), 97):
        assert (
            fingerprints[start]
            == np.packbits(votes[start : start + width].sum(axis=0) > 0).view(
                np.uint64
            )[0]
        )


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    bit_flips = np.packbits(rng.random((2000, 64)) < radius / 64).view(np.uint64)
    queries = rng.choice(fingerprints, 2000) ^ bit_flips
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(
        zip(*HammingIndex(fingerprints, radius).search(queries), strict=True)
    ) == set(zip(*expected, strict=True))


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(size_ratio=1, block_bytes=12_000)]
)
def test_finds_verbatim_items_at_any_offset(spark, benchmark, matching):
    filler = random_words("filler", 20_000)
    texts = [
        text_of(
            BENCHMARK_ITEMS[17], filler[:30], BENCHMARK_ITEMS[17], BENCHMARK_ITEMS[5]
        ),
        text_of(filler[:4080], BENCHMARK_ITEMS[59], filler, BENCHMARK_ITEMS[5000]),
        ",\n".join(BENCHMARK_ITEMS[40]).upper(),
        text_of(BENCHMARK_ITEMS[3]),
        text_of(filler[:9], BENCHMARK_ITEMS[3]),
        text_of(filler[:9], BENCHMARK_ITEMS[40][:20]),
        text_of(BENCHMARK_ITEMS[40][20:], filler[:9]),
        text_of(reversed(BENCHMARK_ITEMS[40])),
        *EDGE_CASE_TEXTS,
    ]
    assert collect_benchmark_matches(spark, benchmark, texts, matching) == [
        (0, 5, 64, 5, 1.0),
        (0, 17, 0, 17, 1.0),
        (1, 59, 4080, 59, 1.0),
        (1, 5000, 24_139, 5000, 1.0),
        (2, 40, 0, 40, 1.0),
        (3, 3, 0, 3, 1.0),
    ]


def test_finds_lightly_edited_items(spark, benchmark):
    texts = [
        text_of(
            random_words(i, 50),
            replace_words(BENCHMARK_ITEMS[40], i, (i + 13) % 40),
            random_words(-i, 50),
        )
        for i in range(40)
    ]
    matches = collect_benchmark_matches(spark, benchmark, texts)
    assert len(matches) >= 38
    # If one of the two outermost words is edited, a window shifted past the edit can be the best match.
    assert all(
        item_id == 40 and abs(first_word - 50) <= 2 and 0.6 <= score < 1
        for _, item_id, first_word, _, score in matches
    )


def test_similarity_weights_bigrams_by_length(spark):
    benchmark_df = make_df(
        spark, "item_id long, text string", [(1, "aa bbb cccc ddddd e f")]
    )
    matches = collect_benchmark_matches(
        spark, benchmark_df, ["aa bbb cccc ddddd e xy"], MatchConfig(radius=24)
    )
    assert matches == [(0, 1, 0, 6, (5 + 7 + 9 + 6) / (5 + 7 + 9 + 6 + 2 + 3))]


def test_preserves_clean_rows_without_a_shuffle(spark, benchmark):
    rows = [
        *[(1, "clean")] * 2,
        (2, None),
        (None, "clean"),
        (1, text_of(BENCHMARK_ITEMS[17])),
        (None, text_of(BENCHMARK_ITEMS[5])),
    ]
    documents_df = with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows)
    )
    clean_df = decontaminate(documents_df, benchmark)
    assert collect_sorted_rows(clean_df, "doc_id", "text") == rows[:4]
    assert_clashing_columns_preserved(clean_df)
    assert "Exchange" not in get_physical_plan(clean_df)
    assert decontaminate(documents_df, benchmark.limit(0)).count() == len(rows)


def test_multi_block_benchmark_preserves_duplicates_and_nulls(
    spark, benchmark, as_if_large
):
    leaked_text = text_of(BENCHMARK_ITEMS[17], BENCHMARK_ITEMS[59], BENCHMARK_ITEMS[5])
    rows = [
        *[(1, "clean")] * 2,
        (2, None),
        (None, "clean"),
        *[(1, leaked_text)] * 2,
        (None, leaked_text),
    ]
    documents_df = with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows)
    )
    matches_df = find_contamination(
        documents_df, benchmark, MatchConfig(block_bytes=12_000)
    )
    item_ids_df = matches_df.selectExpr("doc_id", "string(matches.item_id) AS items")
    expected = [
        (doc_id, "[5, 17, 59]" if text == leaked_text else "[]")
        for doc_id, text in rows
    ]
    assert Counter(collect_sorted_rows(item_ids_df)) == Counter(expected)
    assert_clashing_columns_preserved(matches_df)


def test_multi_block_benchmark_does_not_materialise_corpus(spark, benchmark):
    texts = [
        text_of(random_words(seed, 20_000), BENCHMARK_ITEMS[40]) for seed in range(4)
    ]
    checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    assert len(
        collect_benchmark_matches(
            spark, benchmark, texts, MatchConfig(block_bytes=12_000)
        )
    ) == len(texts)
    bytes_written = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    )
    assert 0 < bytes_written < sum(map(len, texts)) / 10


def test_finds_item_with_invalid_utf8(spark):
    # The invalid UTF-8 byte is synthetic test data.
    invalid_text_expr = f"concat('{text_of(BENCHMARK_ITEMS[17])} ', string(X'FF'))"
    benchmark_df = spark.sql(f"SELECT 1 AS item_id, {invalid_text_expr} AS text")
    assert decontaminate(
        spark.sql(f"SELECT 1 AS doc_id, {invalid_text_expr} AS text"), benchmark_df
    ).isEmpty()
