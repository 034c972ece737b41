"""Tests for data mixing against hand-computed targets, and the splitting tree against the hypergeometric distribution."""

from collections import Counter
from math import comb
from random import Random
from statistics import pvariance

import pytest
from pyspark.sql.functions import col, lit, when

from kerbside.llm.mixing import MixConfig, plan_mix
from kerbside.llm.splitting_tree import assign_draws_to_shards, sample_hypergeometric
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    assert_no_python_udfs,
    with_clashing_columns,
    tokenise,
)

SCHEMA = "doc_id long, text string, source string"
SMALL_SHARDS = MixConfig(block_words=40, shard_blocks=8)

# Weights 1, 2, 3, 1 allocate 3,000 of the 7,000 words to `b`, capped at 600. `a` then gets 3,200, capped at 3,000.
SOURCE_SIZES = {"Z": 4800, "a": 1000, "b": 200, None: 1000}
TARGET_SIZES = {"Z": 1700, "a": 3000, "b": 600, None: 1700}


def cyclic_weight():
    return col("source_rank") % 3 + 1


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rows = [
        ("w " * n_words, source)
        for source, size in SOURCE_SIZES.items()
        for n_words in (5, 15) * (size // 20)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_samples_follow_hypergeometric_distribution(spark):
    sample = sample_hypergeometric(
        *(lit(value).cast("long") for value in (7, 20, 15)), seed=col("id")
    )
    counts = dict(spark.range(40_000).groupBy(sample).count().collect())
    expected = {
        successes: comb(7, successes) * comb(13, 15 - successes) / comb(20, 15)
        for successes in range(2, 8)
    }
    assert {
        successes: count / 40_000 for successes, count in counts.items()
    } == pytest.approx(expected, abs=0.01)


def test_splitting_tree_assigns_each_draw_once_with_random_shuffle_variance(spark):
    quotas = {0: 6000, 1: 11_990, 2: 7, 3: 0}
    assignments_df = assign_draws_to_shards(
        make_df(spark, "source_rank int, quota long", quotas.items()), 30, seed=1
    )
    assert_no_python_udfs(assignments_df)
    rows = collect_sorted_rows(assignments_df)
    assert [row[:2] for row in rows] == [
        (source, draw) for source, quota in quotas.items() for draw in range(quota)
    ]
    assert Counter(Counter(shard for *_, shard in rows).values()) == {30: 597, 29: 3}
    first_source_counts = Counter(shard for source, _, shard in rows if source == 0)
    assert pvariance(
        first_source_counts[shard] for shard in range(600)
    ) == pytest.approx(30 * 1 / 3 * 2 / 3, rel=0.2)


def test_sources_reach_targets_and_output_matches_allocations(spark, corpus):
    mix = plan_mix(make_df(spark, SCHEMA, corpus), cyclic_weight(), SMALL_SHARDS)
    allocations = mix.account().collect()
    rows = mix.rows().collect()
    assert {row.source: (row.source_size, row.target) for row in allocations} == {
        s: (SOURCE_SIZES[s], TARGET_SIZES[s]) for s in SOURCE_SIZES
    }
    for source, target in TARGET_SIZES.items():
        assert (
            abs(sum(row.taken for row in allocations if row.source == source) - target)
            <= 5
        )
    repeat_counts = {
        source: {row.taken // row.size for row in allocations if row.source == source}
        for source in SOURCE_SIZES
    }
    assert repeat_counts == {"Z": {0, 1}, "a": {3}, "b": {3}, None: {1, 2}}
    assert Counter(row.doc_id for row in rows) == {
        row.doc_id: row.taken // row.size for row in allocations if row.taken
    }
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    first_shard_ids = [row.doc_id for row in rows if row.shard == 0]
    assert (
        first_shard_ids != sorted(first_shard_ids)
        and len({row.shard for row in rows}) > 20
    )
    assert_no_python_udfs(mix.rows())


def test_mix_depends_on_seed_but_not_row_order(spark, corpus, as_if_large):
    def collect_mix(rows: list[tuple], seed: int) -> list[tuple]:
        config = MixConfig(block_words=400, shard_blocks=8, seed=seed)
        return collect_sorted_rows(
            plan_mix(make_df(spark, SCHEMA, rows), cyclic_weight(), config).rows(),
            "doc_id",
            "epoch",
            "shard",
        )

    assert (
        collect_mix(corpus, 1)
        == collect_mix(Random(0).sample(corpus, len(corpus)), 1)
        != collect_mix(corpus, 2)
    )


def test_meets_small_source_targets_despite_oversized_documents(spark):
    rows = [
        (size, "w " * size, source)
        for source in "abc"
        for size in (*range(1, 30), 900, 1000, 1100)
    ]
    allocations_df = plan_mix(
        make_df(spark, SCHEMA, rows), lit(1), MixConfig(volume=0.1)
    ).account()
    for _, target, sampled_words in (
        allocations_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_words == pytest.approx(target, rel=0.05)


def test_handles_edge_case_rows_and_null_weights(spark):
    edge_case_rows = [
        *((None, text, "odd") for text in EDGE_CASE_TEXTS),
        *[(1, "w " * 50_000, "odd")] * 2,
    ]
    documents_df = with_clashing_columns(
        make_df(
            spark,
            SCHEMA,
            [*edge_case_rows, (2, None, "empty"), (3, "unwanted", "unweighed")],
        )
    )
    mix = plan_mix(
        documents_df,
        when(col("source") != "unweighed", 1),
        MixConfig(volume=5, max_epochs=2),
    )
    sizes = sorted(len(tokenise(text)) for _, text, _ in edge_case_rows)
    expected = [
        ("empty", 0, 0),
        *(("odd", size, 2 * size) for size in sizes),
        ("unweighed", 1, 0),
    ]
    assert collect_sorted_rows(mix.account(), "source", "size", "taken") == expected
    assert_clashing_columns_preserved(mix.rows())
