"""Tests comparing quantiles, connected components, Bloom filters and k-means with brute-force results."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array, col, collect_list

from kerbside.operators import bloom, sizing
from kerbside.operators.clustering import k_means
from kerbside.operators.components import connected_components
from kerbside.operators.quantiles import (
    mean_value,
    quantile,
    rank_distinct_values,
    sample_stddev,
)
from kerbside.operators.summaries import MIN_BRACKETED_VALUES, describe_columns
from kerbside.sources.scratch import materialise
from tests.building import make_df
from tests.comparing import collect_sorted_rows


def test_grouped_quantiles_match_numpy(spark, as_if_large):
    rng = np.random.default_rng(0)
    groups = {
        "hot": rng.normal(size=900),
        "tied": rng.integers(3, size=100) * 1.0,
        "pair": np.array([1.0, 2.0]),
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("hot", None)] * 50
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    ranked_df = rank_distinct_values(
        make_df(spark, "name string, x double", rows), ["name"], "x"
    )
    agg_exprs = [
        mean_value(),
        sample_stddev("x"),
        *(quantile("x", probability) for probability in probabilities),
    ]
    actual = dict(ranked_df.groupBy("name").agg(array(*agg_exprs)).collect())
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            [values.mean(), values.std(ddof=1), *np.quantile(values, probabilities)]
        )


@pytest.mark.parametrize(
    "size", [MIN_BRACKETED_VALUES - 1, MIN_BRACKETED_VALUES, 30_002]
)
def test_describe_columns_returns_exact_quartiles_for_any_distribution(spark, size):
    rng = np.random.default_rng(size)
    columns = {
        "ascending": np.arange(size) ** 2.0,
        "constant": np.full(size, 2.5),
        "heavy_tailed": rng.standard_cauchy(size),
        "two_clumps": np.arange(size) % 2 * 1e6 + rng.random(size),
        "two_values": np.arange(size) % 2 * 1.0,
    }
    rows = [*np.column_stack(list(columns.values())).tolist(), [None] * len(columns)]
    summary_df = describe_columns(
        make_df(spark, ", ".join(f"{name} double" for name in columns), rows)
    )
    for (name, n, mean, std, *quantiles), values in zip(
        collect_sorted_rows(summary_df), columns.values(), strict=True
    ):
        assert (n, mean, std) == pytest.approx(
            (size, values.mean(), values.std(ddof=1))
        ), name
        assert quantiles == pytest.approx(
            np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), rel=1e-14
        ), name


def test_quartiles_are_exact_when_dissimilar_partition_groups_are_sketched_separately(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "SKETCHES_PER_MERGE", 3)
    values = np.arange(40_001) ** 2.0
    squares_df = spark.range(0, 40_001, 1, 7).selectExpr("pow(id, 2) AS x")
    ((_, n, mean, std, *quantiles),) = collect_sorted_rows(describe_columns(squares_df))
    assert (n, mean, std) == pytest.approx((40_001, values.mean(), values.std(ddof=1)))
    assert quantiles == np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()


def brute_force_components(edges) -> set[frozenset]:
    components = set()
    for edge in (frozenset(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return components


@pytest.mark.parametrize("salted", [False, True])
def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(
    spark, request, salted
):
    if salted:
        request.getfixturevalue("as_if_large")
    rng = Random(0)
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *star_edges[:5], (5000, 5000)]
    components_df = connected_components(
        make_df(spark, "x long, y long", edges), "x", "y"
    )
    actual = [
        nodes
        for _, nodes in components_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    ]
    assert sorted(map(sorted, actual)) == sorted(
        map(sorted, brute_force_components(edges))
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select("id", col("id").cast("string").alias("key"))
    bloom_df = materialise(
        bloom.build_bloom_filter(keys_df.filter("id < 20000"), "key", 20_000)
    )
    matched_df = bloom.probe_bloom_filter(keys_df, "key", bloom_df, "passes").filter(
        "passes"
    )
    assert matched_df.filter("id < 20000").count() == 20_000
    assert matched_df.filter("id >= 20000").count() < 150
    assert bloom_df.count() <= 20_000 / bloom.KEYS_PER_BLOCK


def run_k_means(spark, points: np.ndarray, k: int):
    return k_means(make_df(spark, "x double, y double", points.tolist()), k)


def test_k_means_finds_well_separated_clusters_and_single_outlier(spark):
    rng = np.random.default_rng(0)
    blobs = [
        rng.normal(centre, 0.02, (size, 2))
        for centre, size in (((50, 5), 9000), ((-34, 146), 300))
    ]
    points = np.vstack([*blobs, [(10, 10)]])
    clusters = run_k_means(spark, points, 3)
    assert [cluster.size for cluster in clusters] == [300, 1, 9000]
    optimal_cost = sum(((blob - blob.mean(axis=0)) ** 2).sum() for blob in blobs)
    assert sum(cluster.cost for cluster in clusters) == pytest.approx(
        optimal_cost, rel=0.01
    )


def test_k_means_assigns_separate_centroids_to_outliers_near_dense_region(spark):
    dense_points = np.random.default_rng(0).uniform(48, 48.0009, (5000, 2))
    outliers = [(48 + 0.1 * step, 48) for step in range(1, 41)]
    grid_centroids = 48 + 0.0009 * np.array(
        [
            ((row + 0.5) / 4, (column + 0.5) / 5)
            for row in range(4)
            for column in range(5)
        ]
    )
    baseline_cost = (
        2
        * ((dense_points[:, None] - grid_centroids) ** 2).sum(axis=2).min(axis=1).sum()
    )
    assert (
        sum(
            cluster.cost
            for cluster in run_k_means(
                spark, np.vstack([dense_points, dense_points, outliers]), 60
            )
        )
        < 1.2 * baseline_cost
    )


def test_k_means_recovers_many_closely_spaced_clusters(spark):
    centres = np.repeat(
        [(row, column) for row in range(6) for column in range(6)], 100, axis=0
    )
    clusters = run_k_means(
        spark, centres + np.random.default_rng(0).normal(0, 0.08, centres.shape), 36
    )
    assert [cluster.size for cluster in clusters] == [100] * 36


@pytest.mark.parametrize("spread", [1.0, 1e-7])
def test_k_means_converges_and_reports_consistent_sizes_and_cost(spark, spread):
    points = np.random.default_rng(0).normal(20, spread, (6000, 2))
    clusters = run_k_means(spark, points, 12)
    sq_distances = (
        (points[:, None] - np.array([(cluster.x, cluster.y) for cluster in clusters]))
        ** 2
    ).sum(axis=2)
    cluster_points = [
        points[sq_distances.argmin(axis=1) == cluster_idx] for cluster_idx in range(12)
    ]
    cost = sum(cluster.cost for cluster in clusters)
    assert [cluster.size for cluster in clusters] == [
        len(group) for group in cluster_points
    ]
    assert cost == pytest.approx(sq_distances.min(axis=1).sum(), rel=1e-6, abs=0)
    assert (
        sum(((group - group.mean(axis=0)) ** 2).sum() for group in cluster_points)
        >= 0.99 * cost
    )


def test_k_means_returns_one_centroid_per_distinct_point_when_k_is_larger(spark):
    clusters = run_k_means(
        spark, np.array([(0.1, 0.1)] * 7 + [(0.1, 0.1000001), (500, 500)]), 10
    )
    assert [(cluster.size, cluster.cost) for cluster in clusters] == [
        (7, 0),
        (1, 0),
        (1, 0),
    ]
