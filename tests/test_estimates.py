"""Tests that each approximate query matches the exact result within its error tolerance."""

import numpy as np
import pytest

from kerbside.plans.estimates import queries, sampling, sketches
from kerbside.plans.sql import MEASURED_RIDES
from kerbside.schemas import RIDES
from kerbside.sources.tables import FleetTables
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["large_sample_fleet", "awkward_fleet", "empty_fleet"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def compute_exact_rows(sql: str, folder: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_cardinalities(spark, folder):
    counts = [
        compute_exact_rows(
            f"SELECT '{c}', count({c}), count(DISTINCT {c}) FROM rides", folder
        )[0]
        for c in RIDES.columns
    ]
    expected = [(name, n, about(distinct)) for name, n, distinct in sorted(counts)]
    assert (
        collect_sorted_rows(queries.approx_column_cardinality(spark, folder))
        == expected
    )


def test_active_vehicles(spark, folder):
    window_subqueries = ", ".join(
        f"(SELECT count(DISTINCT vehicle_id) FROM rides WHERE day - time_ride_start::DATE BETWEEN 0 AND {days - 1})"
        for days in (1, 7, 100_000)
    )
    sql = f"SELECT *, {window_subqueries} FROM (SELECT time_ride_start::DATE AS day, count(*) FROM rides GROUP BY 1) ORDER BY 1"
    expected = [
        (day, n, *map(about, vehicle_counts))
        for day, n, *vehicle_counts in compute_exact_rows(sql, folder)
    ]
    assert (
        collect_sorted_rows(queries.approx_active_vehicles(spark, folder)) == expected
    )


def test_daily_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sql = f"""
    WITH {MEASURED_RIDES}
    SELECT day, measure, list(x) FROM (
        UNPIVOT (SELECT time_ride_start::DATE AS day, gross_amount::DOUBLE AS gross_amount, kms, minutes FROM measured)
        ON gross_amount, kms, minutes INTO NAME measure VALUE x)
    GROUP BY 1, 2 ORDER BY 1, 2"""
    actual = collect_sorted_rows(queries.approx_ride_quantiles(spark, folder))
    for (day, measure, n, *estimates), (*group_key, values) in zip(
        actual, compute_exact_rows(sql, folder), strict=True
    ):
        assert (day, measure, n) == (*group_key, len(values))
        assert estimates == sorted(estimates)
        for probability, estimate in zip(
            sketches.QUANTILE_PROBABILITIES.values(), estimates, strict=True
        ):
            is_close = np.isclose(values, estimate, rtol=1e-6)
            assert (np.less(values, estimate) & ~is_close).sum() <= (
                probability + 0.005
            ) * n + 1
            assert (np.less(values, estimate) | is_close).sum() >= (
                probability - 0.005
            ) * n - 1


def test_hot_lookups(spark, folder):
    sql = "SELECT lookup, count(DISTINCT request_id) FROM lookup_requests WHERE lookup IS NOT NULL GROUP BY 1"
    counts = dict(compute_exact_rows(sql, folder))
    error_bound = sum(counts.values()) / 1000
    actual = dict(collect_sorted_rows(queries.approx_hot_lookups(spark, folder)))
    assert {key for key, n in counts.items() if n >= 2 * error_bound} <= set(actual)
    assert all(
        counts[key] >= error_bound and abs(counts[key] - estimate) <= error_bound
        for key, estimate in actual.items()
    )


def test_known_ride_filter_has_no_false_negatives(spark, folder):
    sql = """SELECT ride_id, count(*), ride_id IN (SELECT ride_id FROM rides)
    FROM staged_rides WHERE ride_id <> 'ride_id' GROUP BY 1 ORDER BY 1"""
    actual = collect_sorted_rows(queries.approx_known_ride_filter(spark, folder))
    expected = compute_exact_rows(sql, folder)
    outcomes = [
        (is_stored, is_flagged)
        for (*_, is_flagged), (*_, is_stored) in zip(actual, expected, strict=True)
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert (True, False) not in outcomes
    assert outcomes.count((False, True)) <= 0.01 * outcomes.count((False, False)) + 5


def ks_statistic(sample, population) -> float:
    ecdfs = [
        np.searchsorted(np.sort(values), population, "right") / len(values)
        for values in (sample, population)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def test_pricing_sample_is_representative_of_each_distance_band(spark, folder):
    sql = f"""
    WITH {MEASURED_RIDES}
    SELECT floor(m.kms) AS band, m.gross_amount::DOUBLE AS amount, m.kms, epoch(time_ride_start) AS start, weight
    FROM measured m LEFT JOIN drawn USING (ride_id) WHERE m.gross_amount IS NOT NULL AND m.kms < 20"""
    sample_df = queries.pricing_sample(spark, folder)
    eligible_pdf = run_sql(sql, folder, drawn=sample_df).to_pandas()
    assert sample_df.count() == eligible_pdf.weight.count()
    for _, band_pdf in eligible_pdf.groupby("band"):
        sampled_pdf = band_pdf.dropna()
        assert len(sampled_pdf) == min(len(band_pdf), 500)
        assert sampled_pdf.weight.sum() == pytest.approx(len(band_pdf))
        assert all(
            ks_statistic(sampled_pdf[name], band_pdf[name]) <= 0.12
            for name in ("amount", "kms", "start")
        )


@pytest.mark.parametrize(
    "estimate", [sampling.sample_by_distance, sketches.column_cardinalities]
)
def test_estimates_are_independent_of_row_order(spark, large_sample_fleet, estimate):
    rides_df = FleetTables(spark, large_sample_fleet).rides
    assert_same_rows(
        estimate(rides_df.repartition(5, "gross_amount")), estimate(rides_df)
    )
