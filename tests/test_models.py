"""Tests for model accuracy on holdout rides and for detection of injected anomalies."""

from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from kerbside.catalogue import get_package_queries
from kerbside.plans.models import billing, demand, fares, queries
from kerbside.plans.models.holdout import get_holdout_start
from kerbside.plans.sql import MEASURED_RIDES
from kerbside.sources.tables import FleetTables
from tests.building import at, ride, write_fleet
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

SPLIT_RIDES = """(
    SELECT *, time_ride_start::DATE > (SELECT max(time_ride_start)::DATE - 7 FROM rides) AS in_last_week FROM rides)"""


def test_fare_model_recovers_linear_coefficients(spark, tmp_path):
    km_per_degree = np.radians(6371.0088)
    trips = [(minutes, km) for minutes in (3, 10, 25) for km in (0.5, 2, 7)]
    rides = [
        ride(
            str(n),
            "v",
            n,
            1 + 0.2 * minutes + 0.5 * km,
            minutes,
            (10, 5, 10 + km / km_per_degree, 5),
        )
        for n, (minutes, km) in enumerate(trips)
    ]
    (fit,) = collect_sorted_rows(
        queries.fare_model(spark, write_fleet(tmp_path, rides=rides))
    )
    assert fit == pytest.approx((9, 1, 0.2, 0.5, 0, 1), abs=1e-6)


def test_fare_model_returns_null_coefficients_for_constant_distance(spark, tmp_path):
    rides = [
        ride(str(n), "v", n, n, minutes=n + 1, route=(10, 5, 10.01, 5))
        for n in range(5)
    ]
    assert collect_sorted_rows(
        queries.fare_model(spark, write_fleet(tmp_path, rides=rides))
    ) == [(5, *[None] * 5)]


def test_fare_imputation_halves_mae_of_median_baseline(spark, sample_fleet):
    imputed_df = queries.impute_missing_amounts(spark, sample_fleet)
    sql = f"""
    SELECT avg(abs(gross_amount - predicted)) AS mean_absolute_error,
        avg(abs(gross_amount - (SELECT median(gross_amount::DOUBLE) FROM {SPLIT_RIDES} WHERE NOT in_last_week)))
            AS baseline_mean_absolute_error
    FROM imputed WHERE held_out"""
    (metrics,) = run_sql(sql, sample_fleet, imputed=imputed_df).to_pylist()
    assert metrics["mean_absolute_error"] <= metrics["baseline_mean_absolute_error"] / 2
    assert imputed_df.schema["predicted"].metadata == pytest.approx(metrics)


def test_imputed_fares_are_finite_for_edge_case_rides(
    spark, awkward_fleet, as_if_large
):
    imputed_rows = collect_sorted_rows(
        queries.impute_missing_amounts(spark, awkward_fleet), "ride_id", "predicted"
    )
    sql = f"SELECT ride_id FROM {SPLIT_RIDES} WHERE in_last_week OR gross_amount IS NULL ORDER BY 1"
    assert [ride_id for ride_id, _ in imputed_rows] == run_sql(sql, awkward_fleet)[
        "ride_id"
    ].to_pylist()
    assert np.isfinite([fare for _, fare in imputed_rows]).all()


def test_unbilled_risk_model_meets_auc_threshold(spark, sample_fleet):
    scored_df = queries.missing_amount_risk(spark, sample_fleet)
    sql = "SELECT avg(sign(u.risk - b.risk)) / 2 + 0.5 FROM s u, s b WHERE u.no_amount AND NOT b.no_amount"
    (auc,) = run_sql(sql, sample_fleet, s=scored_df).column(0).to_pylist()
    assert auc >= 0.7
    assert scored_df.schema["risk"].metadata == pytest.approx({"area_under_curve": auc})


def test_risk_scores_are_valid_probabilities_for_edge_case_rides(
    spark, awkward_fleet, as_if_large
):
    scored_rows = collect_sorted_rows(queries.missing_amount_risk(spark, awkward_fleet))
    sql = f"SELECT ride_id, gross_amount IS NULL FROM {SPLIT_RIDES} WHERE in_last_week ORDER BY 1"
    assert [row[:2] for row in scored_rows] == [
        tuple(row.values()) for row in run_sql(sql, awkward_fleet).to_pylist()
    ]
    assert all(0 <= risk <= 1 for *_, risk in scored_rows)


def test_holdout_amounts_do_not_leak_into_predictions(spark, sample_fleet):
    fleet = FleetTables(spark, sample_fleet)
    is_training = col("time_ride_start") < get_holdout_start(fleet.rides)
    input_dfs = fleet.rides, fleet.rides.withColumn(
        "gross_amount", when(is_training, col("gross_amount"))
    )
    assert_same_rows(
        *(fares.impute_amounts(df).drop("gross_amount") for df in input_dfs)
    )
    risk_dfs = (
        billing.predict_unbilled_risk(fleet.deployments, fleet.pickups, df).drop(
            "no_amount"
        )
        for df in input_dfs
    )
    assert_same_rows(*risk_dfs)


@pytest.mark.parametrize(
    "fleet, allowed", [("sample_fleet", 0.95), ("large_sample_fleet", 0.7)]
)
def test_demand_forecast_outperforms_constant_rate_baseline(
    spark, request, fleet, allowed
):
    data_dir = request.getfixturevalue(fleet)
    forecast_df = queries.demand_forecast(spark, data_dir)
    sql = f"""
    WITH starts AS (
        SELECT floor(start_lat * 10) AS area_lat, floor(start_lng * 10) AS area_lng, in_last_week,
            date_trunc('hour', time_ride_start) AS hour_start
        FROM {SPLIT_RIDES} WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL),
    training AS (FROM starts WHERE NOT in_last_week),
    areas AS (
        SELECT area_lat, area_lng, count(*) / 24 / (SELECT count(DISTINCT hour_start::DATE) FROM training) AS flat
        FROM training GROUP BY 1, 2 HAVING count(*) * 1000 >= (SELECT count(*) FROM training))
    SELECT count(*) = 168 * (SELECT count(*) FROM areas) AND bool_and(actual = coalesce(n, 0) AND forecast >= 0),
        sqrt(avg((forecast - actual) ** 2)), sqrt(avg((flat - actual) ** 2))
    FROM f FULL JOIN areas USING (area_lat, area_lng)
    LEFT JOIN (SELECT *, count(*) AS n FROM starts GROUP BY ALL) USING (area_lat, area_lng, hour_start)"""
    is_valid, rmse, baseline_rmse = (
        run_sql(sql, data_dir, f=forecast_df).to_pylist()[0].values()
    )
    assert is_valid
    assert rmse <= allowed * baseline_rmse
    assert forecast_df.schema["forecast"].metadata == pytest.approx(
        {"rmse": rmse, "baseline_rmse": baseline_rmse}
    )


def test_holdout_rides_do_not_leak_into_forecast(spark, awkward_fleet):
    rides_df = FleetTables(spark, awkward_fleet).rides
    doubled_holdout_df = rides_df.union(
        rides_df.where(col("time_ride_start") >= get_holdout_start(rides_df))
    )
    assert_same_rows(
        *(
            demand.forecast_week(df).drop("actual")
            for df in (rides_df, doubled_holdout_df)
        )
    )


@pytest.mark.parametrize("fleet", ["sample_fleet", "awkward_fleet"])
def test_deployment_sites_cover_all_ride_starts_and_converge(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    sql = f"WITH {MEASURED_RIDES} SELECT start_lat::DOUBLE, start_lng::DOUBLE FROM measured WHERE kms < 20"
    points = run_sql(sql, data_dir).to_pandas().to_numpy()
    site_ids, lats, lngs, sizes, costs = zip(
        *collect_sorted_rows(queries.deployment_sites(spark, data_dir)), strict=True
    )
    sites = list(zip(lats, lngs, strict=True))
    sq_distances = ((points[:, None] - np.array(sites)) ** 2).sum(axis=2)
    cluster_points = [
        points[sq_distances.argmin(axis=1) == cluster_idx] for cluster_idx in range(60)
    ]
    assert (site_ids, sites) == (tuple(range(1, 61)), sorted(sites))
    assert sizes == tuple(map(len, cluster_points))
    assert sum(costs) == pytest.approx(sq_distances.min(axis=1).sum())
    assert sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in cluster_points
    ) >= 0.99 * sum(costs)


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    rng = Random(0)

    def make_ride(
        ride_id: str,
        hours=None,
        minutes=None,
        surcharge=0,
        lat=48.5,
        degrees_per_minute=0.002,
    ) -> tuple:
        minutes = minutes or rng.uniform(5, 20)
        route = (lat, 2.5, lat + degrees_per_minute * minutes, 2.5)
        return ride(
            ride_id,
            "v",
            hours or rng.uniform(2, 500),
            round(1 + 0.2 * minutes + surcharge, 2),
            minutes,
            route,
        )

    anomalies = [
        make_ride("price", surcharge=30),
        make_ride("speed", degrees_per_minute=0.02),
        make_ride("duration", minutes=150),
        make_ride("position", lat=-20.5),
        make_ride("service", hours=700),
    ]
    data_dir = write_fleet(
        tmp_path,
        rides=[
            *(make_ride(str(n)) for n in range(600)),
            *anomalies,
            make_ride("several", hours=700, surcharge=30),
        ],
        deployments=[("d", "v", at(0), at(1))],
        pickups=[("p", "v", "CODE01", at(600), at(600) + timedelta(hours=1))],
    )
    top_rows = (
        queries.ride_anomaly_scores(spark, data_dir)
        .orderBy(desc("anomaly_score"))
        .head(7)
    )
    assert top_rows[0].ride_id == "several"
    assert {row.ride_id: row.main_reason for row in top_rows[1:6]} == {
        ride_id: ride_id for ride_id, *_ in anomalies
    }
    assert top_rows[6].anomaly_score < 1


def test_each_edge_case_ride_has_one_finite_anomaly_score(
    spark, awkward_fleet, as_if_large
):
    scores = collect_sorted_rows(
        queries.ride_anomaly_scores(spark, awkward_fleet), "ride_id", "anomaly_score"
    )
    assert [row[:1] for row in scores] == collect_sorted_rows(
        FleetTables(spark, awkward_fleet).rides, "ride_id"
    )
    assert np.isfinite([score for _, score in scores]).all()


@pytest.mark.parametrize(
    "name", sorted(set(get_package_queries("kerbside.plans.models")) - {"fare_model"})
)
def test_empty_input_returns_no_predictions(spark, empty_fleet, name):
    assert getattr(queries, name)(spark, empty_fleet).collect() == []
