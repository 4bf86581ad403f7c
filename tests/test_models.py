"""Test model accuracy on held-out data and check for data leakage."""

import random

import numpy as np
import pandas as pd
import pytest

from tallyloom.operators.experiments.regression import predict_uplift
from tallyloom.operators.reports.behaviour import segment_users, refine_centroids
from tallyloom.plans import anomalies, experiments, reports
from tallyloom.plans.experiments_sql import UNIT_METRICS_SQL
from tallyloom.plans.shared_sql import CLICKS, EVENT_LOG_CTE, PURCHASES, VIEWS
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    compute_roc_auc,
    to_pandas,
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

POINTS_CTE = "points AS (SELECT DISTINCT metric, segment, bucket, value FROM metric_points WHERE isfinite(value))"
COUNT_COLUMNS = ["views", "clicks", "purchases", "active_days"]


@pytest.fixture(params=["awkward", "empty"])
def small_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "large"])
def realistic_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_churn_scores_meet_auc_and_calibration_targets_on_holdout(spark, realistic_dir):
    result = to_pandas(reports.churn_scores(spark, realistic_dir))
    assert compute_roc_auc(result.churned, result.score) >= 0.75
    assert abs(result.score.mean() - result.churned.mean()) <= 0.1


def test_every_recent_user_gets_a_churn_score(spark, small_dir):
    sql = """
        SELECT user_id, max(ts) < '2024-03-18' AS churned FROM app_events
        WHERE user_id IS NOT NULL AND ts >= '2024-02-19' AND ts < '2024-04-01'
        GROUP BY ALL HAVING min(ts) < '2024-03-18'"""
    scored_df = reports.churn_scores(spark, small_dir).where("score BETWEEN 0 AND 1")
    assert_matches_sql(scored_df.drop("score"), small_dir, sql)


def test_churn_scores_ignore_events_at_or_after_cutoff(spark, sample_dir, tmp_path):
    past_events = collect_sorted_rows(
        run_sql(sample_dir, "FROM app_events WHERE ts < '2024-03-18'")
    )
    score_dfs = [
        reports.churn_scores(spark, input_dir)
        for input_dir in (sample_dir, write_tables(tmp_path, app_events=past_events))
    ]
    assert_same_rows(*(result.drop("churned") for result in score_dfs), tolerance=1e-6)


def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(
    spark, realistic_dir
):
    result = to_pandas(reports.user_segments(spark, realistic_dir))
    features = np.log1p(result[COUNT_COLUMNS].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = pd.DataFrame(features).groupby(result.segment).mean()
    squared_distances = np.square(features[:, None] - centroids.to_numpy()).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        squared_distances[result.index, result.segment].sum()
        <= 0.35 * np.square(features).sum()
    )


def test_every_active_user_gets_a_segment(spark, small_dir):
    sql = f"""
        WITH {EVENT_LOG_CTE}
        SELECT user_id, {VIEWS} AS views, {CLICKS} AS clicks, {PURCHASES} AS purchases,
               count(DISTINCT day) AS active_days
        FROM log WHERE user_id IS NOT NULL GROUP BY ALL"""
    segmented_df = reports.user_segments(spark, small_dir).where(
        "segment BETWEEN 0 AND 3"
    )
    assert_matches_sql(segmented_df.drop("segment"), small_dir, sql)


@pytest.mark.parametrize(
    "views", [[5, 5, 5], [0, 0, 9], [0] * 50 + [1, 2, 3], [0] * 500 + [1, 2, 3, 10**9]]
)
def test_few_distinct_points_use_as_many_segments_as_possible(spark, views):
    users_df = create_df(
        spark, "views bigint, clicks bigint", [(count, 1) for count in views]
    )
    assignments = set(
        collect_sorted_rows(
            segment_users(users_df, ["views", "clicks"]).select("views", "segment")
        )
    )
    assert len(assignments) == len(set(views))
    assert {segment for _, segment in assignments} == set(
        range(min(4, len(assignments)))
    )


def test_forecasts_beat_median_baseline_and_intervals_cover_most_points(
    spark, realistic_dir
):
    sql = f"""
        WITH {POINTS_CTE} SELECT metric, segment, median(value) AS median, avg(abs(value)) AS scale
        FROM points WHERE bucket < '2024-03-25' GROUP BY ALL"""
    forecasts_pdf = to_pandas(anomalies.forecast_scores(spark, realistic_dir)).merge(
        to_pandas(run_sql(realistic_dir, sql))
    )
    forecast_error, baseline_error = (
        (
            (forecasts_pdf.value - forecasts_pdf[prediction_col]).abs()
            / forecasts_pdf.scale
        ).mean()
        for prediction_col in ("expected", "median")
    )
    assert forecast_error <= 0.9 * baseline_error
    assert 0.75 <= 1 - forecasts_pdf.is_anomaly.mean() <= 0.995
    assert (
        forecasts_pdf.is_anomaly
        == ~forecasts_pdf.value.between(forecasts_pdf.lower, forecasts_pdf.upper)
    ).all()


def test_every_series_with_enough_history_gets_a_finite_forecast(spark, small_dir):
    sql = f"""
        WITH {POINTS_CTE} FROM points SEMI JOIN (
            SELECT metric, segment FROM points WHERE bucket < '2024-03-25'
            GROUP BY ALL HAVING count(*) >= 168 AND bool_or(value <> 0)
        ) USING (metric, segment) WHERE bucket >= '2024-03-25'"""
    scored_df = anomalies.forecast_scores(spark, small_dir)
    finite_df = scored_df.where(
        "expected BETWEEN lower AND upper AND upper - lower < 1e300"
    )
    assert_matches_sql(
        finite_df.select("metric", "segment", "bucket", "value"), small_dir, sql
    )


@pytest.mark.parametrize(
    ("tables", "least"), [("sample_dir", 0.75), ("large_dir", 0.85)]
)
def test_outage_scores_meet_auc_target_on_holdout(spark, request, tables, least):
    result = to_pandas(anomalies.outage_scores(spark, request.getfixturevalue(tables)))
    assert compute_roc_auc(result.is_outage, result.score) >= least


def test_every_new_point_gets_an_outage_score(spark, small_dir):
    sql = f"""
        WITH {POINTS_CTE} SELECT metric, segment, bucket, EXISTS (
            FROM outage_tickets t
            WHERE (t.metric, t.segment) = (p.metric, p.segment) AND bucket >= started AND bucket < ended
        ) AS is_outage
        FROM points p WHERE bucket >= '2024-03-25'"""
    scored_df = anomalies.outage_scores(spark, small_dir).where("score BETWEEN 0 AND 1")
    assert_matches_sql(scored_df.drop("score"), small_dir, sql)


def test_future_values_and_tickets_do_not_leak_into_forecasts_or_earlier_outage_scores(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    cutoff = at("2024-03-25")
    perturbation_start = at("2024-03-26")
    perturbed_dir = write_tables(
        tmp_path,
        metric_points=[
            (
                (*row[:3], row[3] and row[3] * 50, row[4])
                if row[2] >= perturbation_start
                else row
            )
            for row in tables["metric_points"]
        ],
        outage_tickets=[row for row in tables["outage_tickets"] if row[3] < cutoff],
    )
    input_dirs = (awkward_dir, perturbed_dir)
    assert_same_rows(
        *(
            anomalies.forecast_scores(spark, input_dir).drop("value", "is_anomaly")
            for input_dir in input_dirs
        )
    )
    score_dfs = (
        anomalies.outage_scores(spark, input_dir).where(
            f"bucket < '{perturbation_start}'"
        )
        for input_dir in input_dirs
    )
    assert_same_rows(
        *(result.drop("is_outage") for result in score_dfs), tolerance=1e-6
    )


def generate_uplift_units(helped_gain, other_gain):
    rng, rows = random.Random(5), []
    for unit_id in range(4000):
        arm = rng.choice("ab")
        is_responder = float(rng.random() < 0.4)
        covariate = rng.gauss(0, 1)
        treatment_effect = (helped_gain if is_responder else other_gain) * (arm == "b")
        rows.append(
            (
                "e",
                unit_id,
                arm,
                is_responder,
                covariate,
                2 * covariate + treatment_effect + rng.gauss(0, 1),
            )
        )
    return rows


def compute_uplift_scores(spark, rows):
    units_df = create_df(
        spark,
        "experiment string, unit_id bigint, arm string, helped double, habit double, y double",
        rows,
    )
    return (
        to_pandas(predict_uplift(units_df, "y", ["helped", "habit"]))
        .set_index("unit_id")
        .sort_index()
    )


def test_uplift_recovers_heterogeneous_treatment_effects(spark):
    rows = generate_uplift_units(helped_gain=1.0, other_gain=-0.5)
    true_uplift = np.array([1.0 if row[3] else -0.5 for row in rows])
    assert np.abs(compute_uplift_scores(spark, rows).uplift - true_uplift).mean() < 0.15


def test_unit_outcome_does_not_leak_into_its_own_uplift(spark):
    rows = generate_uplift_units(0.0, 0.0)
    before = compute_uplift_scores(spark, rows)
    after = compute_uplift_scores(spark, [(*rows[0][:-1], 1e4), *rows[1:]])
    assert after.uplift[0] == pytest.approx(before.uplift[0])
    assert not np.allclose(after.uplift, before.uplift)


def test_uplift_returns_one_row_per_unit_and_treatment_comparison(spark, small_dir):
    sql = f"""
        WITH units AS ({UNIT_METRICS_SQL})
        SELECT experiment, treatment, unit_id, arm, ln(1 + clicks) AS outcome
        FROM units JOIN (SELECT DISTINCT experiment, arm AS treatment FROM units WHERE arm <> 'a') USING (experiment)
        WHERE arm IN ('a', treatment)"""
    scored_df = experiments.click_uplift(spark, small_dir)
    assert_matches_sql(
        scored_df.select("experiment", "treatment", "unit_id", "arm", "outcome"),
        small_dir,
        sql,
    )


def test_empty_cluster_centroid_is_reseeded_at_farthest_point(spark):
    points_df = spark.createDataFrame(
        [([float(x)], 1) for x in (0, 1, 10, 20, 30)],
        "position array<double>, count int",
    )
    assert sorted(refine_centroids(points_df, [[0.0], [0.0], [0.0], [-99.0]])) == [
        [0.5],
        [10.0],
        [20.0],
        [30.0],
    ]
