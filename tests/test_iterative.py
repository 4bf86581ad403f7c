"""Compare results that cannot be expressed in SQL against brute-force reference implementations."""

import math
import random
from collections import defaultdict
from statistics import mean, stdev

import numpy as np
import pytest

from tallyloom.operators.experiments.clusters import cluster_users
from tallyloom.plans import anomalies, experiments
from tallyloom.plans.experiments_sql import ADJUSTED_CLICKS_SQL
from tallyloom.plans.shared_sql import EVENT_LOG_CTE
from tests.support import (
    to_pandas,
    assert_same_rows,
    load_finite_series,
    create_df,
    md5_bucket,
    collect_sorted_rows,
    run_sql,
    settings,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_ewma_scores_match_recurrence(spark, any_dir):
    expected = []
    for series_key, points in load_finite_series(any_dir).items():
        level, variance = points[0][1], 0.0
        for index, (bucket, value) in enumerate(points):
            lower = level - 3 * math.sqrt(variance)
            upper = level + 3 * math.sqrt(variance)
            band = level, lower, upper, not lower - 1e-9 <= value <= upper + 1e-9
            expected.append(
                (*series_key, bucket, value, *(band if index >= 24 else [None] * 4))
            )
            residual = value - level
            level = level + 0.1 * residual
            variance = 0.9 * (variance + 0.1 * residual * residual)
    assert_same_rows(anomalies.ewma_scores(spark, any_dir), expected)


def test_sigma_clipped_baselines_iterate_until_convergence(spark, any_dir):
    expected = []
    for series_key, points in load_finite_series(any_dir).items():
        for hour_of_day in {bucket.hour for bucket, _ in points}:
            inliers = values = [
                value for bucket, value in points if bucket.hour == hour_of_day
            ]
            iterations = 0
            while len(inliers) > 1:
                inlier_mean, max_deviation = mean(inliers), 3 * stdev(inliers) + 1e-9
                next_inliers = [
                    value
                    for value in inliers
                    if abs(value - inlier_mean) <= max_deviation
                ]
                if next_inliers == inliers:
                    break
                inliers, iterations = next_inliers, iterations + 1
            stddev = stdev(inliers) if len(inliers) > 1 else None
            expected.append(
                (
                    *series_key,
                    hour_of_day,
                    len(values),
                    len(inliers),
                    iterations,
                    mean(inliers),
                    stddev,
                )
            )
    assert_same_rows(anomalies.clipped_baselines(spark, any_dir), expected)


def reference_binary_segmentation(points, depth=1):
    def cost(values):
        return np.square(values - values.mean()).sum()

    values = np.array([value for _, value in points])
    costs = {
        split: cost(values[:split]) + cost(values[split:])
        for split in range(48, len(values) - 47)
    }
    if not costs or len(set(values)) == 1 or min(costs.values()) >= 0.8 * cost(values):
        return []
    split = min(costs, key=costs.get)
    change_point = (
        points[split][0],
        depth,
        float(values[:split].mean()),
        float(values[split:].mean()),
    )
    return [
        change_point,
        *reference_binary_segmentation(points[:split], depth + 1),
        *reference_binary_segmentation(points[split:], depth + 1),
    ]


def test_level_shifts_match_brute_force_binary_segmentation(spark, any_dir):
    expected = [
        (*series_key, *change_point)
        for series_key, points in load_finite_series(any_dir).items()
        for change_point in reference_binary_segmentation(points)
    ]
    assert_same_rows(anomalies.level_shifts(spark, any_dir), expected)


def fit_least_squares(units_pdf):
    is_treated = (units_pdf.arm != "a").to_numpy()
    y = units_pdf.clicks.to_numpy(float)
    design_matrix = np.column_stack(
        [np.ones(len(units_pdf)), is_treated, units_pdf.pre_clicks, units_pdf.pre_views]
    )
    if (
        min(is_treated.sum(), (~is_treated).sum()) < 5
        or len(set(y)) == 1
        or np.linalg.matrix_rank(design_matrix) < 4
    ):
        return None, None, None
    pseudoinverse = np.linalg.pinv(design_matrix)
    residuals = y - design_matrix @ pseudoinverse @ y
    fit_stats = (
        pseudoinverse[1] @ y,
        np.linalg.norm(pseudoinverse[1] * residuals),
        1 - residuals.var() / y.var(),
    )
    return tuple(map(float, fit_stats))


def test_regression_adjustment_matches_least_squares(spark, any_dir):
    sql = f"""
        WITH {EVENT_LOG_CTE} SELECT *, (
            SELECT count(*) FROM log
            WHERE user_id = unit_id AND event_type = 'view' AND ts < starts_at AND ts >= starts_at - INTERVAL 14 DAY
        ) AS pre_views
        FROM ({ADJUSTED_CLICKS_SQL}) JOIN experiments USING (experiment)"""
    expected = []
    for experiment, units_pdf in to_pandas(run_sql(any_dir, sql)).groupby("experiment"):
        for arm in set(units_pdf.arm) - {"a"}:
            arm_sizes = [int((units_pdf.arm == name).sum()) for name in ("a", arm)]
            expected.append(
                (
                    experiment,
                    arm,
                    *arm_sizes,
                    *fit_least_squares(units_pdf[units_pdf.arm.isin(["a", arm])]),
                )
            )
    assert_same_rows(experiments.regression_adjusted_effects(spark, any_dir), expected)


def reference_connected_components(edges, user_ids):
    adjacency = defaultdict(set, {user_id: set() for user_id in user_ids})
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    rows, unvisited = [], set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for user_id in frontier for neighbour in adjacency[user_id]
            } - component
        unvisited -= component
        rows += [(user_id, min(component), len(component)) for user_id in component]
    return rows


def test_users_in_same_chat_cluster_get_same_arm(spark, any_dir):
    sql = "SELECT DISTINCT sender_id, receiver_id FROM chat_messages WHERE sender_id <> receiver_id"
    directed_edges = set(collect_sorted_rows(run_sql(any_dir, sql)))
    user_ids = [
        user_id
        for (user_id,) in collect_sorted_rows(
            run_sql(any_dir, "SELECT user_id FROM app_users")
        )
    ]
    memberships = reference_connected_components(
        [edge for edge in directed_edges if edge[::-1] in directed_edges], user_ids
    )
    expected = [
        (*row, "a" if md5_bucket("cluster1", row[1]) < 5000 else "b")
        for row in memberships
    ]
    assert_same_rows(experiments.cluster_assignments(spark, any_dir), expected)


def test_cluster_users_handles_long_chains_and_high_degree_nodes(spark):
    shuffled_ids = random.Random(3).sample(range(-500, 500), 1000)
    edges = [
        *zip(shuffled_ids, shuffled_ids[1:]),
        *zip(range(1000, 1999), range(1001, 2000)),
    ]
    edges += [(user_id, 9000) for user_id in range(3000, 4000)]
    edges_df = create_df(spark, "low bigint, high bigint", map(sorted, edges))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        result = cluster_users(
            edges_df.repartition(5),
            create_df(spark, "user_id bigint", [(0,), (7777,)]),
            chunk_size=40,
        )
    assert_same_rows(result, reference_connected_components(edges, [7777]))
