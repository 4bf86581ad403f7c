"""Tests for synthetic controls, validated against optimality conditions and a slow, independent reference solver."""

from datetime import date

import numpy as np
import pytest

from tallyloom.operators.experiments.synthetic import (
    solve_donor_weights,
    fit_synthetic_controls,
)
from tallyloom.plans import experiments
from tests.support import to_pandas, assert_same_rows, create_df, run_sql

DAYS = [date(2024, 3, day) for day in range(1, 5)]
DAILY_USERS_SQL = """
SELECT market, ts::DATE AS day, count(DISTINCT user_id) AS users FROM app_events JOIN app_users USING (user_id)
WHERE market IS NOT NULL AND ts >= '2024-02-05' AND ts < '2024-04-01' GROUP BY market, day
QUALIFY min(day) OVER (PARTITION BY market) < '2024-03-02'
"""


def reference_donor_weights(donors, target):
    """Solve for ridge-regularized donor weights on the simplex by pairwise coordinate descent."""
    hessian = donors @ donors.T + 0.1 * np.eye(len(donors))
    weights = np.full(len(donors), 1 / len(donors))
    while True:
        gradient = hessian @ weights - donors @ target
        best = gradient.argmin()
        worst = np.where(weights > 0, gradient, -np.inf).argmax()
        if gradient[worst] - gradient[best] < 1e-11:
            return weights
        curvature = (
            hessian[best, best] + hessian[worst, worst] - 2 * hessian[best, worst]
        )
        weights[[best, worst]] += np.array([1, -1]) * min(
            (gradient[worst] - gradient[best]) / curvature, weights[worst]
        )


def controls(spark, **counts):
    rows = [
        (market, day, count)
        for market in counts
        for day, count in zip(DAYS, counts[market])
        if count
    ]
    daily_df = create_df(spark, "market string, day date, users bigint", rows)
    return fit_synthetic_controls(
        daily_df, "market", "users", DAYS[0], DAYS[2], DAYS[3]
    )


@pytest.mark.parametrize("size", [1, 2, 23, 500])
def test_donor_weights_satisfy_kkt_conditions(size):
    rng = np.random.default_rng(size)
    for rate in np.repeat([0.02, 1, 50, 1e6], 25):
        counts = (
            rng.poisson(rate, (size + 1, 26))
            + np.eye(26)[rng.integers(26, size=size + 1)]
        )
        normalized = counts / counts.mean(axis=1, keepdims=True)
        weights = solve_donor_weights(normalized[1:], normalized[0], 0.1)
        gradient = (
            normalized[1:] @ (weights @ normalized[1:] - normalized[0]) + 0.1 * weights
        )
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        assert gradient[weights > 0].max() - gradient.min() < 1e-8


def test_market_counterfactuals_match_reference_solver(spark, sample_dir):
    result = experiments.market_counterfactuals(spark, sample_dir)
    assert_same_rows(
        result.where("users > 0").select("market", "day", "users"),
        run_sql(sample_dir, DAILY_USERS_SQL),
    )
    wide_pdf = to_pandas(result).pivot(index="market", columns="day")
    users = wide_pdf["users"].to_numpy(float)
    pre_period_means = users[:, :26].mean(axis=1, keepdims=True)
    normalized = users / pre_period_means
    donor_pools = [
        np.delete(normalized, market, axis=0) for market in range(len(users))
    ]
    expected = pre_period_means * [
        reference_donor_weights(donors[:, :26], target[:26]) @ donors
        for donors, target in zip(donor_pools, normalized)
    ]
    squared_errors = (users - expected) ** 2
    rmspe_ratios = np.sqrt(
        squared_errors[:, 26:].mean(axis=1) / squared_errors[:, :26].mean(axis=1)
    )
    assert users.shape[1] == 56
    np.testing.assert_allclose(wide_pdf["expected"], expected, atol=1e-7)
    np.testing.assert_allclose(
        wide_pdf["gap_ratio"].iloc[:, 0], rmspe_ratios, atol=1e-7
    )
    np.testing.assert_allclose(
        wide_pdf["p_value"].iloc[:, 0],
        [(rmspe_ratios >= ratio - 1e-6).mean() for ratio in rmspe_ratios],
    )


def test_perfect_fit_has_null_ratio_and_group_without_pre_period_data_is_excluded(
    spark,
):
    last_day_df = controls(spark, x=[1, 3, 4], y=[2, 6, 0], new=[0, 0, 9]).where(
        "day = '2024-03-03'"
    )
    assert_same_rows(
        last_day_df,
        [("x", DAYS[2], 4, 0.0, None, None), ("y", DAYS[2], 0, 8.0, None, None)],
    )


def test_fewer_than_two_groups_returns_no_rows(spark):
    assert controls(spark, x=[1, 2, 3]).isEmpty() and controls(spark).isEmpty()
