"""Tests that approximate results match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from functools import cache

import numpy as np
import pytest

from tallyloom.jobs import reach_summaries
from tallyloom.operators.experiments.resampling import compute_bootstrap_intervals
from tallyloom.plans import experiments, reports
from tallyloom.plans.experiments_sql import UNIT_METRICS_SQL
from tallyloom.plans.shared_sql import EVENT_LOG_CTE
from tests.support import to_pandas, create_df, collect_sorted_rows, run_sql


@pytest.fixture(params=["large", "awkward", "empty"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_last_column_close(estimated, exact, rel_tolerance):
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in collect_sorted_rows(rows)}
        for rows in (estimated, exact)
    )
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(3, rel_tolerance * count)
        for key, count in exact_counts.items()
    )


def test_rolling_active_user_estimates_are_within_five_percent(spark, any_dir):
    exact_sql = f"""
        WITH {EVENT_LOG_CTE}
        SELECT day + age::INT, length, count(DISTINCT user_id)
        FROM (SELECT DISTINCT day, user_id FROM log WHERE user_id IS NOT NULL),
             (VALUES (7), (30)) windows(length), range(30) ages(age)
        WHERE age < length AND day + age::INT <= (SELECT max(day) FROM log) GROUP BY ALL"""
    assert_last_column_close(
        reports.approximate_active_users(spark, any_dir),
        run_sql(any_dir, exact_sql),
        0.05,
    )


def test_reach_is_within_five_percent_and_event_counts_are_exact(spark, any_dir):
    exact_sql = f"""
        WITH {EVENT_LOG_CTE}
        SELECT grain, date_trunc(grain, ts)::DATE, place, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([market, 'all']) AS place FROM labelled), (VALUES ('week'), ('month')) grains(grain)
        WHERE user_id IS NOT NULL GROUP BY ALL"""
    assert_last_column_close(
        reach_summaries.reach_from_summaries(spark, any_dir),
        run_sql(any_dir, exact_sql),
        0.05,
    )


def test_percentiles_are_observed_values_within_rank_error(spark, any_dir):
    sql = f"""
        WITH {EVENT_LOG_CTE} SELECT day, event_type, list(value ORDER BY value) FROM log
        WHERE event_type IN ('view', 'purchase') AND value IS NOT NULL GROUP BY ALL"""
    values_by_group = {
        (day, event_type): values
        for day, event_type, values in collect_sorted_rows(run_sql(any_dir, sql))
    }
    result = collect_sorted_rows(reports.value_percentiles(spark, any_dir))
    assert sorted(row[:3] for row in result) == sorted(
        (*key, percentile) for key in values_by_group for percentile in (50, 90, 99)
    )
    for day, event_type, percentile, n, value in result:
        values = values_by_group[day, event_type]
        ranks = range(bisect_left(values, value) + 1, bisect_right(values, value) + 1)
        assert n == len(values)
        assert any(abs(rank - n * percentile / 100) <= 0.001 * n + 1 for rank in ranks)


def poisson_bootstrap_metrics(units, rng, replicates=8000):
    """Return an array per metric for one arm: the observed value followed by bootstrap replicates.

    Each replicate gives every unit an independent Poisson(1) weight.
    """
    weights = np.vstack([np.ones(len(units)), rng.poisson(1, (replicates, len(units)))])
    denominators = {
        "clicks": weights.sum(axis=1),
        "ctr": weights @ units["views"].to_numpy(float),
    }
    clicks = weights @ units["clicks"].to_numpy(float)
    return {
        metric: clicks / np.where(denominator == 0, np.nan, denominator)
        for metric, denominator in denominators.items()
    }


def test_bootstrap_matches_per_unit_poisson_reference(spark, any_dir):
    units = to_pandas(run_sql(any_dir, UNIT_METRICS_SQL))
    rng = np.random.default_rng(1)

    @cache
    def bootstrap_arm(experiment, arm):
        arm_units = units[(units.experiment == experiment) & (units.arm == arm)]
        return poisson_bootstrap_metrics(arm_units, rng) | {"size": len(arm_units)}

    treatment_arms = {
        (row.experiment, row.arm) for row in units.itertuples() if row.arm != "a"
    }
    result = collect_sorted_rows(experiments.bootstrap_intervals(spark, any_dir))
    assert len(result) == 2 * len(treatment_arms)
    for experiment, metric, arm, n_a, n_b, effect, ci_low, ci_high in result:
        control = bootstrap_arm(experiment, "a")
        treatment = bootstrap_arm(experiment, arm)
        observed_effect, *replicate_effects = treatment[metric] - control[metric]
        assert (n_a, n_b) == (control["size"], treatment["size"])
        assert effect == (
            None if np.isnan(observed_effect) else pytest.approx(observed_effect)
        )
        if effect is None or min(n_a, n_b) < 2:
            assert (ci_low, ci_high) == (None, None)
        else:
            bounds = np.nanpercentile(replicate_effects, [0.5, 6, 94, 99.5])
            assert bounds[0] - 1e-9 <= ci_low <= bounds[1] + 1e-9
            assert bounds[2] - 1e-9 <= ci_high <= bounds[3] + 1e-9


def test_bootstrap_depends_on_seed_but_not_row_order(spark):
    rows = [("e", "ab"[i % 2], i % 7, i % 11) for i in range(300)]

    def compute_intervals(input_rows, num_partitions, seed):
        units_df = create_df(
            spark, "experiment string, arm string, y bigint, x bigint", input_rows
        ).repartition(num_partitions)
        return collect_sorted_rows(
            compute_bootstrap_intervals(units_df, {"ratio": ("y", "x")}, 200, seed)
        )

    assert (
        compute_intervals(rows, 1, seed=0)
        == compute_intervals(rows[::-1], 5, seed=0)
        != compute_intervals(rows, 1, seed=1)
    )
