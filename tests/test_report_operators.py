"""Tests for report operators on small inputs with hand-computed expected results."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tallyloom.operators.ranking import compute_exact_quantiles
from tallyloom.operators.reports import audience, cohorts, kpis
from tests.support import assert_same_rows, at, create_df, hour, collect_sorted_rows


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        ("2024-01-01 00:00:00", 1, "view", 1.0),
        ("2024-01-01 00:14:59.999999", 1, "click", 2.0),
        ("2024-01-01 00:15:00", 1, "purchase", 10.1),
        ("2024-01-01 23:59:59.999999", 2, "view", 1.0),
        ("2024-01-02 00:00:00", 2, "click", 2.0),
        ("2024-01-04 09:00:00", 3, "purchase", 20.2),
        ("2024-01-04 10:00:00", 3, "view", 1.0),
        ("2024-01-04 11:00:00", None, "view", 1.0),
    ]
    schema = "ts timestamp, user_id bigint, event_type string, value double"
    return create_df(spark, schema, [(at(ts), *rest) for ts, *rest in rows])


def january(day):
    return date(2024, 1, day)


def test_null_user_id_counts_toward_events_but_not_users(events):
    assert collect_sorted_rows(kpis.compute_daily_kpis(events)) == [
        (january(1), 2, 4, 2, 1, 1, 0.5, Decimal("10.10")),
        (january(2), 1, 1, 0, 1, 0, None, Decimal("0.00")),
        (january(4), 1, 3, 2, 0, 1, 0.0, Decimal("20.20")),
    ]


def test_period_change_lags_by_calendar_day_not_by_row(events):
    metrics_df = kpis.unpivot_metrics(
        kpis.compute_daily_kpis(events), ["day"], ["events"]
    )
    changes_df = kpis.compute_period_change(metrics_df, ["metric"], [1]).select(
        "day", "abs_change", "rel_change"
    )
    assert_same_rows(
        changes_df,
        [(january(1), None, None), (january(2), -3, -0.75), (january(4), None, None)],
    )


def test_rolling_mean_ignores_missing_days(events):
    trends_df = kpis.with_trend_metrics(
        kpis.compute_daily_kpis(events), [], ["events"], days=3
    ).select("day", "events_mean_3d", "events_mtd")
    assert collect_sorted_rows(trends_df) == [
        (january(1), 4.0, 4),
        (january(2), 2.5, 5),
        (january(4), 2.0, 8),
    ]


def test_snapshot_includes_only_complete_days(events):
    metrics_df = kpis.unpivot_metrics(
        kpis.compute_daily_kpis(events), ["day"], ["ctr", "revenue"]
    )
    assert [
        line
        for (line,) in collect_sorted_rows(
            kpis.build_snapshot(metrics_df, "2024-01-04 18:00").select("line")
        )
    ] == [
        "2024-01-01 ctr: 0.5",
        "2024-01-01 revenue: 10.1",
        "2024-01-02 ctr: n/a",
        "2024-01-02 revenue: 0",
    ]


def test_rolling_active_users_fill_date_gaps_and_end_at_last_active_day(events):
    counts_df = audience.count_active_users(
        events.selectExpr("user_id", "to_date(ts) AS day"), days=2
    )
    assert collect_sorted_rows(counts_df) == [
        (january(1), 2, 2),
        (january(2), 1, 2),
        (january(3), 0, 1),
        (january(4), 1, 1),
    ]


def test_funnel_requires_ordered_steps_and_can_span_midnight(events):
    funnel_df = cohorts.compute_funnel(events, ["view", "click", "purchase"])
    assert_same_rows(
        funnel_df,
        [
            (1, "view", 3, 1.0, None),
            (2, "click", 2, 2 / 3, 2 / 3),
            (3, "purchase", 1, 1 / 3, 0.5),
        ],
    )


def test_funnel_step_must_be_strictly_between_previous_step_and_deadline(spark):
    second_view_times = {
        1: hour(0),
        2: hour(24),
        3: hour(24) - timedelta(microseconds=1),
    }
    rows = [
        (user_id, ts, "view")
        for user_id, second_ts in second_view_times.items()
        for ts in (hour(0), second_ts)
    ]
    funnel_df = cohorts.compute_funnel(
        create_df(spark, "user_id int, ts timestamp, event_type string", rows),
        ["view", "view"],
    )
    assert collect_sorted_rows(funnel_df.select("step", "users")) == [(1, 3), (2, 1)]


def test_exact_quantiles_match_numpy_across_distributions(spark):
    rng = random.Random(0)
    groups = {
        "single": [4.0],
        "tied": [0.0] * 70 + [-0.0, 1.0, 1.0],
        "narrow": [1e9 + rng.random() for _ in range(500)],
        None: [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)]
        + [5e-324],
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, float("nan")]
    ]
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.99, "most": 1.0}
    result = compute_exact_quantiles(
        create_df(spark, "name string, x double", rows), ["name"], "x", probabilities
    )
    expected = [
        (name, *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(result, expected, tolerance=1e-12)
