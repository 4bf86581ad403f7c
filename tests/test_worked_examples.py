"""Test analyses against hand-calculated results on small input tables."""

import math
from decimal import Decimal

from tallyloom.plans import anomalies, experiments, reports
from tests.support import (
    append_table_file,
    assert_same_rows,
    hour,
    collect_sorted_rows,
    write_tables,
)

MONDAY = hour(0).date()
TUESDAY = hour(24).date()
NEXT_MONDAY = hour(168).date()
TWO_DAY_EXPERIMENT = [
    (
        "test",
        None,
        hour(0),
        hour(48),
        [{"arm": "a", "weight": 5000}, {"arm": "b", "weight": 5000}],
    )
]


def make_events(*event_specs):
    """Build event rows from (hour offset, user ID, event type, count) tuples, with an optional value and screen."""
    rows = []
    for offset, user_id, event_type, count, *optional_fields in event_specs:
        value, screen = (*optional_fields, None, None)[:2]
        rows += [
            (
                hour(offset),
                user_id,
                event_type,
                value,
                screen and f'{{"screen": "{screen}"}}',
                hour(offset),
            )
        ] * count
    return [(event_id, *row) for event_id, row in enumerate(rows)]


def make_profile(user_id, os="ios", market="DE"):
    return user_id, 1, hour(0), hour(0), os, "ads", market, None, None


def test_attributes_purchase_to_last_click_within_24_hours(spark, tmp_path):
    events = make_events(
        (1, 1, "click", 1, None, "feed"),
        (2, 1, "click", 1, None, "search"),
        (2, 1, "purchase", 1, 10.0),
        (25, 1, "purchase", 1, 5.5),
        (26, 1, "purchase", 1, 3.0),
        (3, 2, "purchase", 1, 1.0),
    )
    assert_same_rows(
        reports.revenue_by_last_click(spark, write_tables(tmp_path, app_events=events)),
        [
            (MONDAY, "search", 2, Decimal("15.50")),
            (MONDAY, "(direct)", 2, Decimal("4.00")),
        ],
    )


def test_area_rollup_aggregates_markets_by_local_date(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        app_events=make_events(
            (23, 1, "purchase", 2, 2.0), (23, 2, "view", 1), (25, 2, "view", 1)
        ),
        app_users=[make_profile(1, market="DE"), make_profile(2, market="UK")],
        markets=[("DE", "Germany", "Europe", 60), ("UK", "Britain", "Europe", 0)],
    )
    zero_revenue = Decimal("0.00")
    de_revenue = Decimal("4.00")
    assert_same_rows(
        reports.area_rollup(spark, data_dir),
        [
            (MONDAY, "market", "Europe", "UK", 1, 1, zero_revenue),
            (MONDAY, "area", "Europe", "all", 1, 1, zero_revenue),
            (MONDAY, "total", "all", "all", 1, 1, zero_revenue),
            (TUESDAY, "market", "Europe", "DE", 2, 1, de_revenue),
            (TUESDAY, "market", "Europe", "UK", 1, 1, zero_revenue),
            (TUESDAY, "area", "Europe", "all", 3, 2, de_revenue),
            (TUESDAY, "total", "all", "all", 3, 2, de_revenue),
        ],
    )


def test_decomposes_ctr_change_into_mix_and_rate_effects(spark, tmp_path):
    # Overall CTR rises from 4/20 to 9/20. The ios share of views grows from 50% to 75%, and its CTR from 0.4 to 8/15.
    baseline_week = (0, 1, "view", 10), (0, 1, "click", 4), (0, 2, "view", 10)
    current_week = (
        (168, 1, "view", 15),
        (168, 1, "click", 8),
        (168, 2, "view", 5),
        (168, 2, "click", 1),
    )
    data_dir = write_tables(
        tmp_path,
        app_events=make_events(*baseline_week, *current_week),
        app_users=[make_profile(1), make_profile(2, "tv")],
    )
    assert_same_rows(
        anomalies.ctr_decomposition(spark, data_dir),
        [(NEXT_MONDAY, "ios", 0.05, 0.10, 0.25), (NEXT_MONDAY, "tv", 0.05, 0.05, 0.25)],
    )


def test_top_root_cause_is_simplest_slice_with_largest_deviation(spark, tmp_path):
    # Total events double from 8 to 16, so the expected count per OS is 8. tv has 2, which scores 6 * 6 / (2 + 8).
    events = make_events(
        (0, 1, "view", 4), (0, 2, "view", 4), (168, 1, "view", 14), (168, 2, "view", 2)
    )
    data_dir = write_tables(
        tmp_path, app_events=events, app_users=[make_profile(1), make_profile(2, "tv")]
    )
    result_df = anomalies.root_causes(spark, data_dir, k=1)
    assert_same_rows(result_df, [(NEXT_MONDAY, 1, "tv", "*", "*", 2, 4, 8.0, 3.6)])


def test_cumulative_effects_compare_running_totals(spark, tmp_path):
    # Per-user click totals are a = (1, 0), b = (3, 0) after day 1 and a = (1, 3), b = (4, 6) after day 2.
    clicks = [(0, 0, 1), (0, 2, 3), (24, 1, 3), (24, 2, 1), (24, 3, 6)]
    data_dir = write_tables(
        tmp_path,
        app_events=make_events(
            *((offset, user_id, "click", count) for offset, user_id, count in clicks)
        ),
        exposures=[
            (user_id, "test", user_id, arm, hour(0))
            for user_id, arm in enumerate("aabb")
        ],
        experiments=TWO_DAY_EXPERIMENT,
    )
    assert_same_rows(
        experiments.cumulative_effects(spark, data_dir).select(
            "day", "n_a", "n_b", "effect", "statistic"
        ),
        [
            (MONDAY, 2, 2, 1.0, 1 / math.sqrt(2.5)),
            (TUESDAY, 2, 2, 3.0, 3 / math.sqrt(2)),
        ],
    )


def test_later_exposures_do_not_change_earlier_sequential_test_results(spark, tmp_path):
    user_ids = range(62)
    data_dir = write_tables(
        tmp_path,
        app_events=make_events(
            *(
                (1, user_id, "click", user_id % 2 + (user_id < 2))
                for user_id in user_ids
            )
        ),
        exposures=[
            (user_id, "test", user_id, "ab"[user_id % 2], hour(0))
            for user_id in user_ids
        ],
        experiments=TWO_DAY_EXPERIMENT,
    )
    first_day_result = collect_sorted_rows(
        experiments.sequential_tests(spark, data_dir)
    )[0]
    append_table_file(
        data_dir,
        "exposures",
        [(100 + user_id, "test", user_id, "b", hour(30)) for user_id in (2, 4)],
    )
    assert first_day_result[2:5] == (MONDAY, 31, 31) and first_day_result[-1]
    assert_same_rows(
        collect_sorted_rows(experiments.sequential_tests(spark, data_dir))[:1],
        [first_day_result],
    )
