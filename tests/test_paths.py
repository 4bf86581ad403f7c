"""Test session path analysis, including sessions that are split into chunks."""

import random

from tallyloom.operators.etl.activity import SESSION_GAP
from tallyloom.operators.reports import paths
from tallyloom.plans import reports
from tallyloom.plans.inputs import load_events
from tallyloom.plans.reports_sql import VISIT_PATHS_SQL
from tests.support import assert_matches_sql, assert_same_rows, hour, write_tables


def write_event_log(input_dir, actions):
    events = [
        (i, hour(hour_offset), user_id, event_type, None, None, hour(hour_offset))
        for i, (user_id, hour_offset, event_type) in enumerate(actions)
    ]
    return write_tables(input_dir, app_events=events)


def test_consecutive_duplicate_actions_collapse_and_session_ends_only_when_gap_is_exceeded(
    spark, tmp_path
):
    input_dir = write_event_log(
        tmp_path,
        [
            (1, 0, "view"),
            (1, 0.5, " VIEW"),
            (1, 1, "view"),
            (1, 1.5, None),
            (1, 2.01, "view"),
        ],
    )
    assert_same_rows(
        reports.visit_paths(spark, input_dir, longest=2),
        [
            ("start>view", 2, 2, 2, 1, 1.0),
            ("view>other", 2, 1, 1, 1, 0.5),
            ("view>end", 2, 1, 1, 1, 0.5),
            ("other>end", 2, 1, 1, 1, 1.0),
        ],
    )


def test_skewed_user_with_identical_timestamps_is_chunked_without_changing_paths(
    spark, tmp_path
):
    choice = random.Random(0).choice
    same_ts_actions = [
        (1, 5, choice(["view", "view", "click", "error"])) for _ in range(2000)
    ]
    background_actions = [
        (i % 3, choice(range(200)) / 4, choice(["view", "view", "view", "click"]))
        for i in range(600)
    ]
    input_dir = write_event_log(tmp_path, same_ts_actions + background_actions)
    assert_matches_sql(
        reports.visit_paths(spark, input_dir), input_dir, VISIT_PATHS_SQL
    )
    assert (
        paths._pieces(load_events(spark, input_dir), SESSION_GAP)
        .filter("length(_letters) > 500")
        .isEmpty()
    )
