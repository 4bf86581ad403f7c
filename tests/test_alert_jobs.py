"""Tests for the alert queuing and review jobs, using synthetic data."""

import json
import math
from datetime import date

from tallyloom.jobs import alert_review, batch_alerts, release_health
from tests.support import (
    append_table_file,
    assert_same_rows,
    hour,
    collect_sorted_rows,
    write_tables,
)

MONDAY = date(2024, 3, 4)


def make_versioned_event(event_id, hour_offset, user_id, version, event_type="view"):
    return (
        event_id,
        hour(hour_offset),
        user_id,
        event_type,
        None,
        json.dumps({"app_version": version}),
        hour(hour_offset),
    )


def test_regression_alert_is_queued_once_and_retracted_after_late_events(
    spark, tmp_path
):
    old_version_events = [
        make_versioned_event(user_id, 1, user_id, "1.0") for user_id in range(30)
    ]
    new_version_events = [
        make_versioned_event(
            user_id, 1, user_id, "2.0", "error" if user_id % 2 else "view"
        )
        for user_id in range(30, 60)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        app_events=old_version_events + new_version_events + new_version_events,
    )
    output_dir = str(tmp_path / "out")
    z_score = 0.5 / math.sqrt(0.25 * 0.75 * 2 / 30)
    assert_same_rows(
        release_health.run(spark, input_dir, output_dir),
        [
            (MONDAY, "unknown", "1.0", 30, 0, 0.5, -z_score, False),
            (MONDAY, "unknown", "2.0", 30, 15, 0.5, z_score, True),
        ],
    )

    append_table_file(
        input_dir,
        "app_events",
        [
            make_versioned_event(100, 25, 1, "1.0"),
            make_versioned_event(101, 1, 31, "1.0"),
        ],
    )
    assert (
        release_health.run(spark, input_dir, output_dir, start="2024-03-05").count()
        == 1
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/outbox").select("day", "app_version")
    ) == [(MONDAY, "2.0")]

    assert release_health.run(spark, input_dir, output_dir).count() == 3
    assert spark.read.parquet(f"{output_dir}/outbox").isEmpty()


def test_review_merges_overlapping_or_adjacent_tickets_and_rerun_clears_stale_rows(
    spark, tmp_path
):
    ticket_intervals = [(0, 4), (1, 2), (4, 5), (6, 7), (20, 21), (30, None), (40, 40)]
    tickets = [
        (i, "errors", "s", hour(start), end and hour(end), None)
        for i, (start, end) in enumerate(ticket_intervals)
    ]
    alert_specs = [("s", 6, 6.5), ("s", 6, 20.5), ("s", 20, 23), (None, 1, 1)]
    alerts = [
        (i, "errors", segment, hour(start), hour(sent), None)
        for i, (segment, start, sent) in enumerate(alert_specs)
    ]
    output_dir = str(tmp_path / "out")

    review_df = alert_review.run(
        spark,
        write_tables(tmp_path / "in", outage_tickets=tickets, sent_alerts=alerts),
        output_dir,
    )
    assert_same_rows(review_df, [(MONDAY, "errors", 3, 420.0, 2, 210.0, 2, 1)])
    outages_df = spark.read.parquet(f"{output_dir}/outages").select(
        "started", "ended", "alert_id"
    )
    assert_same_rows(
        outages_df,
        [(hour(0), hour(5), 0), (hour(6), hour(7), 0), (hour(20), hour(21), None)],
    )
    invalid_tickets_df = spark.read.parquet(f"{output_dir}/unusable_tickets").select(
        "ticket_id", "failed_rules"
    )
    assert collect_sorted_rows(invalid_tickets_df) == [
        (5, ["is_closed"]),
        (6, ["ends_after_start"]),
    ]

    review_df = alert_review.run(
        spark, write_tables(tmp_path / "edited", sent_alerts=alerts), output_dir
    )
    assert_same_rows(review_df, [(MONDAY, "errors", 0, 0.0, 0, None, 2, 2)])
    assert all(
        spark.read.parquet(f"{output_dir}/{table}").isEmpty()
        for table in ("outages", "unusable_tickets")
    )


def test_sent_incident_is_removed_from_outbox(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", app_events=[make_versioned_event(1, 30, 1, "1.0")]
    )
    output_dir = str(tmp_path / "out")
    assert (
        batch_alerts.run(
            spark, input_dir, output_dir, "2024-03-04", "2024-03-06"
        ).count()
        == 1
    )
    append_table_file(
        input_dir, "sent_alerts", [(1, "events", "all", hour(30), hour(31), None)]
    )
    assert batch_alerts.run(
        spark, input_dir, output_dir, "2024-03-04", "2024-03-06"
    ).isEmpty()
    assert spark.read.parquet(f"{output_dir}/outbox").isEmpty()
