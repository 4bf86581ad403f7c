"""Test batch job output, idempotent reruns and recovery from interrupted runs."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, count_distinct

from tallyloom.jobs import (
    activity_mart,
    batch_alerts,
    daily_report,
    event_archive,
    experiment_readout,
    landing_ingest,
    messaging_snapshot,
    reach_summaries,
    report_backfill,
    results_sql,
    user_dimension,
    user_totals,
)
from tallyloom.operators.etl.enrichment import DuplicateKeyError
from tallyloom.operators.etl.merging import LoadMismatchError
from tallyloom.sources import folders
from tallyloom.sources.sinks import replace_partitions
from tallyloom.sources.tables import table_path
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    append_table_file,
    assert_matches_sql,
    assert_same_rows,
    at,
    list_parquet_files,
    hour,
    collect_sorted_rows,
    write_tables,
)

run_daily_report = partial(daily_report.run, as_of="2024-04-01")
run_batch_alerts = partial(batch_alerts.run, start="2024-03-15", end="2024-03-27")


def make_event(event_id, ts, event_type="view", user=1, received=None):
    return event_id, ts and at(ts), user, event_type, 1.0, None, at(received or ts)


def make_user(user_id):
    return user_id, 1, hour(0), hour(0), "ios", None, None, None, None


def make_landing_line(line_id, raw_line):
    return line_id, f"web-{line_id}.csv", "csv", hour(line_id), raw_line


def stop(*_arguments):
    raise InterruptedError


@pytest.mark.parametrize(
    "run",
    [
        pytest.param(run_daily_report, id="report"),
        pytest.param(run_batch_alerts, id="alerts"),
        pytest.param(
            partial(messaging_snapshot.run, as_of="2024-04-01"), id="messaging"
        ),
        pytest.param(partial(report_backfill.run, cutoff="2024-03-18"), id="backfill"),
        pytest.param(activity_mart.run, id="mart"),
        pytest.param(event_archive.run, id="archive"),
        pytest.param(experiment_readout.run, id="readout"),
        pytest.param(reach_summaries.run, id="reach"),
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, tmp_path, run):
    def count_rows_by_table():
        return {
            table.name: spark.read.parquet(str(table)).count()
            for table in tmp_path.iterdir()
            if table.is_dir()
        }

    first_run_rows = collect_sorted_rows(run(spark, awkward_dir, str(tmp_path)))
    row_counts = count_rows_by_table()
    assert first_run_rows
    assert_same_rows(run(spark, awkward_dir, str(tmp_path)), first_run_rows)
    assert count_rows_by_table() == row_counts


@pytest.mark.parametrize("run", [run_daily_report, activity_mart.run])
def test_duplicate_user_keys_fail_job_before_writing(spark, tmp_path, run):
    with pytest.raises(DuplicateKeyError, match="'user_id': 4"):
        run(
            spark,
            write_tables(tmp_path / "in", app_users=[make_user(4), make_user(4)]),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_report_quarantines_rejected_events_with_failed_rules(spark, tmp_path):
    events = [
        make_event(1, "2024-03-30"),
        make_event(2, "2024-03-30", "Share "),
        make_event(3, None, None, received="2024-03-30"),
    ]
    run_daily_report(
        spark, write_tables(tmp_path / "in", app_events=events), str(tmp_path)
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "event_id", "event_type", "failed_rules"
    )
    assert_same_rows(
        quarantine_df,
        [(2, "Share ", ["known_type"]), (3, None, ["has_ts", "known_type"])],
    )


def test_quarantine_keeps_rejected_events_of_any_age_without_duplicates_across_runs(
    spark, tmp_path
):
    invalid_events = [
        make_event(1, "2024-02-05", "share"),
        make_event(2, None, received="2024-03-30"),
        make_event(3, "2024-03-30", ""),
    ]
    input_dir = write_tables(tmp_path / "in", app_events=invalid_events * 2)
    for as_of in ("2024-03-31", "2024-04-01"):
        daily_report.run(spark, input_dir, str(tmp_path), as_of)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("event_id")
    ) == [(1,), (2,), (3,)]


def test_later_report_preserves_earlier_partitions_and_returns_only_current_period(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in",
        app_events=[make_event(1, "2024-03-10"), make_event(2, "2024-03-30")],
    )
    daily_report.run(spark, input_dir, str(tmp_path), "2024-03-11")
    files_before = list_parquet_files(tmp_path / "report")
    result = run_daily_report(spark, input_dir, str(tmp_path))
    assert files_before < list_parquet_files(tmp_path / "report")
    assert collect_sorted_rows(result.filter("metric = 'views'").select("line")) == [
        ("2024-03-30 unknown views: 1",)
    ]


def test_mart_loads_only_requested_date_range(spark, awkward_dir, tmp_path):
    result = activity_mart.run(
        spark, awkward_dir, str(tmp_path), "2024-02-19", "2024-03-01"
    )
    sql = f"FROM ({results_sql.ACTIVITY_MART_SQL}) WHERE day >= '2024-02-19' AND day < '2024-03-01'"
    assert_matches_sql(result, awkward_dir, sql)


def test_mart_fails_when_load_drops_rows(spark, awkward_dir, tmp_path, monkeypatch):
    def lossy_write(df, *args, **kwargs):
        return replace_partitions(df.filter("users > 1"), *args, **kwargs)

    monkeypatch.setattr(activity_mart, "replace_partitions", lossy_write)
    with pytest.raises(LoadMismatchError, match="missing"):
        activity_mart.run(spark, awkward_dir, str(tmp_path))


def test_backfill_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    events = [
        make_event(1, "2024-03-01"),
        make_event(2, "2024-03-02"),
        make_event(3, "2024-03-02", user=2, received="2024-03-18"),
    ]
    input_dir = write_tables(tmp_path / "in", app_events=events)
    report_backfill.run_initial_load(spark, input_dir, str(tmp_path), "2024-03-18")
    files_before = list_parquet_files(tmp_path / "daily")
    result = report_backfill.backfill_late_days(
        spark, input_dir, str(tmp_path), "2024-03-18"
    )
    assert collect_sorted_rows(result.drop("revenue")) == [
        (date(2024, 3, 1), 1, 1, 1, False),
        (date(2024, 3, 2), 2, 2, 1, True),
    ]
    assert {
        path.split("/")[0]
        for path in files_before & list_parquet_files(tmp_path / "daily")
    } == {"day=2024-03-01"}


def test_archive_reload_preserves_partitions_outside_date_range(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        app_events=[make_event(1, "2024-03-01"), make_event(2, "2024-03-02")],
    )
    event_archive.run(spark, input_dir, str(tmp_path))
    append_table_file(
        input_dir,
        "app_events",
        [make_event(3, "2024-03-01"), *[make_event(4, "2024-03-02", user=None)] * 2],
    )
    result = event_archive.run(spark, input_dir, str(tmp_path), start="2024-03-02")
    assert collect_sorted_rows(result) == [
        (date(2024, 3, 1), 1, 1, 0),
        (date(2024, 3, 2), 3, 2, 2),
    ]


def test_alerts_exclude_incidents_sent_since_last_run(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        app_events=[
            make_event(1, "2024-03-20 05:10"),
            make_event(2, "2024-03-23 05:10"),
        ],
    )
    assert run_batch_alerts(spark, input_dir, str(tmp_path)).count() == 2
    append_table_file(
        input_dir,
        "sent_alerts",
        [(1, "events", "all", at("2024-03-20 05:00"), hour(0), "chat")],
    )
    started_at = at("2024-03-23 05:00")
    result = run_batch_alerts(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(result) == [
        ("events", "all", started_at, started_at, 1, 1.0, "unknown", 1)
    ]


def test_later_alert_run_preserves_scores_of_lookback_day(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", app_events=[make_event(1, "2024-03-20 05:10")]
    )
    batch_alerts.run(spark, input_dir, str(tmp_path), "2024-03-19", "2024-03-21")
    batch_alerts.run(spark, input_dir, str(tmp_path), "2024-03-20", "2024-03-22")
    scores_df = spark.read.parquet(str(tmp_path / "scores")).filter("metric = 'events'")
    assert collect_sorted_rows(scores_df.groupBy("day").agg(count("is_anomaly"))) == [
        (date(2024, 3, day), 24) for day in (20, 21)
    ]


@pytest.mark.parametrize("periods", [[(18, 21), (18, 22)], [(18, 22), (20, 23)]])
def test_incident_spanning_period_boundary_is_not_split(spark, tmp_path, periods):
    timestamps = [
        "2024-03-20 23:10",
        "2024-03-21 00:10",
        "2024-03-21 00:11",
        "2024-03-21 01:10",
    ]
    input_dir = write_tables(
        tmp_path / "in",
        app_events=[make_event(event_id, ts) for event_id, ts in enumerate(timestamps)],
    )
    for start, end in periods:
        result = batch_alerts.run(
            spark, input_dir, str(tmp_path), f"2024-03-{start}", f"2024-03-{end}"
        )
    expected = [
        (
            "events",
            "all",
            at("2024-03-20 23:00"),
            at("2024-03-21 01:00"),
            3,
            2.0,
            "unknown",
            1,
        )
    ]
    assert collect_sorted_rows(result) == expected
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "outbox")).select(*result.columns)
        )
        == expected
    )


def test_user_upsert_handles_out_of_order_and_duplicate_updates(
    spark, awkward_dir, tmp_path
):
    users_path = table_path(awkward_dir, "app_users")
    updates = generate_edge_case_tables()["user_updates"]
    for batch_id, batch in enumerate([updates[120:], updates[:120], updates[60:]]):
        updates_path = append_table_file(
            tmp_path / f"in{batch_id}", "user_updates", batch
        )
        result = user_dimension.run(
            spark, users_path, updates_path, str(tmp_path / "out")
        )
    assert_matches_sql(result, awkward_dir, results_sql.UPSERTED_USERS_SQL)


def test_totals_resume_mid_month_and_count_interrupted_batch_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    events = generate_edge_case_tables()["app_events"]
    cutoff = at("2024-02-20")
    output_dir = str(tmp_path / "out")
    input_dir = write_tables(
        tmp_path / "in", app_events=[row for row in events if row[-1] < cutoff]
    )
    user_totals.run(spark, input_dir, output_dir)
    append_table_file(
        input_dir, "app_events", [row for row in events if row[-1] >= cutoff]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(folders, "publish_text", stop)
        user_totals.run(spark, input_dir, output_dir)
    user_totals.run(spark, input_dir, output_dir)
    files_before = list_parquet_files(output_dir)
    assert_matches_sql(
        user_totals.run(spark, input_dir, output_dir),
        awkward_dir,
        results_sql.USER_TOTALS_SQL,
    )
    assert list_parquet_files(output_dir) == files_before


def test_totals_handle_tied_out_of_order_and_duplicate_arrivals(spark, tmp_path):
    first_event = make_event(1, "2024-03-05 10:00")
    input_dir = write_tables(tmp_path / "in", app_events=[first_event])
    user_totals.run(spark, input_dir, str(tmp_path / "out"))
    append_table_file(
        input_dir,
        "app_events",
        [
            first_event,
            make_event(2, "2024-03-05 10:00"),
            make_event(3, "2024-02-10 10:00"),
        ],
    )
    result = user_totals.run(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(result.drop("revenue")) == [
        (1, at("2024-02-10 10:00"), at("2024-03-05 10:00"), 3, 2)
    ]


def test_ingest_handles_out_of_order_and_overlapping_batches(
    spark, awkward_dir, tmp_path
):
    lines = generate_edge_case_tables()["landing_lines"]
    output_dir = str(tmp_path / "out")
    for batch_id, batch in enumerate([lines[150:300], lines[300:], lines[:200]]):
        result = landing_ingest.run(
            spark,
            append_table_file(tmp_path / f"in{batch_id}", "landing_lines", batch),
            output_dir,
        )
    assert_matches_sql(result, awkward_dir, results_sql.LANDED_EVENTS_SQL)
    quarantine_df = landing_ingest.open_quarantine(spark, output_dir).read()
    assert quarantine_df.agg(count("*") == count_distinct("line_id")).first()[0]


def test_correction_can_move_only_event_out_of_partition(spark, tmp_path):
    landing_path = append_table_file(
        tmp_path,
        "landing_lines",
        [make_landing_line(1, "7,2024-03-01 10:00:00,1,view,1,")],
    )
    landing_ingest.run(spark, landing_path, str(tmp_path))
    append_table_file(
        tmp_path,
        "landing_lines",
        [make_landing_line(2, "7,2024-03-02 10:00:00,1,view,2,")],
    )
    result = landing_ingest.run(spark, landing_path, str(tmp_path), start=hour(2))
    assert collect_sorted_rows(result.select("event_id", "day", "value")) == [
        (7, date(2024, 3, 2), 2.0)
    ]


def test_rejected_lines_are_quarantined_with_file_name_raw_line_and_reason(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    lines = [
        make_landing_line(1, ""),
        make_landing_line(2, "7,2024"),
        make_landing_line(3, "pending,2024-02-30 10:00:00,1,view,1,"),
    ]
    assert landing_ingest.run(
        spark, append_table_file(tmp_path, "landing_lines", lines), str(tmp_path)
    ).isEmpty()
    quarantine_df = landing_ingest.open_quarantine(spark, str(tmp_path)).read()
    assert collect_sorted_rows(
        quarantine_df.select("file_name", "raw_line", "reason")
    ) == [
        ("web-2.csv", lines[1][-1], "malformed"),
        ("web-3.csv", lines[2][-1], "fails has_event_id, has_ts"),
    ]


def test_ingest_fails_on_unsupported_format(spark, tmp_path):
    landing_path = append_table_file(
        tmp_path, "landing_lines", [(1, "web.xml", "xml", hour(0), "<event/>")]
    )
    with pytest.raises(LoadMismatchError, match="1 lines landed"):
        landing_ingest.run(spark, landing_path, str(tmp_path))
