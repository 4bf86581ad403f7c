"""Tests for streaming jobs, whose results must not depend on micro-batch size or restarts."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tallyloom.sources.schemas import TABLE_SCHEMAS
from tallyloom.streaming import alerts, etl, experiments, reports, results_sql
from tallyloom.streaming.files import Pace, stream_table
from tallyloom.streaming.operators import closed_sessions, deduplicate_locally
from tests.support import (
    append_table_file,
    assert_matches_sql,
    assert_same_rows,
    at,
    list_parquet_files,
    hour,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

ONE_MICROSECOND = timedelta(microseconds=1)
ARRIVAL_SORT_KEYS = {
    "app_events": lambda row: row[-1],
    "billing_charges": lambda row: row[-1],
    "user_updates": lambda row: row[-1],
    "metric_points": lambda row: (row[-1], row[2]),
    "exposures": lambda row: row[0] % 7,
}
LIVE_JOBS = [
    pytest.param(
        etl.run_ingest,
        etl.ingested_events,
        results_sql.INGESTED_EVENTS_SQL,
        id="ingest",
    ),
    pytest.param(
        etl.run_sessions,
        etl.ended_sessions,
        results_sql.ENDED_SESSIONS_SQL,
        id="sessions",
    ),
    pytest.param(
        etl.run_billing_match,
        etl.unbilled_purchases,
        results_sql.UNBILLED_PURCHASES_SQL,
        id="billing",
    ),
    pytest.param(
        etl.run_user_upsert,
        etl.current_users,
        results_sql.CURRENT_USERS_SQL,
        id="users",
    ),
    pytest.param(
        alerts.run_metrics,
        alerts.quarter_hour_metrics,
        results_sql.QUARTER_HOUR_METRICS_SQL,
        id="metrics",
    ),
    pytest.param(
        alerts.run_detection,
        alerts.live_scores,
        results_sql.LIVE_SCORES_SQL,
        id="scores",
    ),
    pytest.param(
        alerts.run_alerts,
        alerts.live_incidents,
        results_sql.LIVE_INCIDENTS_SQL,
        id="alerts",
    ),
    pytest.param(
        reports.run_daily_kpis,
        reports.live_daily_kpis,
        results_sql.LIVE_DAILY_KPIS_SQL,
        id="kpis",
    ),
    pytest.param(
        experiments.run_enrolment,
        experiments.live_enrolment,
        results_sql.LIVE_ENROLMENT_SQL,
        id="arms",
    ),
]


def delete_last_commits(output_dir):
    """Delete each stream's latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(output_dir).glob("_checkpoints/*/commits"):
        batch_ids = [
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        ]
        for name in (
            (f"{max(batch_ids)}", f".{max(batch_ids)}.crc") if batch_ids else ()
        ):
            (commits_dir / name).unlink(missing_ok=True)


def replay_with_failures(spark, run_job, source_dir, base_dir):
    """Replay each streamed table as three files, with a crash after the first and redelivered rows in the last."""
    tables = {
        name: collect_sorted_rows(run_sql(source_dir, f"FROM {name}"))
        for name in TABLE_SCHEMAS
    }
    streams = {
        name: sorted(tables.pop(name), key=sort_key)
        for name, sort_key in ARRIVAL_SORT_KEYS.items()
    }
    first_chunks = {name: rows[: len(rows) // 3] for name, rows in streams.items()}
    input_dir = write_tables(base_dir / "in", **tables, **first_chunks)
    output_dir = str(base_dir / "out")
    run_job(spark, input_dir, output_dir, Pace(files_per_batch=1))
    delete_last_commits(output_dir)
    for name, rows in streams.items():
        chunk_size = len(rows) // 3
        append_table_file(input_dir, name, rows[chunk_size : 2 * chunk_size])
        append_table_file(
            input_dir,
            name,
            rows[2 * chunk_size :] if name == "billing_charges" else rows,
        )
    return run_job(spark, input_dir, output_dir, Pace(files_per_batch=1))


@pytest.mark.parametrize(("run", "whole", "sql"), LIVE_JOBS)
def test_backfill_matches_sql(spark, sample_dir, run, whole, sql):
    assert_matches_sql(whole(spark, sample_dir), sample_dir, sql)


@pytest.mark.parametrize(("run", "whole", "sql"), LIVE_JOBS)
def test_results_are_unaffected_by_batching_restarts_and_redelivery(
    spark, awkward_dir, tmp_path, run, whole, sql
):
    assert_matches_sql(
        replay_with_failures(spark, run, awkward_dir, tmp_path), awkward_dir, sql
    )


@pytest.mark.thorough
@pytest.mark.parametrize(("run", "whole", "sql"), LIVE_JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, run, whole, sql):
    assert_matches_sql(whole(spark, empty_dir), empty_dir, sql)


def assert_sliding_users(result, data_dir):
    exact_counts = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(
            run_sql(data_dir, results_sql.EXACT_SLIDING_USERS_SQL)
        )
    }
    approx_rows = collect_sorted_rows(result)
    assert sorted(row[:-1] for row in approx_rows) == sorted(exact_counts)
    assert all(
        abs(row[-1] - exact_counts[row[:-1]]) <= max(3, 0.1 * exact_counts[row[:-1]])
        for row in approx_rows
    )


def test_sliding_window_has_approximate_user_counts_and_exact_event_counts(
    spark, sample_dir
):
    assert_sliding_users(alerts.sliding_users(spark, sample_dir), sample_dir)


def test_sliding_users_stay_accurate_across_batches_and_restarts(
    spark, awkward_dir, tmp_path
):
    assert_sliding_users(
        replay_with_failures(spark, alerts.run_sliding_users, awkward_dir, tmp_path),
        awkward_dir,
    )


def test_ingest_quarantines_untimely_rows_unchanged(spark, awkward_dir, tmp_path):
    etl.run_ingest(spark, awkward_dir, str(tmp_path))
    quarantined_sql = f"FROM app_events ANTI JOIN ({results_sql.INGESTED_EVENTS_SQL}) USING (event_id)"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "set_aside")), awkward_dir, quarantined_sql
    )


def test_repair_archives_each_timestamped_event_exactly_once(spark, data_dir):
    assert_matches_sql(
        etl.repaired_archive(spark, data_dir),
        data_dir,
        results_sql.REPAIRED_ARCHIVE_SQL,
    )


def test_deduplicates_within_partitions_before_shuffle(spark):
    df = spark.range(0, 3000, 1, 2).selectExpr(
        "if(id % 3 = 0, -1, id) AS event_id", "'kept' AS payload"
    )
    deduplicated_rows = collect_sorted_rows(deduplicate_locally(df, ["event_id"]))
    assert set(deduplicated_rows) == set(collect_sorted_rows(df))
    assert deduplicated_rows.count((-1, "kept")) == 2


def make_event(event_id, ts, user=1, event_type="view"):
    return event_id, ts, user, event_type, 2.0, None, ts


def test_window_is_emitted_only_after_it_closes(spark, tmp_path):
    close_ts = at("2024-03-04 00:25")
    input_dir = write_tables(
        tmp_path / "in",
        app_events=[make_event(1, hour(0)), make_event(2, close_ts - ONE_MICROSECOND)],
    )
    assert alerts.run_metrics(spark, input_dir, str(tmp_path / "out")).isEmpty()
    append_table_file(input_dir, "app_events", [make_event(3, close_ts)])
    result = alerts.run_metrics(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(result.select("bucket", "events")) == [(hour(0), 1)]


@pytest.mark.parametrize("newest", [hour(5), hour(5) + 500 * ONE_MICROSECOND])
def test_session_closes_only_when_over_40_minutes_behind_latest_event(
    spark, tmp_path, newest
):
    cutoff = newest - timedelta(minutes=40)
    gap = timedelta(minutes=30)
    user_times = [
        (1, cutoff - ONE_MICROSECOND - gap),
        (1, cutoff - ONE_MICROSECOND),
        (2, cutoff - gap - ONE_MICROSECOND),
        (2, cutoff),
        (3, newest),
        (None, hour(9)),
    ]
    events = [
        make_event(event_id, ts, user) for event_id, (user, ts) in enumerate(user_times)
    ]
    result = etl.ended_sessions(spark, write_tables(tmp_path, app_events=events))
    assert_same_rows(
        result,
        [
            (1, user_times[0][1], user_times[1][1], 2),
            (2, user_times[2][1], user_times[2][1], 1),
        ],
    )


@pytest.mark.parametrize("newest", [hour(5), hour(5) + 500 * ONE_MICROSECOND])
def test_unbilled_purchase_is_emitted_only_when_over_70_minutes_behind_both_streams(
    spark, tmp_path, newest
):
    cutoff = newest - timedelta(minutes=70)
    purchases = [
        make_event(event_id, ts, event_type="purchase")
        for event_id, ts in enumerate([cutoff - ONE_MICROSECOND, cutoff, hour(9)])
    ]
    charges = [(1, 99, 1, Decimal(1), newest), (2, None, 1, Decimal(1), hour(9))]
    result = etl.unbilled_purchases(
        spark, write_tables(tmp_path, app_events=purchases, billing_charges=charges)
    )
    assert collect_sorted_rows(result.select("event_id")) == [(0,)]


@pytest.mark.parametrize("year", [2124, 9999])
def test_far_future_charge_does_not_block_matching_or_drop_later_charges(
    spark, tmp_path, year
):
    purchases = [
        make_event(event_id, hour(2 * event_id), event_type="purchase")
        for event_id in range(4)
    ]
    future_charge = (1, 0, 1, Decimal(1), at(f"{year}-01-01"))
    input_dir = write_tables(
        tmp_path / "in", app_events=purchases[:2], billing_charges=[future_charge]
    )
    assert collect_sorted_rows(
        etl.run_billing_match(spark, input_dir, str(tmp_path / "out")).select(
            "event_id"
        )
    ) == [(0,)]
    append_table_file(input_dir, "app_events", purchases[2:])
    append_table_file(
        input_dir,
        "billing_charges",
        [(2 + n, 1, 1, Decimal(1), hour(3) - ONE_MICROSECOND) for n in range(500)],
    )
    assert collect_sorted_rows(
        etl.run_billing_match(spark, input_dir, str(tmp_path / "out")).select(
            "event_id"
        )
    ) == [(0,), (2,)]


def run_with_out_of_order_event(spark, run_job, base_dir):
    """Append three files, running the job after each. The last file contains the earliest event."""
    input_dir = write_tables(base_dir / "in")
    output_dir = str(base_dir / "out")
    for event_id in (5, 6, 0):
        append_table_file(
            input_dir, "app_events", [make_event(event_id, hour(event_id))]
        )
        run_job(spark, input_dir, output_dir)
    return output_dir


def test_events_from_late_arriving_file_are_archived(spark, tmp_path):
    archive_df = etl.run_repair(
        spark, run_with_out_of_order_event(spark, etl.run_ingest, tmp_path)
    )
    assert collect_sorted_rows(archive_df) == [(hour(0).date(), 3, 3, 0)]


def test_rows_dropped_by_watermark_are_reported(spark, tmp_path, caplog):
    late_rows_df = spark.read.json(
        f"{run_with_out_of_order_event(spark, alerts.run_metrics, tmp_path)}/late_rows"
    )
    assert collect_sorted_rows(late_rows_df.select("stream", "rows")) == [
        ("metrics", 1)
    ]
    assert "left out 1 rows" in caplog.text


def test_default_spark_session_uses_disk_backed_state_store(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", app_events=[make_event(1, hour(0))])
    alerts.run_metrics(spark.newSession(), input_dir, str(tmp_path))
    assert list(tmp_path.glob("_checkpoints/metrics/state/**/*.changelog"))


def run_session_query(spark, base_dir):
    """Sessionize a single-event stream and return the terminated query."""
    input_dir = write_tables(base_dir / "in", app_events=[make_event(1, hour(0))])
    writer = closed_sessions(
        stream_table(spark, input_dir, "app_events")
    ).writeStream.format("noop")
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(base_dir / "out")
    )
    query.awaitTermination()
    return query


def test_sessionization_shuffles_only_one_timestamp_column(spark, tmp_path, capsys):
    run_session_query(spark, tmp_path).explain()
    shuffle_projection = re.search(
        r"hashpartitioning\(event_id.*?Project \[(.*?)\]",
        capsys.readouterr().out,
        re.DOTALL,
    )[1]
    assert re.findall(r"(\w+)#\d+L?(?:,|$)", shuffle_projection) == [
        "event_id",
        "user_id",
        "_at",
    ]


@pytest.mark.parametrize("asked", [False, True])
def test_total_state_rows_are_tracked_only_when_enabled(spark, tmp_path, asked):
    session = spark.newSession()
    if asked:
        session.conf.set(
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
        )
    state_operators = (
        run_session_query(session, tmp_path).recentProgress[0].stateOperators
    )
    assert [(op.numRowsUpdated, op.numRowsTotal) for op in state_operators] == [
        (1, int(asked))
    ] * 2


def test_sessions_skip_null_user_or_timestamp_and_deduplicate_across_runs(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    assert etl.run_sessions(spark, input_dir, output_dir).isEmpty()
    session_events = [
        make_event(1, hour(1) - ONE_MICROSECOND),
        make_event(2, hour(1), event_type=None),
    ]
    append_table_file(
        input_dir,
        "app_events",
        [
            *session_events,
            *session_events,
            make_event(3, hour(1), user=None),
            (*make_event(4, None)[:-1], hour(1)),
        ],
    )
    assert etl.run_sessions(spark, input_dir, output_dir).isEmpty()
    append_table_file(
        input_dir,
        "app_events",
        [
            *session_events,
            make_event(5, hour(1) + ONE_MICROSECOND),
            make_event(6, hour(3)),
        ],
    )
    assert collect_sorted_rows(etl.run_sessions(spark, input_dir, output_dir)) == [
        (1, hour(1) - ONE_MICROSECOND, hour(1) + ONE_MICROSECOND, 3)
    ]


def test_state_store_does_not_preallocate_disk(spark, tmp_path):
    session = stream_table(
        spark.newSession(), write_tables(tmp_path), "app_events"
    ).sparkSession
    assert (
        session.conf.get(
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "true"
        )
        == "false"
    )


def test_alerts_count_null_user_or_type_but_drop_null_timestamps_and_duplicates(
    spark, tmp_path
):
    events = [
        make_event(1, hour(0), user=None),
        make_event(2, hour(0), event_type=None),
        (*make_event(3, None)[:-1], hour(0)),
    ]
    input_dir = write_tables(tmp_path / "in", app_events=events * 2)
    output_dir = str(tmp_path / "out")
    assert alerts.run_alerts(spark, input_dir, output_dir).isEmpty()
    append_table_file(
        input_dir,
        "app_events",
        [
            *events,
            make_event(4, hour(1) - ONE_MICROSECOND, event_type=" VIEW"),
            make_event(5, hour(2)),
        ],
    )
    assert alerts.run_alerts(spark, input_dir, output_dir).isEmpty()
    scores_df = spark.read.parquet(f"{output_dir}/hourly_scores").select(
        "segment", "bucket", "value"
    )
    assert collect_sorted_rows(scores_df) == [
        ("other", hour(0), 1.0),
        ("view", hour(0), 2.0),
    ]


def test_late_event_rewrites_only_its_day_partition(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", app_events=[make_event(1, hour(0)), make_event(2, hour(24))]
    )
    reports.run_daily_kpis(spark, input_dir, str(tmp_path / "out"))
    files_before = list_parquet_files(tmp_path / "out/kpis")
    append_table_file(
        input_dir,
        "app_events",
        [make_event(3, hour(1), user=2), make_event(1, hour(0))],
    )
    result = reports.run_daily_kpis(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(result.select("day", "dau", "events")) == [
        (hour(0).date(), 2, 2),
        (hour(24).date(), 1, 1),
    ]
    assert {
        path.split("/")[0]
        for path in files_before & list_parquet_files(tmp_path / "out/kpis")
    } == {"day=2024-03-05"}
    latest_layer_df = spark.read.parquet(str(max((tmp_path / "out/totals").iterdir())))
    assert collect_sorted_rows(latest_layer_df.select("day", "dau", "events")) == [
        (hour(0).date(), 1, 1)
    ]


def test_detector_state_retains_one_day_per_series(spark, sample_dir, tmp_path):
    alerts.run_detection(spark, sample_dir, str(tmp_path))
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "_checkpoints/scores")
    )
    assert collect_sorted_rows(
        state_df.selectExpr("size(value.groupState.history)").distinct()
    ) == [(24,)]


def test_polling_job_ingests_new_files_until_stopped(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        app_events=[make_event(index, hour(index)) for index in range(30)],
    )
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            alerts.run_alerts,
            spark,
            input_dir,
            str(tmp_path / "out"),
            Pace(poll_seconds=1),
        )
        try:
            while len(spark.streams.active) < 3 and not job.done():
                time.sleep(0.1)
            append_table_file(
                input_dir,
                "app_events",
                [
                    make_event(30, hour(30)),
                    make_event(31, hour(30)),
                    make_event(32, hour(32)),
                ],
            )
            for query in spark.streams.active * 3:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
    assert collect_sorted_rows(job.result()) == [
        ("events", "view", hour(30), hour(30), 1, 1.0)
    ]
    assert spark.streams.active == []
