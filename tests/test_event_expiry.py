"""Tests for the event archive's retention policy, using synthetic events."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyloom.jobs import event_expiry
from tallyloom.jobs.results_sql import EXPIRED_ARCHIVE_SQL
from tallyloom.operators.etl.merging import LoadMismatchError
from tests.support import (
    append_table_file,
    assert_matches_sql,
    at,
    collect_sorted_rows,
    write_tables,
)

RETENTION_CUTOFF = "2024-03-04"


def make_purchase(event_id, ts, received_at=None):
    return (
        event_id,
        ts and at(ts),
        7,
        " Purchase",
        1.005,
        '{"screen": "cart"}',
        at(received_at or ts),
    )


EVENTS = [
    *[make_purchase(1, "2024-02-10 08:00")] * 2,
    make_purchase(2, "2024-02-25 08:00"),
    make_purchase(3, "2024-02-10 09:00", "2024-03-05 12:00"),
    make_purchase(4, "2031-01-01", "2024-03-06"),
    make_purchase(5, None, "2024-03-20"),
    make_purchase(6, "1601-01-01", "2024-03-21"),
]


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "in", app_events=EVENTS)


def test_overlapping_runs_count_events_once_and_purge_expired_events(
    spark, source, tmp_path
):
    output_dir = tmp_path / "out"
    event_expiry.run(
        spark,
        source,
        str(output_dir),
        "2024-02-19",
        "2024-02-20",
        "2024-03-05 12:00:01",
    )
    event_expiry.run(spark, source, str(output_dir), RETENTION_CUTOFF, end="2024-03-01")
    append_table_file(
        source,
        "app_events",
        [make_purchase(7, "2024-02-10 10:00", "2024-02-25 08:00"), EVENTS[2]],
    )
    assert_matches_sql(
        event_expiry.run(spark, source, str(output_dir), "2024-01-01"),
        source,
        EXPIRED_ARCHIVE_SQL,
    )

    stored_rows = [
        row
        for path in output_dir.rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    rows_with_pii = [
        row
        for row in stored_rows
        if any(
            row[column] is not None for column in ("event_id", "user_id", "props", "ts")
        )
    ]
    assert sorted(row["event_id"] for row in rows_with_pii) == [4, 5]


def test_run_does_not_partially_recount_adjacent_load(spark, tmp_path):
    events = [
        make_purchase(day, "2024-02-10", f"2024-03-{day}") for day in (10, 12, 14)
    ]
    input_dir = write_tables(tmp_path / "in", app_events=events)
    output_dir = str(tmp_path / "out")
    event_expiry.run(spark, input_dir, output_dir, RETENTION_CUTOFF, end="2024-03-13")
    event_expiry.run(spark, input_dir, output_dir, RETENTION_CUTOFF, start="2024-03-11")
    append_table_file(
        input_dir,
        "app_events",
        [make_purchase(event_id, "2024-02-10", "2024-03-12") for event_id in range(3)],
    )
    assert (
        event_expiry.run(
            spark, input_dir, output_dir, RETENTION_CUTOFF, start="2024-03-14"
        )
        .first()
        .events
        == 3
    )
    assert (
        event_expiry.run(
            spark, input_dir, output_dir, RETENTION_CUTOFF, start="2024-03-12"
        )
        .first()
        .events
        == 6
    )


def test_totals_are_preserved_after_old_input_files_are_deleted(spark, tmp_path):
    event_expiry.run(
        spark,
        write_tables(tmp_path / "old", app_events=EVENTS[:2]),
        str(tmp_path / "out"),
        RETENTION_CUTOFF,
    )
    late_input_dir = write_tables(tmp_path / "new", app_events=[EVENTS[3]])
    counts_df = event_expiry.run(
        spark, late_input_dir, str(tmp_path / "out"), RETENTION_CUTOFF
    )
    assert collect_sorted_rows(counts_df) == [
        (date(2024, 2, 10), "purchase", 2, Decimal("2.02"), 0, 0)
    ]


def test_next_run_recovers_from_failure_between_partition_writes(
    spark, source, empty_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    original_replace_partitions = event_expiry.replace_partitions

    def fail_after_partial_write(df, *args):
        original_replace_partitions(df.filter("day < '2024-02-20'"), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(event_expiry, "replace_partitions", fail_after_partial_write)
        event_expiry.run(spark, source, output_dir, RETENTION_CUTOFF)
    assert_matches_sql(
        event_expiry.run(spark, empty_dir, output_dir, RETENTION_CUTOFF),
        source,
        EXPIRED_ARCHIVE_SQL,
    )


def test_output_is_not_published_when_reconciliation_fails(
    spark, source, tmp_path, monkeypatch
):
    original_merged = event_expiry._merged
    monkeypatch.setattr(
        event_expiry,
        "_merged",
        lambda *args: original_merged(*args).filter("day <> '2024-02-25'"),
    )
    with pytest.raises(LoadMismatchError):
        event_expiry.run(spark, source, str(tmp_path / "out"), RETENTION_CUTOFF)
    assert not (tmp_path / "out").exists()
