"""Tests for the command-line interface."""

import pytest

from tallyloom import cli
from tallyloom.functions.times import utc
from tallyloom.jobs.results_sql import MESSAGING_SNAPSHOT_SQL
from tests.support import assert_matches_sql, collect_sorted_rows


def test_job_writes_output_table(spark, sample_dir, tmp_path, capsys):
    cli.main(
        [
            "messaging-snapshot",
            "--input-dir",
            sample_dir,
            "--output-dir",
            str(tmp_path),
            "--as-of",
            "2024-04-01",
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "messaging")).select(
        "day", "metric", "value", "line"
    )
    assert_matches_sql(output_df, sample_dir, MESSAGING_SNAPSHOT_SQL)
    assert "conversations" in capsys.readouterr().out


def test_analysis_accepts_parameters_as_options(spark, sample_dir, tmp_path):
    cli.main(
        [
            "reports.top_markets",
            "--data-dir",
            sample_dir,
            "--k",
            "1",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "top")).select("place").distinct()
    ) == [(1,)]


def test_parses_timestamp_and_list_arguments():
    argv = [
        "etl.event_range",
        "--data-dir",
        "d",
        "--columns",
        "ts",
        "user_id",
        "--start",
        "2024-03-02 06:00",
    ]
    args = cli.build_parser().parse_args(argv)
    assert (args.columns, args.start) == (["ts", "user_id"], utc("2024-03-02T06:00Z"))


def test_daily_report_requires_as_of_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily-report", "--input-dir", "in", "--output-dir", "out"])
    assert "--as-of" in capsys.readouterr().err


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS | cli.ANALYSES)
