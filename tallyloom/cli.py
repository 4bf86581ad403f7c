"""Command-line interface for running jobs and writing analysis results."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.times import TimeLike, utc
from tallyloom.jobs import (
    activity_mart,
    alert_review,
    batch_alerts,
    daily_report,
    event_archive,
    event_expiry,
    experiment_readout,
    landing_ingest,
    messaging_snapshot,
    reach_summaries,
    release_health,
    report_backfill,
    user_dimension,
    user_totals,
)
from tallyloom.plans import anomalies, etl, experiments, reports
from tallyloom.session import build_session
from tallyloom.streaming import alerts as live_alerts
from tallyloom.streaming import etl as live_etl
from tallyloom.streaming import experiments as live_experiments
from tallyloom.streaming import reports as live_reports
from tallyloom.streaming.files import Pace

JOBS = {
    "daily-report": daily_report.run,
    "messaging-snapshot": messaging_snapshot.run,
    "reach-summaries": reach_summaries.run,
    "report-backfill": report_backfill.run,
    "activity-mart": activity_mart.run,
    "landing-ingest": landing_ingest.run,
    "event-archive": event_archive.run,
    "event-expiry": event_expiry.run,
    "user-dimension": user_dimension.run,
    "user-totals": user_totals.run,
    "batch-alerts": batch_alerts.run,
    "alert-review": alert_review.run,
    "release-health": release_health.run,
    "experiment-readout": experiment_readout.run,
    "live-ingest": live_etl.run_ingest,
    "live-ingest-repair": live_etl.run_repair,
    "live-sessions": live_etl.run_sessions,
    "live-billing": live_etl.run_billing_match,
    "live-users": live_etl.run_user_upsert,
    "live-kpis": live_reports.run_daily_kpis,
    "live-metrics": live_alerts.run_metrics,
    "live-audience": live_alerts.run_sliding_users,
    "live-scores": live_alerts.run_detection,
    "live-alerts": live_alerts.run_alerts,
    "live-enrolment": live_experiments.run_enrolment,
}

ANALYSES = {
    f"{module.__name__.rpartition('.')[2]}.{name}": function
    for module in (etl, reports, anomalies, experiments)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and function.__annotations__["return"] is DataFrame
}

_ARGUMENT_PARSERS = {
    str: str,
    Sequence[str]: str,
    int: int,
    int | None: int,
    TimeLike: utc,
    TimeLike | None: utc,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and analysis, deriving options from the function signatures."""
    parser = argparse.ArgumentParser(prog="tallyloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in (JOBS | ANALYSES).items():
        description = inspect.getdoc(function)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_parameters(subparser, function)
        if name in ANALYSES:
            subparser.add_argument(
                "--output",
                help="a new folder for the result; without it, rows are shown",
            )
    return parser


def _add_parameters(
    subparser: argparse.ArgumentParser, function: Callable[..., Any]
) -> None:
    for parameter in inspect.signature(function).parameters.values():
        annotation = parameter.annotation
        required = parameter.default is parameter.empty
        if annotation is Pace:
            _add_parameters(subparser, Pace)
        elif annotation is not SparkSession:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_ARGUMENT_PARSERS[annotation],
                nargs="+" if annotation == Sequence[str] else None,
                required=required,
                default=None if required else parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else f"default: {parameter.default}"
                ),
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    output_dir = arguments.pop("output", None)
    if "poll_seconds" in arguments:
        arguments["pace"] = Pace(
            arguments.pop("files_per_batch"), arguments.pop("poll_seconds")
        )
    result_df = (JOBS | ANALYSES)[command](
        build_session(f"tallyloom {command}"), **arguments
    )
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=60)
