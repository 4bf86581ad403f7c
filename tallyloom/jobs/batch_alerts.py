"""Batch anomaly alerting on the event log, one date range per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tallyloom.functions.times import (
    HOUR,
    TimeLike,
    to_utc_date,
    in_time_range,
    floor_time,
)
from tallyloom.functions.values import all_not_null
from tallyloom.operators.anomalies import alerts, detectors
from tallyloom.operators.anomalies.explanations import find_top_contributors
from tallyloom.operators.anomalies.series import (
    build_metric_series,
    sum_across_segments,
)
from tallyloom.operators.etl.enrichment import with_user_labels
from tallyloom.operators.events import aggregate_user_activity
from tallyloom.plans.inputs import load_events
from tallyloom.plans.periods import MONITORING_START, REPORT_DATE
from tallyloom.sources.folders import new_work_dir
from tallyloom.sources.reuse import checkpoint
from tallyloom.sources.sinks import replace_partitions, overwrite_snapshot
from tallyloom.sources.tables import read_table

_METRICS = ("events", "errors")


def run(
    spark: SparkSession, input_dir: str, output_dir: str, start: TimeLike, end: TimeLike
) -> DataFrame:
    """Detect incidents in hourly event and error counts for the days in [start, end) and queue the unsent ones.

    Writes `scores`, partitioned by day. The first day is only used as the baseline, so its scores from an earlier
    run are preserved. `outbox` is then rebuilt from all stored scores, so an incident that crosses a range boundary
    is extended rather than split. Each incident includes the operating system with the largest change.
    """
    start, end = to_utc_date(start), to_utc_date(end)
    os_series_df = checkpoint(_aggregate_hourly_by_os(spark, input_dir, start, end))
    scored_df = checkpoint(
        detectors.score(
            sum_across_segments(os_series_df), detectors.iqr_detector(), tolerance=0.0
        )
    )
    evaluated_df = _add_root_causes(
        scored_df.filter(all_not_null("is_anomaly")), os_series_df
    ).withColumn("day", to_date("bucket"))
    all_scores_df = replace_partitions(
        evaluated_df, f"{output_dir}/scores", "day", aggregated=True
    )

    sent_alerts_df = read_table(spark, input_dir, "sent_alerts")
    causes_df = all_scores_df.select(
        "metric", col("bucket").alias("started"), "top_os", "top_change"
    )
    incidents_df = alerts.group_into_incidents(all_scores_df).join(
        causes_df, ["metric", "started"]
    )
    outbox_df = overwrite_snapshot(
        alerts.filter_new_incidents(incidents_df, sent_alerts_df),
        f"{output_dir}/outbox",
    )
    return outbox_df.filter(
        in_time_range("started", end=end) & in_time_range("ended", start)
    )


def _aggregate_hourly_by_os(
    spark: SparkSession, input_dir: str, start: TimeLike, end: TimeLike
) -> DataFrame:
    events_df = load_events(spark, input_dir, start, end)
    activity_df = aggregate_user_activity(
        events_df, [floor_time("ts", HOUR).alias("ts")], _METRICS
    )
    activity_df = with_user_labels(
        activity_df, read_table(spark, input_dir, "app_users"), "os"
    )
    return build_metric_series(
        activity_df, {name: F.sum(name) for name in _METRICS}, start, end, by="os"
    )


def _add_root_causes(scored_df: DataFrame, os_series_df: DataFrame) -> DataFrame:
    causes_df = find_top_contributors(
        scored_df.filter("is_anomaly").select("metric", "bucket"), os_series_df, k=1
    )
    causes_df = causes_df.filter(col("change") != 0).select(
        "metric",
        "bucket",
        col("segment").alias("top_os"),
        col("change").cast("bigint").alias("top_change"),
    )
    return scored_df.join(causes_df, ["metric", "bucket"], "left")


def queued_incidents(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = MONITORING_START,
    end: TimeLike = REPORT_DATE,
) -> DataFrame:
    """Run the job in a new work directory and return the queued incidents."""
    return run(spark, data_dir, new_work_dir(spark, "batch-alerts"), start, end)
