"""Streaming metrics, anomaly scoring and the alerting pipeline that combines them."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    lit,
    when,
    window,
    window_time,
)

from tallyloom.functions.measures import EVENT_TYPES, measure_aggs, rollup_aggs
from tallyloom.functions.times import HOUR, MINUTE, to_interval_string
from tallyloom.operators.anomalies.alerts import group_into_incidents
from tallyloom.operators.etl.enrichment import with_user_labels
from tallyloom.operators.events import normalize_events
from tallyloom.operators.reports.audience import audience_sketch
from tallyloom.sources.folders import new_work_dir
from tallyloom.sources.sinks import overwrite_encoded_partitions
from tallyloom.sources.tables import read_or_empty, read_parquet, read_table
from tallyloom.streaming.detection import SCORES_SCHEMA, live_sigma_scores
from tallyloom.streaming.files import (
    AVAILABLE_NOW,
    StreamSink,
    Pace,
    create_foreach_batch_sink,
    create_table_sink,
    run_stream_to_table,
    run_writers,
    stream_parquet,
    stream_table,
)
from tallyloom.streaming.operators import filter_on_time_events, windowed_metrics

COUNT_METRICS = ("requests", "errors")
_QUARTER_HOUR = 15 * MINUTE
_INCIDENTS_SCHEMA = "metric string, segment string, started timestamp, ended timestamp, points bigint, peak double"


def _stream_on_time_events(
    spark: SparkSession, input_dir: str, pace: Pace, *columns: str
) -> DataFrame:
    return filter_on_time_events(
        normalize_events(stream_table(spark, input_dir, "app_events", pace)), columns
    )


def run_metrics(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append event counts, click-through rate and revenue for each closed 15-minute window to `metrics`."""
    events = _stream_on_time_events(spark, input_dir, pace, "event_type", "value")
    aggs = measure_aggs("events", "views", "clicks", "errors", "ctr", "revenue")
    return run_stream_to_table(
        windowed_metrics(events, aggs, _QUARTER_HOUR), output_dir, "metrics", pace
    )


def run_sliding_users(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append event counts and approximate distinct users per OS to `audience`, using 1-hour sliding windows.

    The windows slide every 15 minutes. Events are pre-aggregated per user and 15-minute window, so a very active
    account does not skew the join to the users table and the overlapping windows duplicate few rows.
    """
    events = _stream_on_time_events(spark, input_dir, pace, "user_id")
    user_counts = events.groupBy(
        window("ts", to_interval_string(_QUARTER_HOUR)), "user_id"
    ).agg(*measure_aggs("events"))
    user_counts = with_user_labels(
        user_counts, read_table(spark, input_dir, "app_users"), "os"
    )
    user_counts = user_counts.select(
        window_time("window").alias("ts"),
        col("os").alias("segment"),
        "user_id",
        "events",
    )
    aggs = [
        *rollup_aggs("events"),
        hll_sketch_estimate(audience_sketch()).alias("users"),
    ]
    sliding_metrics = windowed_metrics(
        user_counts, aggs, HOUR, _QUARTER_HOUR, ["segment"]
    )
    return run_stream_to_table(sliding_metrics, output_dir, "audience", pace)


def run_detection(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Score each incoming metric point and append it to `scores` with its bounds and anomaly flag."""
    points = stream_table(spark, input_dir, "metric_points", pace)
    return run_stream_to_table(
        live_sigma_scores(points, "received_at", COUNT_METRICS),
        output_dir,
        "scores",
        pace,
    )


def run_alerts(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Count events by type in closed hourly windows, score the counts and return all incidents to date.

    Spark does not support arbitrary stateful processing after an aggregation, so each stage is a separate query
    that reads the previous stage's output. The tables are `hourly_events`, then `hourly_scores`, then `incidents`.
    """
    events = _stream_on_time_events(spark, input_dir, pace, "event_type")
    segment = when(col("event_type").isin(*EVENT_TYPES), col("event_type")).otherwise(
        "other"
    )
    aggs = [lit("events").alias("metric"), count("*").cast("double").alias("value")]
    hourly_counts = windowed_metrics(
        events.withColumn("segment", segment), aggs, HOUR, by=["segment"]
    )

    def refresh_incidents(_new_scores: DataFrame, _batch_id: int) -> None:
        # A new anomaly can extend an existing incident, so recompute from all scores (one row per series and hour).
        scores = read_parquet(spark, f"{output_dir}/hourly_scores", SCORES_SCHEMA)
        overwrite_encoded_partitions(
            group_into_incidents(scores), f"{output_dir}/incidents", "metric"
        )

    def build_sinks() -> Iterator[StreamSink]:
        yield create_table_sink(hourly_counts, output_dir, "hourly_events")
        # Hours are unordered across a micro-batch's files, so read them together with no file limit per trigger.
        counts_stream = stream_parquet(
            spark, f"{output_dir}/hourly_events", hourly_counts.schema
        )
        yield create_table_sink(
            live_sigma_scores(counts_stream, "bucket", ["events"]),
            output_dir,
            "hourly_scores",
        )
        scores_stream = stream_parquet(
            spark, f"{output_dir}/hourly_scores", SCORES_SCHEMA
        )
        yield create_foreach_batch_sink(
            scores_stream, output_dir, "incidents", refresh_incidents
        )

    run_writers(build_sinks(), pace)
    return read_or_empty(spark, f"{output_dir}/incidents", _INCIDENTS_SCHEMA)


def quarter_hour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `run_metrics` on all available input in a new work directory and return the closed windows."""
    return run_metrics(spark, data_dir, new_work_dir(spark, "live-metrics"))


def sliding_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `run_sliding_users` on all available input in a new work directory and return the closed windows."""
    return run_sliding_users(spark, data_dir, new_work_dir(spark, "live-audience"))


def live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `run_detection` on all available input in a new work directory and return the scores."""
    return run_detection(spark, data_dir, new_work_dir(spark, "live-scores"))


def live_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `run_alerts` on all available input in a new work directory and return the incidents."""
    return run_alerts(spark, data_dir, new_work_dir(spark, "live-alerts"))
