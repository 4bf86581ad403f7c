"""Build a daily report and backfill the partitions affected by late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tallyloom.functions.measures import required_columns, measure_aggs
from tallyloom.functions.times import TimeLike, utc
from tallyloom.operators.events import deduplicate_events
from tallyloom.operators.joins import join_group_summary
from tallyloom.plans.inputs import load_events
from tallyloom.plans.periods import LAST_TWO_WEEKS_START
from tallyloom.sources import folders
from tallyloom.sources.sinks import replace_partitions


def run(
    spark: SparkSession, input_dir: str, output_dir: str, cutoff: TimeLike
) -> DataFrame:
    """Backfill the days with events received at or after `cutoff`, running the initial load first if needed.

    Writes `daily`, partitioned by day.
    """
    marker_path = f"{output_dir}/_first_load_cutoff"
    if not folders.exists(spark, marker_path):
        run_initial_load(spark, input_dir, output_dir, cutoff)
        folders.publish_text(spark, marker_path, utc(cutoff).isoformat())
    return backfill_late_days(spark, input_dir, output_dir, cutoff)


def run_initial_load(
    spark: SparkSession, input_dir: str, output_dir: str, cutoff: TimeLike
) -> DataFrame:
    """Build the table from the events that arrived before `cutoff`."""
    events = _read_events_with_arrival_flag(spark, input_dir, cutoff).filter(
        "arrived_before"
    )
    return replace_partitions(
        _aggregate_daily(events, rewritten=False),
        f"{output_dir}/daily",
        "day",
        aggregated=True,
    )


def backfill_late_days(
    spark: SparkSession, input_dir: str, output_dir: str, cutoff: TimeLike
) -> DataFrame:
    """Recompute only the days with an event that arrived at or after `cutoff`."""
    events = _read_events_with_arrival_flag(spark, input_dir, cutoff)
    affected_days = events.filter(~col("arrived_before")).select("day").distinct()
    backfill_df = _aggregate_daily(
        join_group_summary(events, affected_days, ["day"], "left_semi"), rewritten=True
    )
    return replace_partitions(
        backfill_df, f"{output_dir}/daily", "day", aggregated=True
    )


def _read_events_with_arrival_flag(
    spark: SparkSession, input_dir: str, cutoff: TimeLike
) -> DataFrame:
    return load_events(spark, input_dir).withColumn(
        "arrived_before", col("received_at") < utc(cutoff)
    )


def _aggregate_daily(events: DataFrame, rewritten: bool) -> DataFrame:
    # Compute `events_before` from the event log rather than the stored table, so the backfill is idempotent.
    events = deduplicate_events(
        events, "day", "user_id", *required_columns("revenue"), "arrived_before"
    )
    return events.groupBy("day").agg(
        *measure_aggs("events", "dau", "revenue"),
        count_if("arrived_before").alias("events_before"),
        lit(rewritten).alias("rewritten"),
    )


def repaired_report(
    spark: SparkSession, data_dir: str, cutoff: TimeLike = LAST_TWO_WEEKS_START
) -> DataFrame:
    """Run the job in a new work directory and return the backfilled report."""
    return run(spark, data_dir, folders.new_work_dir(spark, "report-backfill"), cutoff)
