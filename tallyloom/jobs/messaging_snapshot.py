"""Publish last week's messaging metrics as formatted report lines."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.times import DAY, TimeLike, to_utc_date, in_time_range
from tallyloom.operators.reports import kpis
from tallyloom.operators.reports.audience import compute_messaging_metrics
from tallyloom.plans.inputs import load_events
from tallyloom.plans.periods import REPORT_DATE
from tallyloom.sources.folders import new_work_dir
from tallyloom.sources.sinks import replace_partitions
from tallyloom.sources.tables import read_table

_WINDOW_DAYS = 7


def run(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: TimeLike
) -> DataFrame:
    """Publish message, conversation and sender counts for the seven days before `as_of`.

    Writes `messaging`, partitioned by day.
    """
    end = to_utc_date(as_of)
    start = end - _WINDOW_DAYS * DAY
    messages = read_table(spark, input_dir, "chat_messages").filter(
        in_time_range("ts", start, end)
    )
    metrics = compute_messaging_metrics(
        messages, load_events(spark, input_dir, start, end)
    )
    snapshot = kpis.build_snapshot(
        kpis.unpivot_metrics(metrics, ["day"], metrics.drop("day").columns),
        end,
        days=_WINDOW_DAYS,
    )
    stored_df = replace_partitions(
        snapshot, f"{output_dir}/messaging", "day", aggregated=True
    )
    return stored_df.filter(kpis.in_lookback_window(end, _WINDOW_DAYS))


def messaging_snapshot(
    spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_DATE
) -> DataFrame:
    """Run the job in a new work directory and return the snapshot."""
    return run(spark, data_dir, new_work_dir(spark, "messaging-snapshot"), as_of)
