"""Daily report: the last seven days of KPIs per operating system, with day-over-day and week-over-week changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_date, try_divide

from tallyloom.functions.measures import rollup_aggs
from tallyloom.functions.times import DAY, TimeLike, to_utc_date, in_time_range
from tallyloom.functions.values import normalize_label
from tallyloom.operators.etl.cleaning import validate
from tallyloom.operators.etl.enrichment import require_unique_keys, with_user_labels
from tallyloom.operators.events import normalize_events, aggregate_user_activity
from tallyloom.operators.reports import kpis
from tallyloom.plans.inputs import build_validation_rules
from tallyloom.plans.periods import REPORT_DATE
from tallyloom.sources.folders import new_work_dir
from tallyloom.sources.sinks import replace_partitions
from tallyloom.sources.tables import read_table

_WINDOW_DAYS = 7
_COMPARISON_LAG_DAYS = (1, 7)


def run(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: TimeLike
) -> DataFrame:
    """Publish the report for the seven days before `as_of`.

    Writes `report`, partitioned by day, and `quarantine`, partitioned by arrival date. The quarantine table holds
    all rejected events in the log, deduplicated, with their failed validation rules.
    """
    report_date = to_utc_date(as_of)
    users_df = require_unique_keys(
        read_table(spark, input_dir, "app_users"), ["user_id"]
    )
    validation = validate(
        read_table(spark, input_dir, "app_events"),
        build_validation_rules(normalize_label("event_type")),
    )

    rejected_df = validation.rejected.distinct().withColumn(
        "arrived", to_date("received_at")
    )
    replace_partitions(rejected_df, f"{output_dir}/quarantine", "arrived")
    events_df = validation.valid.filter(
        in_time_range(
            "ts",
            report_date - (_WINDOW_DAYS + max(_COMPARISON_LAG_DAYS)) * DAY,
            report_date,
        )
    )
    snapshot_df = kpis.build_snapshot(
        _build_metric_comparisons(events_df, users_df),
        report_date,
        ["segment"],
        _WINDOW_DAYS,
    )
    report_df = replace_partitions(
        snapshot_df, f"{output_dir}/report", "day", aggregated=True
    )
    return report_df.filter(kpis.in_lookback_window(report_date, _WINDOW_DAYS))


def _build_metric_comparisons(events_df: DataFrame, users_df: DataFrame) -> DataFrame:
    additive_measures = ("events", "views", "clicks", "purchases", "revenue")
    user_days_df = with_user_labels(
        aggregate_user_activity(
            normalize_events(events_df), ["day"], additive_measures
        ),
        users_df,
        "os",
    )
    report_df = user_days_df.groupBy("day", col("os").alias("segment")).agg(
        count("user_id").alias("dau"), *rollup_aggs(*additive_measures)
    )
    report_df = report_df.withColumn("ctr", try_divide("clicks", "views"))
    metrics_df = kpis.unpivot_metrics(report_df, ["day", "segment"], kpis.KPIS)
    lagged_values = {
        days: kpis.lag_by_days("value", ["segment", "metric"], days)
        for days in _COMPARISON_LAG_DAYS
    }
    return metrics_df.withColumns(
        {
            f"change_{days}d": try_divide(col("value") - value, value)
            for days, value in lagged_values.items()
        }
    )


def daily_report(
    spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_DATE
) -> DataFrame:
    """Run the job in a new work directory and return the report."""
    return run(spark, data_dir, new_work_dir(spark, "daily-report"), as_of)
