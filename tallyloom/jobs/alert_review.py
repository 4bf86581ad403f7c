"""Weekly review of alert quality: outages detected, time to detection and false alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions.values import all_not_null
from tallyloom.operators.anomalies import review
from tallyloom.operators.etl.cleaning import validate
from tallyloom.sources.folders import new_work_dir
from tallyloom.sources.sinks import overwrite_snapshot
from tallyloom.sources.tables import read_table


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Merge tickets into outages, match them to sent alerts, and publish statistics per week and metric.

    Writes `review`, `outages` (with each outage's first alert), and `unusable_tickets` and `unusable_alerts` (with
    their failed validation rules). An edited ticket can affect any week, so every run overwrites all four tables.
    """
    ticket_rules = {
        "is_closed": all_not_null("ended"),
        "ends_after_start": ~all_not_null("ended") | (col("ended") > col("started")),
    }
    alert_rules = {
        "has_segment": all_not_null("segment"),
        "has_started": all_not_null("started"),
    }
    ticket_validation = validate(
        read_table(spark, input_dir, "outage_tickets"), ticket_rules
    )
    alert_validation = validate(
        read_table(spark, input_dir, "sent_alerts"), alert_rules
    )
    overwrite_snapshot(ticket_validation.rejected, f"{output_dir}/unusable_tickets")
    overwrite_snapshot(alert_validation.rejected, f"{output_dir}/unusable_alerts")

    alerts_df = review.deduplicate_alerts(alert_validation.valid)
    matched_df = review.with_first_alert(
        review.merge_outage_intervals(ticket_validation.valid), alerts_df
    )
    outages_df = overwrite_snapshot(matched_df, f"{output_dir}/outages")
    weekly_df = review.build_weekly_review(
        outages_df, review.flag_false_alerts(alerts_df, outages_df)
    )
    return overwrite_snapshot(weekly_df, f"{output_dir}/review")


def reviewed_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job in a new work directory and return the weekly review."""
    return run(spark, data_dir, new_work_dir(spark, "alert-review"))
