"""Monitor daily adoption of each app version and flag error rate regressions against the other versions."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.times import TimeLike, to_utc_date, in_time_range
from tallyloom.operators.anomalies.releases import (
    get_daily_versions,
    compute_version_health,
)
from tallyloom.operators.etl.enrichment import with_user_labels
from tallyloom.plans.inputs import load_events_with_property
from tallyloom.sources.folders import new_work_dir
from tallyloom.sources.sinks import replace_partitions, overwrite_snapshot
from tallyloom.sources.tables import read_table


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Publish adoption and errors per app version and OS for the days in [start, end) (all days by default).

    Writes `report`, partitioned by day. `outbox` is then rebuilt from the full stored report, so it lists each
    regression once and drops any that late-arriving events have since cleared.
    """
    start, end = to_utc_date(start), to_utc_date(end)
    user_days = get_daily_versions(
        load_events_with_property(spark, input_dir, "app_version", start, end)
    )
    enriched_df = with_user_labels(
        user_days, read_table(spark, input_dir, "app_users"), "os"
    )
    report = replace_partitions(
        compute_version_health(enriched_df, ["day", "os"]),
        f"{output_dir}/report",
        "day",
        aggregated=True,
    )
    overwrite_snapshot(report.filter("regressed"), f"{output_dir}/outbox")
    return report.filter(in_time_range("day", start, end))


def release_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job in a new work directory and return the release health report."""
    return run(spark, data_dir, new_work_dir(spark, "release-health"))
