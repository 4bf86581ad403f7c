"""Daily activity mart: feed and chat activity by user attribute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tallyloom.functions.measures import rollup_aggs
from tallyloom.functions.times import TimeLike, to_utc_date, in_time_range
from tallyloom.functions.values import all_not_null
from tallyloom.operators.etl.activity import (
    compute_chat_activity,
    aggregate_by_dimensions,
)
from tallyloom.operators.etl.enrichment import require_unique_keys, with_user_labels
from tallyloom.operators.etl.merging import merge_activity, require_same_rows
from tallyloom.operators.events import aggregate_user_activity
from tallyloom.plans.inputs import load_events
from tallyloom.sources.folders import new_work_dir
from tallyloom.sources.reuse import checkpoint
from tallyloom.sources.sinks import replace_partitions
from tallyloom.sources.tables import read_table

_DIMENSIONS = ("os", "gender", "age_band")


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Load the days in [start, end), or all days by default, and verify the load.

    Writes `mart`, partitioned by day, and fails if the written partitions differ from the computed rows.
    """
    computed_df = checkpoint(
        _build_dimension_slices(spark, input_dir, to_utc_date(start), to_utc_date(end))
    )
    mart_df = replace_partitions(
        computed_df, f"{output_dir}/mart", "day", aggregated=True
    )
    loaded_df = mart_df.join(computed_df, "day", "left_semi")
    require_same_rows(computed_df, loaded_df)
    return loaded_df


def _build_dimension_slices(
    spark: SparkSession, input_dir: str, start: TimeLike | None, end: TimeLike | None
) -> DataFrame:
    age = col("age")
    age_band = (
        when(age < 25, "under_25").when(age < 45, "25_44").when(age >= 45, "45_plus")
    )
    users_df = require_unique_keys(
        read_table(spark, input_dir, "app_users"), ["user_id"]
    ).withColumn("age_band", age_band)
    feed_df = aggregate_user_activity(
        load_events(spark, input_dir, start, end), ["day"], ["views", "clicks"]
    )
    chat_df = compute_chat_activity(
        read_table(spark, input_dir, "chat_messages").filter(
            in_time_range("ts", start, end)
        )
    )
    user_days_df = merge_activity([feed_df, chat_df], ["user_id", "day"]).filter(
        all_not_null("user_id")
    )
    aggs = [
        count("*").alias("users"),
        *rollup_aggs("views", "clicks", "messages_sent", "messages_received"),
    ]
    slices_df = aggregate_by_dimensions(
        with_user_labels(user_days_df, users_df, *_DIMENSIONS),
        ["day"],
        _DIMENSIONS,
        aggs,
    )
    return slices_df.fillna({"dimension_value": "all"})


def activity_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job in a new work directory and return the full mart."""
    return run(spark, data_dir, new_work_dir(spark, "activity-mart"))
