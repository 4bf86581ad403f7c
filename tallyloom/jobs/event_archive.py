"""Raw event archive, partitioned by day so that any date range can be reloaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, to_date

from tallyloom.functions.times import TimeLike, to_utc_date, in_time_range
from tallyloom.sources.sinks import replace_partitions
from tallyloom.sources.tables import read_table


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Archive raw events for the days in [start, end), or all days by default, and return the archive's daily counts.

    Writes `archive`, partitioned by day.
    """
    events_df = read_table(spark, input_dir, "app_events").filter(
        in_time_range("ts", to_utc_date(start), to_utc_date(end))
    )
    return count_by_day(load_events(events_df, output_dir))


def load_events(events_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite only the day partitions in `events_df` and return the archive. Events with a null `ts` are dropped."""
    dated_df = events_df.filter(in_time_range("ts")).withColumn("day", to_date("ts"))
    return replace_partitions(dated_df, f"{output_dir}/archive", "day")


def count_by_day(archive_df: DataFrame) -> DataFrame:
    """Count stored rows, distinct events and anonymous rows per day."""
    return archive_df.groupBy("day").agg(
        count("*").alias("stored_rows"),
        count_distinct("event_id").alias("distinct_events"),
        count_if(col("user_id").isNull()).alias("anonymous_rows"),
    )
