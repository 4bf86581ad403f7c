"""Build daily audience sketches per market and roll them up into weekly and monthly reach."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.measures import rollup_aggs
from tallyloom.functions.times import TimeLike, to_utc_date
from tallyloom.functions.values import all_not_null
from tallyloom.operators.etl.enrichment import with_user_labels
from tallyloom.operators.events import aggregate_user_activity
from tallyloom.operators.reports.audience import audience_sketch, estimate_reach
from tallyloom.plans.inputs import load_events
from tallyloom.sources.folders import new_work_dir
from tallyloom.sources.sinks import replace_partitions
from tallyloom.sources.tables import read_parquet, read_table

_SUMMARY_SCHEMA = "day date, market string, events bigint, sketch binary"


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Summarize the days in [start, end) (all days by default) and return reach over all stored summaries.

    Writes `summaries`, partitioned by day, with one sketch of at most 16 KB per market.
    """
    events = load_events(spark, input_dir, to_utc_date(start), to_utc_date(end)).filter(
        all_not_null("user_id")
    )
    users = read_table(spark, input_dir, "app_users")
    user_days = with_user_labels(
        aggregate_user_activity(events, ["day"], ["events"]), users, "market"
    )
    summaries = user_days.groupBy("day", "market").agg(
        *rollup_aggs("events"), audience_sketch()
    )
    replace_partitions(summaries, f"{output_dir}/summaries", "day", aggregated=True)
    return read_reach(spark, output_dir)


def read_reach(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return weekly and monthly event counts and estimated reach per market, using only the stored summaries."""
    return estimate_reach(
        read_parquet(spark, f"{output_dir}/summaries", _SUMMARY_SCHEMA), "market"
    )


def reach_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job in a new work directory and return weekly and monthly reach."""
    return run(spark, data_dir, new_work_dir(spark, "reach"))
