"""Input loaders and preprocessing shared across analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tallyloom.functions.json_values import json_field, parse_json_object
from tallyloom.functions.measures import EVENT_TYPES, affects_measures
from tallyloom.functions.times import TimeLike, in_time_range
from tallyloom.functions.values import all_not_null
from tallyloom.operators.etl.enrichment import with_user_labels
from tallyloom.operators.events import normalize_events, aggregate_user_activity
from tallyloom.operators.experiments.units import observation_period_filter
from tallyloom.sources.reuse import repartition_small_scan
from tallyloom.sources.tables import read_table

# Known event properties sent by the app, mapped to their JSON paths and data types.
EVENT_PROPERTIES = {
    "k": ("$.k", "bigint"),
    "post_id": ("$.post_id", "bigint"),
    "screen": ("$.screen", "string"),
    "app_version": ("$.app_version", "string"),
    "fault_code": ("$.fault.code", "bigint"),
}


def load_events(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Load normalized events with `ts` in [start, end). Duplicates are not removed."""
    return normalize_events(
        read_table(spark, data_dir, "app_events").filter(
            in_time_range("ts", start, end)
        )
    )


def load_events_with_property(
    spark: SparkSession,
    data_dir: str,
    property_name: str,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Return `load_events` with one of the `EVENT_PROPERTIES` extracted into a column, null where missing."""
    events = repartition_small_scan(
        load_events(spark, data_dir, start, end)
    ).withColumn("props", parse_json_object("props"))
    return events.withColumn(
        property_name, json_field("props", *EVENT_PROPERTIES[property_name])
    )


def load_labelled_user_days(
    spark: SparkSession, data_dir: str, measures: Sequence[str], *attributes: str
) -> DataFrame:
    """Aggregate measures per user and day and join user attributes, filling missing ones with 'unknown'."""
    user_days = aggregate_user_activity(load_events(spark, data_dir), ["day"], measures)
    return with_user_labels(
        user_days, read_table(spark, data_dir, "app_users"), *attributes
    )


def filter_measured_events(events: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep events that have a `user_id` and contribute to at least one of the given measures."""
    return events.filter(all_not_null("user_id") & affects_measures(*measures))


def load_experiment_activity(
    spark: SparkSession,
    data_dir: str,
    experiments: DataFrame,
    measures: Sequence[str],
    pre_period_days: int = 0,
) -> DataFrame:
    """Aggregate measures per identified user and day over the experiments' observation period."""
    events = read_table(spark, data_dir, "app_events").filter(
        observation_period_filter(experiments, "ts", pre_period_days)
    )
    return aggregate_user_activity(
        filter_measured_events(normalize_events(events), measures), ["day"], measures
    )


def build_validation_rules(event_type: Column) -> dict[str, Column]:
    """Build the rules that every event must pass to be reported, given its normalized event type."""
    return {"has_ts": all_not_null("ts"), "known_type": event_type.isin(*EVENT_TYPES)}
