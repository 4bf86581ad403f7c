"""Common preprocessing steps for the raw event log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date, unix_micros

from tallyloom.functions.measures import required_columns, measure_aggs
from tallyloom.functions.values import ColumnOrName, normalize_label


def normalize_events(events: DataFrame) -> DataFrame:
    """Normalize `event_type` and add the UTC `day` of `ts`. No rows are dropped."""
    return events.withColumns(
        {"event_type": normalize_label("event_type"), "day": to_date("ts")}
    )


def deduplicate_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per event, with `event_id` and the given columns.

    Redelivered events are exact duplicates, so the other columns need not be read or shuffled.
    Duplicates within a partition are removed before the shuffle.
    """
    return events.select("event_id", *columns).distinct()


def aggregate_user_activity(
    events: DataFrame, by: Sequence[ColumnOrName], measures: Sequence[str]
) -> DataFrame:
    """Aggregate `measures` over distinct events per `user_id` and `by`. Logged-out events share a null `user_id`.

    This pre-aggregation reduces skew from very active users: downstream joins and windows by user
    process one row per period instead of every event.
    """
    keys = events.select("user_id", *by).columns
    return (
        deduplicate_events(events, "user_id", *by, *required_columns(*measures))
        .groupBy(*keys)
        .agg(*measure_aggs(*measures))
    )


def arrival_lag() -> Column:
    """Return the microseconds from `ts` to `received_at`, which is negative if the device clock is ahead."""
    return unix_micros("received_at") - unix_micros("ts")
