"""Evaluation of sent alerts against staff-filed outage tickets.

Tickets and alerts may be heavily skewed toward one series, so they are sorted only within time slices and
matched with as-of joins instead of range joins.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyloom.functions.times import HOUR, MINUTE, floor_time, to_micros, trunc_to_week
from tallyloom.operators.anomalies.alerts import INCIDENT_KEY
from tallyloom.operators.anomalies.series import SERIES_KEYS
from tallyloom.operators.etl.history import (
    TIME_SLICE_WIDTH,
    enrich_as_of,
    build_validity_periods,
)
from tallyloom.operators.ranking import compute_exact_quantiles

GRACE_PERIOD = 2 * HOUR


def merge_outage_intervals(tickets: DataFrame) -> DataFrame:
    """Merge each series' tickets into disjoint [started, ended) intervals. Each ticket must end after it starts."""
    open_event = struct(col("started").alias("at"), lit(1).alias("step"))
    close_event = struct(col("ended").alias("at"), lit(-1).alias("step"))
    boundaries = tickets.select(*SERIES_KEYS, inline(array(open_event, close_event)))
    deltas = boundaries.groupBy(
        *SERIES_KEYS, floor_time("at", TIME_SLICE_WIDTH).alias("_slice"), "at"
    ).agg(F.sum("step").alias("step"))

    slice_totals = deltas.groupBy(*SERIES_KEYS, "_slice").agg(
        F.sum("step").alias("step")
    )
    slice_offset = F.sum("step").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("_slice")
    ) - col("step")
    with_offsets = deltas.join(
        slice_totals.select(*SERIES_KEYS, "_slice", slice_offset.alias("_before")),
        [*SERIES_KEYS, "_slice"],
    )
    open_count = col("_before") + F.sum("step").over(
        Window.partitionBy(*SERIES_KEYS, "_slice").orderBy("at")
    )

    periods = build_validity_periods(
        with_offsets.withColumn("is_down", open_count > 0),
        SERIES_KEYS,
        "at",
        ["is_down"],
    )
    outages = periods.filter("is_down").withColumnsRenamed(
        {"valid_from": "started", "valid_to": "ended"}
    )
    return outages.select(*SERIES_KEYS, "started", "ended")


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Return one row per series and reported start time, with the `sent_at` and `alert_id` of its earliest alert."""
    earliest = alerts.groupBy(*INCIDENT_KEY).agg(
        F.min(struct("sent_at", "alert_id")).alias("first")
    )
    return earliest.select(*SERIES_KEYS, "first.*")


def with_first_alert(
    outages: DataFrame, alerts: DataFrame, grace_period: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Add `alert_id` and `sent_at` of the first alert from an outage's start to `grace_period` after its end, if any."""

    def negate_timestamp(time_col: str) -> Column:
        return timestamp_micros(-unix_micros(time_col))

    unique_alerts = alerts.groupBy(*SERIES_KEYS, "sent_at").agg(
        F.min("alert_id").alias("alert_id")
    )
    outage_starts = outages.withColumn("_at", negate_timestamp("started"))
    with_next_alert = enrich_as_of(
        outage_starts,
        unique_alerts.withColumn("_since", negate_timestamp("sent_at")),
        SERIES_KEYS,
        "_at",
        "_since",
    )
    is_timely = col("sent_at") < col("ended") + grace_period
    alert_cols = [
        when(is_timely, col(name)).alias(name) for name in ("alert_id", "sent_at")
    ]
    return with_next_alert.select(*outages.columns, *alert_cols)


def flag_false_alerts(
    alerts: DataFrame, outages: DataFrame, grace_period: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Add `is_false`, marking alerts sent neither during an outage of their series nor within `grace_period` after."""
    with_latest_outage = enrich_as_of(
        alerts,
        outages.select(*SERIES_KEYS, "started", "ended"),
        SERIES_KEYS,
        "sent_at",
        "started",
    )
    is_false = coalesce(col("sent_at") >= col("ended") + grace_period, lit(True))
    return with_latest_outage.select(*alerts.columns, is_false.alias("is_false"))


def build_weekly_review(outages: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize downtime, detections, detection delay and false alerts per week and metric.

    The inputs come from `with_first_alert` and `flag_false_alerts`. An outage is attributed entirely to the week
    in which it started. Durations are in minutes, and `outages` is read three times.
    """
    keys = ["week", "metric"]

    def minutes_since_start(time_col: str) -> Column:
        return (unix_micros(time_col) - unix_micros("started")) / to_micros(MINUTE)

    outages = outages.withColumn("week", trunc_to_week("started"))
    downtime = outages.groupBy(*keys).agg(
        count("*").alias("outages"),
        F.sum(minutes_since_start("ended")).alias("outage_minutes"),
        count("sent_at").alias("detected"),
    )
    delays = compute_exact_quantiles(
        outages, keys, minutes_since_start("sent_at"), {"median_delay": 0.5}
    )
    alert_counts = (
        alerts.withColumn("week", trunc_to_week("sent_at"))
        .groupBy(*keys)
        .agg(count("*").alias("alerts"), count_if("is_false").alias("false_alerts"))
    )
    review = downtime.join(delays, keys, "left").join(alert_counts, keys, "full")
    return review.fillna(
        0, ["outages", "outage_minutes", "detected", "alerts", "false_alerts"]
    )
