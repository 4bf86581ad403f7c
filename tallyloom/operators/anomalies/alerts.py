"""Group scored points into incidents and detect data gaps for alerting."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    row_number,
    unix_micros,
    when,
)

from tallyloom.functions.times import HOUR, to_micros
from tallyloom.operators.anomalies.series import (
    SERIES_KEYS,
    deduplicate_points,
    series_window,
)

INCIDENT_KEY = (*SERIES_KEYS, "started")


def group_into_incidents(
    scored_points: DataFrame, cooldown: timedelta = 2 * HOUR
) -> DataFrame:
    """Sessionize each series' anomalies into incidents, merging those at most `cooldown` apart.

    `started` and `ended` are the first and last anomalous buckets, and `peak` is the maximum absolute
    deviation from the expected value.
    """
    is_within_cooldown = col("bucket") <= lag("bucket").over(series_window()) + cooldown
    anomalies = scored_points.filter("is_anomaly").withColumn(
        "_opens", when(is_within_cooldown, 0).otherwise(1)
    )
    with_incident_id = anomalies.withColumn(
        "_incident", F.sum("_opens").over(series_window())
    )
    incidents = with_incident_id.groupBy(*SERIES_KEYS, "_incident").agg(
        F.min("bucket").alias("started"),
        F.max("bucket").alias("ended"),
        count("*").alias("points"),
        F.max(F.abs(col("value") - col("expected"))).alias("peak"),
    )
    return incidents.drop("_incident")


def filter_new_incidents(incidents: DataFrame, incident_log: DataFrame) -> DataFrame:
    """Return incidents whose series and start time are not in `incident_log`, such as a log of sent alerts."""
    return incidents.join(
        incident_log.select(*INCIDENT_KEY).distinct(), list(INCIDENT_KEY), "left_anti"
    )


def find_data_gaps(
    points: DataFrame, min_buckets: int = 3, interval: timedelta = HOUR
) -> DataFrame:
    """Find gaps of at least `min_buckets` consecutive buckets in which a series reported no finite value.

    Each series is expected to report from its first bucket through the latest bucket across all series.
    A gap that extends to that bucket is `ongoing`. Gaps are derived from the distance between valid
    points, so the missing buckets are never materialized.
    """
    is_valid = col("value").isNotNull()
    flagged = deduplicate_points(points).withColumn(
        "_first", row_number().over(series_window()) == 1
    )
    boundaries = flagged.filter(is_valid | col("_first")).withColumn(
        "_next", lead("bucket").over(series_window())
    )
    gap_start = when(is_valid, col("bucket") + interval).otherwise(col("bucket"))
    gap_end = coalesce(col("_next") - interval, points.agg(F.max("bucket")).scalar())
    n_buckets = (
        (unix_micros(gap_end) - unix_micros(gap_start)) / to_micros(interval)
    ).cast("bigint") + 1
    gaps = boundaries.select(
        *SERIES_KEYS,
        gap_start.alias("started"),
        gap_end.alias("ended"),
        n_buckets.alias("buckets"),
        col("_next").isNull().alias("ongoing"),
    )
    return gaps.filter(col("buckets") >= min_buckets)
