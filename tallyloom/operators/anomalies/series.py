"""Construction of regularly spaced, gap-free metric time series."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, lead, lit, sequence, when

from tallyloom.functions.times import HOUR, TimeLike, ceil_time, floor_time, utc
from tallyloom.functions.values import finite_or_null
from tallyloom.sources.reuse import repartition_by_keys

SERIES_KEYS = ("metric", "segment")
POINT_KEYS = (*SERIES_KEYS, "bucket")
ALL_SEGMENT = "all"


def series_window(*extra_keys: Column | str) -> WindowSpec:
    """Return a window partitioned by the series keys and any `extra_keys`, ordered by time bucket."""
    return Window.partitionBy(*SERIES_KEYS, *extra_keys).orderBy("bucket")


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Return one row per series and reported bucket, partitioned by series. Non-finite values become null."""
    return repartition_by_keys(
        points.groupBy(*POINT_KEYS).agg(F.max(finite_or_null("value")).alias("value")),
        *SERIES_KEYS
    )


def get_finite_points(points: DataFrame) -> DataFrame:
    """Return the deduplicated points that have a finite value."""
    return deduplicate_points(points.filter(finite_or_null("value").isNotNull()))


def regularize_series(points: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Return a row for every bucket from each series' first to its last. Missing and non-finite values are null."""
    return _fill_gaps(
        deduplicate_points(points), SERIES_KEYS, interval, col("bucket"), col("bucket")
    )


def build_metric_series(
    df: DataFrame,
    counts: Mapping[str, Column],
    start: TimeLike,
    end: TimeLike,
    interval: timedelta = HOUR,
    by: str | None = None,
    gauges: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate rows by `ts` into one series per metric and segment, over the complete buckets in [start, end).

    `counts` and `gauges` map metric names to aggregates. In an empty bucket a count is 0 and a gauge is
    null. Segments are the values of `by` that occur in the period, or 'all' if `by` is not set.
    """
    aligned_start = ceil_time(lit(utc(start)), interval)
    aligned_end = floor_time(lit(utc(end)), interval)
    metrics = {**counts, **(gauges or {})}
    segment = col(by) if by else lit(ALL_SEGMENT)
    buckets = (
        df.filter((col("ts") >= aligned_start) & (col("ts") < aligned_end))
        .groupBy(segment.alias("segment"), floor_time("ts", interval).alias("bucket"))
        .agg(
            *(
                aggregate.cast("double").alias(name)
                for name, aggregate in metrics.items()
            )
        )
    )
    filled = _fill_gaps(
        buckets, ["segment"], interval, aligned_start, aligned_end - interval
    ).fillna(0.0, list(counts))
    return filled.unpivot(
        ["segment", "bucket"], list(metrics), "metric", "value"
    ).select(*POINT_KEYS, "value")


def sum_across_segments(segment_series: DataFrame) -> DataFrame:
    """Sum the series of additive metrics across segments into the segment 'all'."""
    grouped = segment_series.withColumn("segment", lit(ALL_SEGMENT)).groupBy(
        *POINT_KEYS
    )
    return grouped.agg(F.sum("value").alias("value"))


def _fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    interval: timedelta,
    first_bucket: Column,
    last_bucket: Column,
) -> DataFrame:
    """Add null-valued rows for missing buckets between rows, and pad each group to `first_bucket` and `last_bucket`."""
    window = Window.partitionBy(*keys).orderBy("bucket")
    span_start = when(lag("bucket").over(window).isNull(), first_bucket).otherwise(
        col("bucket")
    )
    span_end = coalesce(lead("bucket").over(window) - interval, last_bucket)
    spans = df.withColumns({"_since": span_start, "_until": span_end})
    exploded = spans.withColumn(
        "_slot", explode(sequence("_since", "_until", lit(interval)))
    )
    is_observed = col("_slot") == col("bucket")
    value_cols = [name for name in df.columns if name not in (*keys, "bucket")]
    return exploded.select(
        *keys,
        col("_slot").alias("bucket"),
        *(when(is_observed, col(name)).alias(name) for name in value_cols)
    )
