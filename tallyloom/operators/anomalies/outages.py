"""Threshold backtests and an outage classifier, both using staff-filed outage tickets as labels."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    hour,
    lag,
    least,
    lit,
    log1p,
    map_from_arrays,
    percentile,
    signum,
    tanh,
    try_divide,
)

from tallyloom.functions.times import HOUR, TimeLike, ceil_time, utc
from tallyloom.operators.anomalies.detectors import moment_band, sigma_detector
from tallyloom.operators.anomalies.series import POINT_KEYS, SERIES_KEYS, series_window
from tallyloom.operators.classifier import predict_probability
from tallyloom.operators.etl.merging import union_all
from tallyloom.sources.reuse import checkpoint


def with_outage_labels(
    points: DataFrame, tickets: DataFrame, interval: timedelta = HOUR
) -> DataFrame:
    """Add `is_outage`, which is true if the bucket falls within [started, ended) of a ticket for its series.

    Tickets that were never closed are ignored. A running count of open tickets avoids a range join
    between points and tickets.
    """
    boundaries = create_map(
        lit(1), ceil_time("started", interval), lit(-1), ceil_time("ended", interval)
    )
    deltas = tickets.filter(col("started") < col("ended"))
    deltas = deltas.select(*SERIES_KEYS, explode(boundaries).alias("_step", "bucket"))
    deltas = deltas.groupBy(*POINT_KEYS).agg(F.sum("_step").alias("_step"))
    is_outage = coalesce(F.sum("_step").over(series_window()) > 0, lit(False))
    labelled = union_all([points, deltas]).withColumn("is_outage", is_outage)
    return labelled.filter(col("_step").isNull()).drop("_step")


def backtest_thresholds(
    labelled: DataFrame, lengths: Sequence[int], widths: Sequence[int]
) -> DataFrame:
    """Compute the sigma detector's precision and recall on outages per metric, window length `n` and band width `k`.

    `labelled` must be a gap-free series with `is_outage`. All parameter combinations are evaluated in one pass.
    """
    histories = array(*(sigma_detector(n).history for n in lengths))
    predictions = (
        labelled.withColumn("histories", map_from_arrays(lit(list(lengths)), histories))
        .select("metric", "value", "is_outage", explode("histories").alias("n", "past"))
        .withColumn("k", explode(lit(list(widths))))
        .withColumn(
            "flagged", moment_band(col("past"), col("n"), col("k")).excludes_value()
        )
    )
    is_flagged = col("flagged")
    is_outage = col("is_outage")
    true_positives = col("hits")
    counts = predictions.groupBy("metric", "n", "k").agg(
        count(is_flagged).alias("scored"),
        count_if(is_flagged & is_outage).alias("hits"),
        count_if(is_flagged & ~is_outage).alias("false_alarms"),
        count_if(~is_flagged & is_outage).alias("misses"),
    )
    return counts.withColumns(
        {
            "precision": try_divide(
                true_positives, true_positives + col("false_alarms")
            ),
            "recall": try_divide(true_positives, true_positives + col("misses")),
        }
    )


def predict_outages(labelled: DataFrame, cutoff: TimeLike) -> DataFrame:
    """Predict the outage probability of each point at or after `cutoff`, using a model trained on earlier points.

    `labelled` must hold finite points with `is_outage`. Features use only the current and earlier values,
    and are unitless, so a single model covers every series.
    """
    features_df, feature_cols = _build_outage_features(labelled)
    features_df = checkpoint(
        features_df.select(*POINT_KEYS, "is_outage", *feature_cols)
    )
    is_training = col("bucket") < utc(cutoff)
    scored = predict_probability(
        features_df.filter(is_training),
        features_df.filter(~is_training),
        feature_cols,
        "is_outage",
    )
    return scored.select(*POINT_KEYS, "is_outage", "score")


def _build_outage_features(points: DataFrame) -> tuple[DataFrame, list[str]]:
    """Build features measuring how far a point and the previous two deviate from their hour-of-day baseline."""
    signed_log = signum("value") * log1p(F.abs("value"))
    hourly_baseline = percentile(signed_log, 0.5).over(
        series_window(hour("bucket")).rowsBetween(-5, -1)
    )
    df = points.withColumn("miss", coalesce(signed_log - hourly_baseline, lit(0.0)))
    # After a level shift every point has a similar residual, so subtract the median of the recent residuals.
    median_residual = coalesce(
        percentile("miss", 0.5).over(series_window().rowsBetween(-23, -1)), lit(0.0)
    )
    df = df.withColumn(
        "jump", least(F.abs(col("miss") - median_residual), F.abs("miss"))
    )
    noise_level = avg("jump").over(series_window())
    df = df.withColumn(
        "surprise", log1p(coalesce(try_divide("jump", noise_level), lit(0.0)))
    )
    features = {
        "surprise": col("surprise"),
        "surprise_squared": col("surprise") ** 2,
        "surprise_1": lag("surprise", 1, 0.0).over(series_window()),
        "surprise_2": lag("surprise", 2, 0.0).over(series_window()),
        "size": tanh("jump"),
    }
    return df.withColumns(features), list(features)
