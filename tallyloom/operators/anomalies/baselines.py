"""Baselines fitted to the full history of each series.

Inputs should come from `get_finite_points`. EWMA and change point detection run in NumPy, one series at a time.
"""

from collections.abc import Callable, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    hour,
    lit,
    median,
    percentile,
    sort_array,
    sqrt,
    struct,
    to_date,
    try_divide,
    weekday,
    when,
)

from tallyloom.functions.times import DAY, TimeLike, utc
from tallyloom.operators.anomalies.detectors import TOLERANCE, Band
from tallyloom.operators.anomalies.series import POINT_KEYS, SERIES_KEYS


def _apply_per_series(
    points: DataFrame, func: Callable[[np.ndarray], pd.DataFrame], added_schema: str
) -> DataFrame:
    """Apply `func` to each series' values in time order and append the columns declared in `added_schema`.

    The index of the result selects which points are returned. Keys and timestamps stay in Arrow to avoid
    conversions that would cost more than the computation itself.
    """

    def apply_to_group(series: pa.Table) -> pa.Table:
        series = series.sort_by("bucket")
        result = func(series["value"].to_numpy())
        series = series.take(result.index.to_numpy(np.int64))
        for name, column in result.items():
            series = series.append_column(name, pa.array(column))
        return series

    schema = (
        f"metric string, segment string, bucket timestamp, value double, {added_schema}"
    )
    return (
        points.select(*POINT_KEYS, "value")
        .groupBy(*SERIES_KEYS)
        .applyInArrow(apply_to_group, schema)
    )


def ewma_scores(
    points: DataFrame, alpha: float = 0.1, k: float = 3.0, warm_up: int = 24
) -> DataFrame:
    """Score each point against the exponentially weighted mean and variance of all preceding points.

    Gaps are ignored. The first `warm_up` points of a series get no band.
    """

    def compute_ewma(values: np.ndarray) -> pd.DataFrame:
        mean = pd.Series(values).ewm(alpha=alpha, adjust=False).mean().shift()
        scaled_squared_error = (1 - alpha) * (values - mean).fillna(0.0) ** 2
        variance = scaled_squared_error.ewm(alpha=alpha, adjust=False).mean().shift()
        return pd.DataFrame(
            {"mean": mean.where(mean.index >= warm_up), "variance": variance}
        )

    smoothed = _apply_per_series(points, compute_ewma, "mean double, variance double")
    return smoothed.withColumns(
        Band.around(col("mean"), k * sqrt("variance")).scores()
    ).drop("mean", "variance")


def detect_change_points(
    points: DataFrame, min_size: int = 48, min_gain: float = 0.2
) -> DataFrame:
    """Detect persistent level shifts using binary segmentation with a squared-error cost.

    Each segment is split recursively where the cost drops most, with at least `min_size` points on each
    side, provided the relative cost reduction exceeds `min_gain`. `bucket` is the first point after a
    split and `depth` is its recursion depth, starting at 1.
    """

    def segment_series(values: np.ndarray) -> pd.DataFrame:
        split_dtype = np.dtype(
            [
                ("position", "i8"),
                ("depth", "i4"),
                ("mean_before", "f8"),
                ("mean_after", "f8"),
            ]
        )
        return pd.DataFrame.from_records(
            np.fromiter(_find_splits(values, min_size, min_gain), split_dtype),
            index="position",
        )

    return _apply_per_series(
        points, segment_series, "depth int, mean_before double, mean_after double"
    ).drop("value")


def _find_splits(
    values: np.ndarray, min_size: int, min_gain: float
) -> Iterator[tuple[int, int, float, float]]:
    stack = [(0, len(values), 1)]
    while stack:
        start, stop, depth = stack.pop()
        segment, size = values[start:stop], stop - start
        if size < 2 * min_size or segment.min() == segment.max():
            continue
        centered = segment - segment.mean()
        left_sizes = np.arange(min_size, size - min_size + 1)
        gains = (
            np.cumsum(centered)[left_sizes - 1] ** 2
            * size
            / (left_sizes * (size - left_sizes))
        )
        # Treat gains that differ only by floating-point error as ties and pick the earliest split.
        best_index = np.argmax(gains >= gains.max() * (1 - 1e-12))
        if gains[best_index] > min_gain * np.square(centered).sum():
            split = int(left_sizes[best_index])
            yield start + split, depth, segment[:split].mean(), segment[split:].mean()
            stack += [
                (start, start + split, depth + 1),
                (start + split, stop, depth + 1),
            ]


def clipped_baseline(points: DataFrame, k: float = 3.0) -> DataFrame:
    """Compute each series' mean and standard deviation per UTC hour of day, after sigma clipping to convergence.

    Each pass drops values more than `k` standard deviations from the mean of the remaining values, and
    `rounds` counts the passes that dropped at least one. A group holds one value per day, so all passes
    run on its collected array without an additional shuffle.
    """
    initial_moments = _moments_struct(lit(0), lit(0.0), lit(0.0))

    def clip_outliers(state: Column, _value: Column) -> Column:
        def filter_inliers(moments: Column) -> Column:
            max_deviation = coalesce(k * _sample_stddev(moments), lit(0.0)) + TOLERANCE
            return F.filter(
                state["kept"],
                lambda value: F.abs(value - moments["mean"]) <= max_deviation,
            )

        inliers = aggregate(
            state["kept"], initial_moments, _update_moments, filter_inliers
        )
        size = F.size(state["kept"])
        return when(size == state["before"], state).otherwise(
            _clipping_state(inliers, size, state["passes"] + 1)
        )

    groups = points.groupBy(*SERIES_KEYS, hour("bucket").alias("hour_of_day"))
    groups = groups.agg(sort_array(collect_list("value")).alias("values"))
    # Every pass except the last drops a value and at least one always remains, so one pass per value is enough.
    clipped = groups.withColumn(
        "state",
        aggregate("values", _clipping_state(col("values"), -1, 0), clip_outliers),
    )
    moments = aggregate("state.kept", initial_moments, _update_moments)
    return clipped.withColumn("moments", moments).select(
        *SERIES_KEYS,
        "hour_of_day",
        F.size("values").cast("bigint").alias("points"),
        F.size("state.kept").cast("bigint").alias("kept"),
        (col("state.passes") - 1).alias("rounds"),
        "moments.mean",
        _sample_stddev(col("moments")).alias("std_dev"),
    )


def _clipping_state(
    inliers: Column, previous_size: Column | int, passes: Column | int
) -> Column:
    return struct(
        inliers.alias("kept"),
        lit(previous_size).alias("before"),
        lit(passes).alias("passes"),
    )


def _moments_struct(count: Column, mean: Column, sum_of_squares: Column) -> Column:
    return struct(
        count.alias("count"), mean.alias("mean"), sum_of_squares.alias("squares")
    )


def _update_moments(moments: Column, value: Column) -> Column:
    """Update the running moments with Welford's algorithm, which stays exact when all values are equal."""
    count = moments["count"] + 1
    delta = value - moments["mean"]
    mean = moments["mean"] + delta / count
    return _moments_struct(count, mean, moments["squares"] + delta * (value - mean))


def _sample_stddev(moments: Column) -> Column:
    return sqrt(try_divide(moments["squares"], moments["count"] - 1))


def forecast_scores(
    points: DataFrame,
    cutoff: TimeLike,
    min_points: int = 168,
    level_lookback: timedelta = 3 * DAY,
    coverage: float = 0.98,
) -> DataFrame:
    """Score points at or after `cutoff` against a forecast fitted to the earlier points.

    The forecast is the series' recent level multiplied by hour-of-day and weekend seasonal factors.
    All three are medians, so they are robust to past outages. The band is sized to contain the fraction
    `coverage` of the training points. Series with fewer than `min_points` training points, or whose
    training values are all zero, are excluded.
    """
    window = Window.partitionBy(*SERIES_KEYS)
    train_value = col("known")

    def series_median(value: Column, *partition_cols: Column) -> Column:
        return median(value).over(Window.partitionBy(*SERIES_KEYS, *partition_cols))

    def seasonal_factor(ratio: Column, season: Column) -> Column:
        median_ratio = series_median(ratio, season)
        return when(median_ratio > 0, median_ratio).otherwise(1.0)

    df = points.withColumn("known", when(col("bucket") < utc(cutoff), col("value")))
    df = df.withColumns(
        {
            "usable": (F.count(train_value).over(window) >= min_points)
            & (F.max(F.abs(train_value)).over(window) > 0),
            "last_known": F.max(when(train_value.isNotNull(), col("bucket"))).over(
                window
            ),
            "overall": series_median(train_value),
        }
    ).where("usable")
    df = df.withColumn("day_level", series_median(train_value, to_date("bucket")))
    df = df.withColumn(
        "hourly", seasonal_factor(try_divide(train_value, "day_level"), hour("bucket"))
    )
    df = df.withColumn(
        "weekly",
        seasonal_factor(try_divide("day_level", "overall"), weekday("bucket") >= 5),
    )
    seasonality = col("hourly") * col("weekly")
    level = series_median(
        when(
            col("bucket") > col("last_known") - level_lookback,
            train_value / seasonality,
        )
    )
    abs_residual = F.abs(train_value - col("day_level") * col("hourly")) / seasonality
    df = df.withColumns(
        {"level": level, "reach": percentile(abs_residual, coverage).over(window)}
    )

    scores = Band.around(col("level") * seasonality, col("reach") * seasonality).scores(
        tolerance=0.0
    )
    return (
        df.where(col("bucket") >= utc(cutoff))
        .withColumns(scores)
        .select(*POINT_KEYS, "value", *scores)
    )
