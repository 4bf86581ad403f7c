"""Anomaly detectors that score each point of a gap-free series against the preceding points.

The history excludes the current point and includes earlier anomalies, so later points never change a score.
A band is null until its lookback window is complete.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    get,
    lag,
    lit,
    pmod,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    unix_micros,
    when,
)

from tallyloom.functions.times import DAY, HOUR, to_micros
from tallyloom.operators.anomalies.series import series_window

# Distance a value must lie outside its band, so that floating-point error on a constant series is not flagged.
TOLERANCE = 1e-9


class Band(NamedTuple):
    """The expected value of a point and the bounds of its normal range."""

    expected: Column
    lower: Column
    upper: Column

    @classmethod
    def around(cls, expected: Column, margin: Column) -> "Band":
        """Create a symmetric band of `expected` +/- `margin`."""
        return cls(expected, expected - margin, expected + margin)

    def excludes_value(self, tolerance: float = TOLERANCE) -> Column:
        """Return whether `value` lies outside the band, or null if either is null."""
        return (col("value") < self.lower - tolerance) | (
            col("value") > self.upper + tolerance
        )

    def scores(self, tolerance: float = TOLERANCE) -> dict[str, Column]:
        """Return the scoring columns `expected`, `lower`, `upper` and `is_anomaly`."""
        return self._asdict() | {"is_anomaly": self.excludes_value(tolerance)}


class Detector(NamedTuple):
    """A window expression that summarizes a point's history, and a function that builds a band from that summary.

    The two steps are separate because Spark re-evaluates a window expression everywhere it is referenced.
    """

    history: Column
    band: Callable[[Column], Band]


def score(
    series: DataFrame, detector: Detector, tolerance: float = TOLERANCE
) -> DataFrame:
    """Apply a detector, adding the `expected`, `lower`, `upper` and `is_anomaly` columns."""
    band = detector.band(col("_history"))
    return (
        series.withColumn("_history", detector.history)
        .withColumns(band.scores(tolerance))
        .drop("_history")
    )


def detect_by_vote(
    series: DataFrame, detectors: Mapping[str, Detector], min_votes: int = 2
) -> DataFrame:
    """Return points flagged by at least `min_votes` detectors, with a flag per detector and the `votes` count."""
    histories = {name: detector.history for name, detector in detectors.items()}
    flags = {
        name: detector.band(col(name)).excludes_value()
        for name, detector in detectors.items()
    }
    votes = sum(when(col(name), 1).otherwise(0) for name in detectors)
    return (
        series.withColumns(histories)
        .withColumns(flags)
        .withColumn("votes", votes)
        .filter(col("votes") >= min_votes)
    )


def period_detector(
    offset: timedelta = DAY, relative_margin: float = 0.5, interval: timedelta = HOUR
) -> Detector:
    """Build a detector that expects the value one `offset` earlier, +/- `relative_margin` times its magnitude."""
    if offset % interval:
        raise ValueError(
            f"the offset {offset} is not a whole number of buckets of {interval}"
        )
    lagged_value = lag("value", offset // interval).over(series_window())
    return Detector(
        lagged_value, lambda value: Band.around(value, relative_margin * F.abs(value))
    )


def sigma_detector(n: int = 24, k: float = 3.0) -> Detector:
    """Build a detector that expects the mean of the previous `n` points, +/- `k` sample standard deviations."""
    return _moment_detector(series_window(), n, k)


def seasonal_detector(season: timedelta = DAY, n: int = 7, k: float = 3.0) -> Detector:
    """Build a detector like `sigma_detector` over the same time slot of the previous `n` seasons."""
    return _moment_detector(
        series_window(pmod(unix_micros("bucket"), lit(to_micros(season)))), n, k
    )


def moment_band(moments: Column, n: Column | int, k: Column | float) -> Band:
    """Build the band from the history of a sigma or seasonal detector with window length `n`."""
    # Summing equal values can introduce rounding error, and a constant history must predict exactly its value.
    mean = when(moments["deviation"] == 0, moments["last"]).otherwise(
        moments["sum"] / n
    )
    return Band.around(when(moments["count"] == n, mean), k * moments["deviation"])


def _moment_detector(window: WindowSpec, n: int, k: float) -> Detector:
    frame = window.rowsBetween(-n, -1)
    moments = struct(
        count("value").over(frame).alias("count"),
        F.sum("value").over(frame).alias("sum"),
        stddev_samp("value").over(frame).alias("deviation"),
        lag("value").over(window).alias("last"),
    )
    return Detector(moments, lambda history: moment_band(history, n, k))


def iqr_detector(n: int = 24, k: float = 1.5) -> Detector:
    """Build a detector bounded by the quartiles of the previous `n` points, widened by `k` interquartile ranges.

    The expected value is the median. Unlike with `sigma_detector`, one spike does not mask the next.
    """

    def build_band(sorted_values: Column) -> Band:
        def quantile(fraction: float) -> Column:
            index, weight = divmod((n - 1) * fraction, 1)
            lower = get(sorted_values, int(index))
            upper = get(sorted_values, min(int(index) + 1, n - 1))
            return when(size(sorted_values) == n, lower + (upper - lower) * weight)

        q1, q3 = quantile(0.25), quantile(0.75)
        return Band(quantile(0.5), q1 - k * (q3 - q1), q3 + k * (q3 - q1))

    history = sort_array(
        collect_list("value").over(series_window().rowsBetween(-n, -1))
    )
    # Wrap the history in a one-element array so it is sorted once, even if the expression is inlined into a filter.
    band_values = transform(
        array(history), lambda sorted_values: array(*build_band(sorted_values))
    )[0]
    return Detector(band_values, lambda values: Band(values[0], values[1], values[2]))
