"""Detection of distribution drift, which detectors on aggregate totals miss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ranking import value_band
from tallyloom.sources.reuse import checkpoint

# Kolmogorov-Smirnov coefficient for a significance level of 0.001 (one false positive per 1,000 days without drift).
KS_COEFFICIENT_ALPHA_001 = 1.95

_TOLERANCE = 1e-9


def daily_drift(
    df: DataFrame,
    keys: Sequence[str],
    lookback_days: int = 7,
    coefficient: float = KS_COEFFICIENT_ALPHA_001,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov `distance` between each day's values and the previous `lookback_days` days'.

    `df` must have a `day`, a finite `value` and the `keys`, all non-null. Without history, `distance`, `threshold`
    and `drifted` are null. A histogram bounds the distance within each value band, so only the few bands that
    can contain the maximum are sorted by value.
    """
    group_keys = ["day", *keys]
    value_counts = checkpoint(
        df.groupBy(*group_keys, "value")
        .count()
        .withColumn("_band", value_band("value"))
    )
    histogram = value_counts.groupBy(*group_keys, "_band").agg(
        F.sum("count").alias("count")
    )
    bands = checkpoint(
        _select_candidate_bands(
            _expand_to_comparison_days(histogram, lookback_days), group_keys
        )
    )

    candidates = join_group_summary(
        _expand_to_comparison_days(value_counts, lookback_days),
        bands.filter(col("n_history") > 0),
        [*group_keys, "_band"],
    )
    candidate_counts = candidates.groupBy(*bands.columns, "value").agg(
        *_sample_size_aggs()
    )
    band_window = Window.partitionBy(*group_keys, "_band").orderBy("value")
    cdf_diffs = candidate_counts.withColumn(
        "_gap",
        F.abs(
            _cumulative_share_diff(
                F.sum("_own").over(band_window), F.sum("_past").over(band_window)
            )
        ),
    )
    distances = cdf_diffs.groupBy(*group_keys).agg(F.max("_gap").alias("distance"))

    threshold = coefficient * sqrt(1 / col("n") + try_divide(lit(1), "n_history"))
    daily_stats = (
        bands.select(*group_keys, "n", "n_history")
        .distinct()
        .join(distances, group_keys, "left")
    )
    return daily_stats.withColumns(
        {"threshold": threshold, "drifted": col("distance") > threshold + _TOLERANCE}
    )


def _expand_to_comparison_days(counts: DataFrame, lookback_days: int) -> DataFrame:
    """Emit each count as `_own` on its own day and as `_past` on each of the next `lookback_days` days."""
    age, count = col("_age"), col("count")
    exploded = counts.withColumn("_age", explode(sequence(lit(0), lit(lookback_days))))
    current_count = when(age == 0, count).otherwise(0)
    return exploded.withColumns(
        {
            "day": date_add("day", age),
            "_own": current_count,
            "_past": count - current_count,
        }
    )


def _sample_size_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("_own", "_past")]


def _select_candidate_bands(
    histogram: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Select bands whose CDF difference can reach the maximum at any band edge, with the counts below each band."""
    current_count = col("_own")
    history_count = col("_past")
    group_window = Window.partitionBy(*group_keys)
    bands = histogram.groupBy(*group_keys, "_band").agg(*_sample_size_aggs())
    count_cols = {
        "n": F.sum(current_count).over(group_window),
        "n_history": F.sum(history_count).over(group_window),
        "_own_below": F.sum(current_count).over(group_window.orderBy("_band"))
        - current_count,
        "_past_below": F.sum(history_count).over(group_window.orderBy("_band"))
        - history_count,
    }
    with_counts = bands.withColumns(count_cols).filter(col("n") > 0)
    with_edge_max = with_counts.withColumn(
        "_reached",
        F.max(F.abs(_cumulative_share_diff(current_count, history_count))).over(
            group_window
        ),
    )
    upper_bound = greatest(
        _cumulative_share_diff(current_count, lit(0)),
        -_cumulative_share_diff(lit(0), history_count),
    )
    return with_edge_max.filter(
        (col("n_history") == 0) | (upper_bound >= col("_reached"))
    ).select(*group_keys, "_band", *count_cols)


def _cumulative_share_diff(current_count: Column, history_count: Column) -> Column:
    """Return the day's empirical CDF minus the history's, from the counts below a band plus the given counts in it."""
    return try_divide(col("_own_below") + current_count, "n") - try_divide(
        col("_past_below") + history_count, "n_history"
    )
