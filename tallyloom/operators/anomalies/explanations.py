"""Root cause analysis that attributes traffic changes to segments, slices and accounts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    grouping,
    lag,
    lit,
    median,
    try_divide,
    when,
)

from tallyloom.functions.times import DAY, HOUR
from tallyloom.functions.values import all_not_null
from tallyloom.operators.anomalies.series import series_window
from tallyloom.operators.etl.merging import merge_activity
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ranking import top_k
from tallyloom.sources.reuse import checkpoint

WILDCARD = "*"


def find_top_contributors(
    anomalies: DataFrame,
    segment_series: DataFrame,
    k: int = 3,
    offset: timedelta = DAY,
    interval: timedelta = HOUR,
) -> DataFrame:
    """Return the `k` segments that changed most since `offset` earlier, for each anomalous `metric` and `bucket`.

    `segment_series` must hold gap-free series of additive metrics. Ties are broken by ascending segment.
    """
    changes = segment_series.withColumn(
        "earlier", lag("value", offset // interval).over(series_window())
    )
    changes = changes.withColumn("change", col("value") - col("earlier")).filter(
        all_not_null("change")
    )
    contributors = changes.join(anomalies, ["metric", "bucket"])
    return top_k(
        contributors, ["metric", "bucket"], [F.abs("change").desc(), "segment"], k
    )


def find_root_causes(
    counts: DataFrame, attributes: Sequence[str], k: int = 5, lag_days: int = 7
) -> DataFrame:
    """Return each day's `k` slices whose traffic deviated most from the overall change since `lag_days` earlier.

    `counts` must have `day`, the attributes and `events`. A slice fixes some attributes and shows the others
    as '*'. Its `expected` value assumes the same growth rate as the total, and its score is (actual - expected)^2 /
    (actual + expected). Among scores equal to six decimals, slices with fewer fixed attributes rank first.
    """
    is_current = col("_shift") == 0
    daily_counts = counts.groupBy("day", *attributes).agg(
        F.sum("events").alias("events")
    )
    shifted = daily_counts.withColumn("_shift", explode(lit([0, lag_days])))
    shifted = shifted.withColumn("day", date_add("day", col("_shift")))
    grouping_sets = [
        ["day", *(name for bit, name in enumerate(attributes) if mask >> bit & 1)]
        for mask in range(2 ** len(attributes))
    ]
    slices = shifted.groupingSets(grouping_sets, "day", *attributes).agg(
        sum(1 - grouping(name) for name in attributes).alias("_fixed"),
        F.sum(when(is_current, col("events")).otherwise(0)).alias("actual"),
        F.sum(when(~is_current, col("events")).otherwise(0)).alias("earlier"),
    )
    day_window = Window.partitionBy("day")
    slices = slices.withColumns(
        {
            "_total": F.max("actual").over(day_window),
            "_before": F.max("earlier").over(day_window),
        }
    )
    slices = slices.filter(
        (col("_fixed") > 0) & (col("_total") > 0) & (col("_before") > 0)
    )

    actual = col("actual")
    expected = col("earlier").cast("double") * col("_total") / col("_before")
    scored = slices.fillna(WILDCARD, list(attributes)).withColumns(
        {"expected": expected, "score": (actual - expected) ** 2 / (actual + expected)}
    )
    top_slices = top_k(
        scored, ["day"], [F.round("score", 6).desc(), "_fixed", *attributes], k
    )
    return top_slices.select(
        "day", "place", *attributes, "actual", "earlier", "expected", "score"
    )


def decompose_ratio_change(
    report: DataFrame, dimension: str, y: str, x: str, lag_days: int = 7
) -> DataFrame:
    """Decompose each day's change in sum(y) / sum(x) since `lag_days` earlier into per-segment mix and rate effects.

    `report` must have one row per `day` and segment. `mix_effect` is the change in a segment's share of x, weighted
    by how far its baseline ratio was from the overall one; `rate_effect` comes from the change in its own
    ratio. A day's effects sum to `total_change`. Days without a positive current and baseline total of x are excluded.
    """
    baseline = report.select(
        date_add("day", lag_days).alias("day"),
        dimension,
        col(y).alias("_y0"),
        col(x).alias("_x0"),
    )
    merged = merge_activity(
        [report.select("day", dimension, y, x), baseline], ["day", dimension]
    )
    daily_totals = {
        f"{name}_total": F.sum(name).over(Window.partitionBy("day"))
        for name in (y, x, "_y0", "_x0")
    }
    y_current, x_current, y_baseline, x_baseline = map(col, daily_totals)
    baseline_rate = y_baseline / x_baseline
    segment_baseline_rate = coalesce(try_divide("_y0", "_x0"), baseline_rate)
    comparable = merged.withColumns(daily_totals).filter(
        (x_current > 0) & (x_baseline > 0)
    )
    return comparable.select(
        "day",
        dimension,
        (
            (col(x) / x_current - col("_x0") / x_baseline)
            * (segment_baseline_rate - baseline_rate)
        ).alias("mix_effect"),
        ((col(y) - segment_baseline_rate * col(x)) / x_current).alias("rate_effect"),
        (y_current / x_current - baseline_rate).alias("total_change"),
    )


def find_outlier_users(user_days: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Return user-days whose `events` exceed the daily median by over `threshold` median absolute deviations (MAD).

    The MAD is floored at 1. Exact medians are cheap here: Spark keeps one counter per
    distinct value, and n events allow only about sqrt(2n) distinct counts.
    """
    user_days = checkpoint(user_days)
    medians = user_days.groupBy("day").agg(median("events").alias("day_median"))
    deviation = col("events") - col("day_median")
    daily_stats = join_group_summary(user_days, medians, ["day"]).groupBy(
        "day", "day_median"
    )
    daily_stats = daily_stats.agg(median(F.abs(deviation)).alias("day_mad"))
    scored = join_group_summary(user_days, daily_stats, ["day"]).withColumn(
        "score", deviation / greatest("day_mad", lit(1.0))
    )
    return scored.filter(col("score") > threshold)


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], item_col: str, min_percent: float = 1.0
) -> DataFrame:
    """Return the items that account for at least `min_percent` of their group's rows, with exact counts.

    Rows with a null item are excluded from `total`. The more frequent an item is, the more of its rows
    are combined by partial aggregation before the shuffle.
    """
    counts = checkpoint(
        df.filter(all_not_null(item_col))
        .groupBy(*keys, item_col)
        .agg(count("*").alias("events"))
    )
    with_totals = join_group_summary(
        counts, counts.groupBy(*keys).agg(F.sum("events").alias("total")), keys
    )
    heavy_hitters = with_totals.filter(
        col("events") * 100 >= col("total") * min_percent
    )
    return heavy_hitters.select(*keys, item_col, "total", "events")
