"""Daily KPIs, with comparisons over time and across segments.

Apart from `compute_daily_kpis`, these functions take a report with one row per `day` and key, so their window
partitions hold at most one row per calendar day or per segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    regexp_replace,
    to_date,
    try_divide,
    unix_date,
)

from tallyloom.functions.measures import measure_aggs
from tallyloom.functions.times import DAY, TimeLike, to_utc_date, trunc_to_month
from tallyloom.functions.values import all_not_null
from tallyloom.operators.ranking import top_k

KPIS = ("dau", "events", "views", "clicks", "purchases", "ctr", "revenue")


def compute_daily_kpis(
    events: DataFrame, by: Sequence[str] = (), time: str = "ts"
) -> DataFrame:
    """Aggregate active users, event counts, click-through rate and revenue by UTC day of `time` and `by` columns."""
    return (
        events.filter(all_not_null(time))
        .groupBy(to_date(time).alias("day"), *by)
        .agg(*measure_aggs(*KPIS))
    )


def unpivot_metrics(
    report: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot a wide report to one row per key and `metric`, with its `value`."""
    return report.unpivot(list(keys), list(metrics), "metric", "value")


def lag_by_days(value_col: str, keys: Sequence[str], days: int) -> Column:
    """Return the value for the same keys exactly `days` calendar days earlier, or null if that day is missing."""
    return F.max(value_col).over(
        Window.partitionBy(*keys).orderBy(unix_date("day")).rangeBetween(-days, -days)
    )


def compute_period_change(
    report: DataFrame, keys: Sequence[str], offsets: Sequence[int] = (1, 7)
) -> DataFrame:
    """Return one row per input row and offset, with the lagged value (`earlier`) and absolute and relative change."""
    lagged_by_offset = map_from_arrays(
        lit(list(offsets)),
        array(*(lag_by_days("value", keys, days) for days in offsets)),
    )
    lagged_df = report.withColumn("_earlier", lagged_by_offset)
    lagged_df = lagged_df.select(
        *report.columns, explode("_earlier").alias("offset_days", "earlier")
    )
    change = col("value") - col("earlier")
    return lagged_df.select(
        *("day", *keys, "offset_days", "value", "earlier"),
        change.alias("abs_change"),
        try_divide(change, "earlier").alias("rel_change"),
    )


def with_trend_metrics(
    report: DataFrame, keys: Sequence[str], metrics: Sequence[str], days: int = 7
) -> DataFrame:
    """Add each metric's trailing mean, ignoring missing days, and its month-to-date total."""
    trailing_window = (
        Window.partitionBy(*keys).orderBy(unix_date("day")).rangeBetween(1 - days, 0)
    )
    mtd_window = Window.partitionBy(*keys, trunc_to_month("day")).orderBy("day")
    trailing_means = {
        f"{name}_mean_{days}d": F.sum(name).over(trailing_window).cast("double")
        / count(name).over(trailing_window)
        for name in metrics
    }
    mtd_totals = {
        f"{name}_mtd": F.sum(name).over(mtd_window).cast(report.schema[name].dataType)
        for name in metrics
    }
    return report.withColumns(trailing_means | mtd_totals)


def get_top_segments(
    report: DataFrame, dimension: str, metric: str, k: int
) -> DataFrame:
    """Return each day's top `k` segments with their `share` of the daily total. Ties break by ascending segment."""
    daily_total = F.sum(metric).over(Window.partitionBy("day"))
    shares = report.withColumn(
        "share", try_divide(col(metric).cast("double"), daily_total.cast("double"))
    )
    return top_k(shares, ["day"], [desc(metric), dimension], k)


def in_lookback_window(as_of: TimeLike, days: int) -> Column:
    """Return whether `day` is one of the `days` complete days before `as_of`."""
    end = to_utc_date(as_of)
    return (col("day") >= end - days * DAY) & (col("day") < end)


def build_snapshot(
    metrics_df: DataFrame,
    as_of: TimeLike,
    label_cols: Sequence[str] = (),
    days: int = 7,
) -> DataFrame:
    """Filter to the `days` complete days before `as_of` and add a formatted message `line` to each row.

    The format is '<day> <labels> <metric>: <value>', with up to four decimals. The system clock is never read.
    """
    formatted_value = regexp_replace(
        col("value").try_cast("decimal(38,4)").cast("string"), r"\.?0{1,4}$", ""
    )
    prefix = concat_ws(" ", col("day").cast("string"), *label_cols, "metric")
    line = concat(prefix, lit(": "), coalesce(formatted_value, lit("n/a")))
    return metrics_df.filter(in_lookback_window(as_of, days)).withColumn("line", line)


def compute_approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each group's percentiles. Each is an observed value within `n / accuracy` ranks of the exact one."""
    estimates = percentile_approx(
        value_col, [percent / 100 for percent in percents], accuracy
    )
    aggregated = (
        df.dropna(subset=value_col)
        .groupBy(*keys)
        .agg(count("*").alias("n"), estimates.alias("_values"))
    )
    values_by_percent = map_from_arrays(lit(list(percents)), "_values")
    return aggregated.select(
        *keys, "n", explode(values_by_percent).alias("percent", value_col)
    ).select(*keys, "percent", "n", value_col)
