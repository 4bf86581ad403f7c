"""Order statistics that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    lit,
    log2,
    row_number,
    signum,
    struct,
    when,
)

from tallyloom.functions.values import ColumnOrName, finite_or_null
from tallyloom.operators.joins import join_group_summary

_BANDS_PER_DOUBLING = 256
_MIN_EXPONENT = -1075


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit on both sides of the shuffle, so each task sends at most `k` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def value_band(value: ColumnOrName) -> Column:
    """Return an order-preserving, log-scale band index. Values in the same band are within 0.3% of each other.

    Ranks can then be computed in two small steps: across the bands of a group, and within each band.
    """
    magnitude = floor((log2(F.abs(value)) - _MIN_EXPONENT) * _BANDS_PER_DOUBLING)
    return coalesce(signum(value).cast("bigint") * magnitude, lit(0))


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    quantiles: Mapping[str, float],
    size: str | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of each group's finite values, one column per quantile.

    A histogram locates the few bands that contain the target positions, and only their values are
    shuffled and sorted. `df` is read twice. `size` optionally names a column for the group's value count.
    """
    banded = df.select(
        struct(*keys).alias("_group"),
        finite_or_null(value).cast("double").alias("_value"),
    )
    banded = banded.dropna(subset="_value").withColumn("_band", value_band("_value"))
    positions = {
        name: (col("_size") - 1) * quantile for name, quantile in quantiles.items()
    }

    def contains(position: Column) -> Column:
        return (col("_first") <= position) & (position < col("_first") + col("count"))

    def interpolate(position: Column) -> Column:
        lower = F.max(when(contains(floor(position)), col("_value")))
        upper = F.max(when(contains(ceil(position)), col("_value")))
        return lower + (upper - lower) * F.max(position - floor(position))

    group_window = Window.partitionBy("_group")
    histogram = banded.groupBy("_group", "_band").count()
    histogram = histogram.withColumn(
        "_first", F.sum("count").over(group_window.orderBy("_band")) - col("count")
    )
    histogram = histogram.withColumn("_size", F.sum("count").over(group_window))
    is_target_band = reduce(
        or_, (contains(floor(pos)) | contains(ceil(pos)) for pos in positions.values())
    )

    candidates = join_group_summary(
        banded, histogram.filter(is_target_band).drop("count"), ["_group", "_band"]
    )
    value_counts = candidates.groupBy(
        "_group", "_band", "_first", "_size", "_value"
    ).count()
    offset_in_band = F.sum("count").over(
        Window.partitionBy("_group", "_band").orderBy("_value")
    ) - col("count")
    value_counts = value_counts.withColumn("_first", col("_first") + offset_in_band)
    results = value_counts.groupBy("_group", "_size").agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )
    return results.select(
        "_group.*", *quantiles, *([col("_size").alias(size)] if size else [])
    )
