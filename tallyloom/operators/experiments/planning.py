"""Power analysis and sample size estimation."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, ceil, col, count, explode, lit, try_divide, when

from tallyloom.functions.distributions import normal_critical_value
from tallyloom.operators.experiments.arms import sample_variance


def compute_sample_size(
    units: DataFrame,
    metric: str,
    lift_percents: Sequence[int],
    by: Sequence[str] = (),
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Estimate the units per arm required to detect each relative lift in the metric's mean, from untreated units.

    The sample size is null if the metric's variance or mean is 0.
    """
    z = normal_critical_value(alpha) + NormalDist().inv_cdf(power)
    baseline_stats = units.groupBy(*by).agg(
        count("*").alias("units"),
        avg(metric).alias("mean"),
        sample_variance(metric).alias("variance"),
    )
    effect = col("mean") * col("lift_pct") / 100
    sample_size = when(
        col("variance") > 0, ceil(try_divide(2 * col("variance") * z**2, effect**2))
    )
    return baseline_stats.withColumn(
        "lift_pct", explode(lit(list(lift_percents)))
    ).select(
        *by,
        "lift_pct",
        "units",
        "mean",
        "variance",
        effect.alias("effect"),
        sample_size.alias("units_per_arm")
    )
