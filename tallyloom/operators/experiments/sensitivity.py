"""Variance reduction and other unit metric transformations that improve test sensitivity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, covar_samp, lit, try_divide, when

from tallyloom.functions.hashing import hash_bucket
from tallyloom.operators.experiments.arms import (
    EXPERIMENT_KEYS,
    is_control,
    sample_variance,
)
from tallyloom.operators.experiments.significance import welch_test
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ranking import compute_exact_quantiles
from tallyloom.sources.reuse import checkpoint


def apply_cuped(units: DataFrame, y: str, covariate: str) -> DataFrame:
    """Add `adjusted`: y minus the component predicted by a pre-experiment covariate (CUPED).

    The slope `theta` is pooled over all arms, and is 0 if `covariate` is constant. The adjusted metric
    has the same mean as y and no greater variance.
    """
    units = checkpoint(units)
    theta = coalesce(
        try_divide(covar_samp(y, covariate), sample_variance(covariate)), lit(0.0)
    )
    fits = units.groupBy(*EXPERIMENT_KEYS).agg(
        theta.alias("theta"), avg(covariate).alias("_centre")
    )
    adjusted = col(y) - col("theta") * (col(covariate) - col("_centre"))
    return (
        join_group_summary(units, fits, EXPERIMENT_KEYS)
        .withColumn("adjusted", adjusted)
        .drop("_centre")
    )


def linearized_test(units: DataFrame, y: str, x: str) -> DataFrame:
    """Run Welch's t-test on y - `control_ratio` * x, the unit-level linearization of sum(y) / sum(x).

    If the control's sum of x is zero or null, the ratio, the effect and the test results are null.
    """
    units = checkpoint(units)
    control_totals = units.groupBy(*EXPERIMENT_KEYS).agg(
        F.sum(when(is_control(), col(y))).cast("double").alias("_y"),
        F.sum(when(is_control(), col(x))).cast("double").alias("_x"),
    )
    # Divide last so units matching the control ratio get exactly 0. Units are still counted if the ratio is null.
    linearized = coalesce(
        try_divide(col(y) * col("_x") - col("_y") * col(x), "_x"), lit(0.0)
    )
    new_columns = {"control_ratio": try_divide("_y", "_x"), "linearized": linearized}
    linearized_units = join_group_summary(
        units, control_totals, EXPERIMENT_KEYS
    ).withColumns(new_columns)
    tests = welch_test(
        linearized_units, ["linearized"], [*EXPERIMENT_KEYS, "control_ratio"]
    ).drop("metric", "mean_a", "mean_b")
    return tests.withColumn(
        "effect", when(col("control_ratio").isNotNull(), col("effect"))
    )


def winsorize(units: DataFrame, metric: str, quantile: float = 0.99) -> DataFrame:
    """Add `winsorized`: the metric capped at `ceiling`, its exact quantile over all arms."""
    units = checkpoint(units)
    ceilings = compute_exact_quantiles(
        units, EXPERIMENT_KEYS, metric, {"ceiling": quantile}
    )
    value = col(metric).cast("double")
    capped = when(value > col("ceiling"), col("ceiling")).otherwise(value)
    return join_group_summary(units, ceilings, EXPERIMENT_KEYS, "left").withColumn(
        "winsorized", capped
    )


def compute_bucket_ratios(
    units: DataFrame, y: str, x: str, num_buckets: int = 50, salt: str = "bucket"
) -> DataFrame:
    """Group each arm's units into hash buckets, whose `ratio` sum(y) / sum(x) is approximately normal.

    Buckets whose sum of x is zero or null are dropped.
    """
    bucketed = units.groupBy(
        *EXPERIMENT_KEYS,
        "arm",
        hash_bucket(lit(salt), "unit_id", num_buckets).alias("bucket")
    )
    return bucketed.agg(
        try_divide(F.sum(y).cast("double"), F.sum(x)).alias("ratio")
    ).dropna(subset="ratio")
