"""Resampling methods for experiments: the Poisson bootstrap and the A/A check."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    percentile,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyloom.operators.experiments.arms import (
    pair_with_control,
    both_arms_have_min_units,
)
from tallyloom.operators.experiments.assignment import even_split_arm
from tallyloom.operators.experiments.significance import welch_test
from tallyloom.sources.reuse import repartition_by_keys

_OBSERVED_REPLICATE = 0


def compute_bootstrap_intervals(
    units: DataFrame,
    ratios: Mapping[str, tuple[str, str | None]],
    num_replicates: int = 1000,
    seed: int = 0,
    alpha: float = 0.05,
) -> DataFrame:
    """Compute percentile confidence intervals for each arm's effect with a Poisson(1) bootstrap.

    `ratios` maps each metric name to a numerator and a denominator column; without a denominator the
    metric is a mean per unit. Replicates with a zero denominator are dropped.

    The weights of m units with identical values sum to a Poisson(m) draw, so such units are grouped
    first, and the cost scales with the number of distinct values rather than units. Each draw is seeded
    by those values, which makes the result independent of row order and task retries.
    """
    value_cols = sorted({name for pair in ratios.values() for name in pair if name})
    group_cols = ["experiment", "arm", *value_cols]
    value_counts = (
        units.withColumns({name: col(name).cast("double") for name in value_cols})
        .groupBy(*group_cols)
        .count()
    )
    value_counts = repartition_by_keys(
        value_counts.withColumn("seed", xxhash64(lit(seed), *group_cols)), "seed"
    )

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (experiment, arm), arm_pdf in batch.groupby(["experiment", "arm"]):
                yield _compute_weighted_sums(
                    arm_pdf, value_cols, num_replicates
                ).assign(experiment=experiment, arm=arm)

    fields_ddl = ", ".join(f"`{name}` double" for name in ("_units", *value_cols))
    partial_sums = value_counts.mapInPandas(
        resample, f"experiment string, arm string, replicate int, {fields_ddl}"
    )
    estimates = [try_divide(F.sum(y), F.sum(x or "_units")) for y, x in ratios.values()]
    arm_stats = partial_sums.groupBy("experiment", "arm", "replicate").agg(
        F.sum("_units").cast("bigint").alias("n"),
        map_from_arrays(lit(list(ratios)), array(*estimates)).alias("_estimates"),
    )
    arm_stats = arm_stats.select(
        "experiment",
        "arm",
        "replicate",
        "n",
        explode("_estimates").alias("metric", "estimate"),
    )
    return _compute_percentile_intervals(
        pair_with_control(arm_stats, ["experiment", "metric", "replicate"]), alpha
    )


def _compute_weighted_sums(
    value_counts: pd.DataFrame, value_cols: Sequence[str], num_replicates: int
) -> pd.DataFrame:
    """Return weighted unit counts and value sums: the observed sample first, then one row per replicate."""
    weights = np.empty((len(value_counts), num_replicates + 1))
    weights[:, _OBSERVED_REPLICATE] = value_counts["count"]
    for row, seed in zip(weights, value_counts["seed"].to_numpy().view(np.uint64)):
        row[1:] = np.random.default_rng(seed).poisson(
            row[_OBSERVED_REPLICATE], num_replicates
        )
    sums = pd.DataFrame(
        np.einsum("cr,cv->rv", weights, value_counts[value_cols].to_numpy()),
        columns=value_cols,
    )
    return sums.assign(
        _units=weights.sum(axis=0), replicate=np.arange(num_replicates + 1)
    )


def _compute_percentile_intervals(paired: DataFrame, alpha: float) -> DataFrame:
    is_observed = col("replicate") == _OBSERVED_REPLICATE
    difference = col("estimate_b") - col("estimate_a")
    results = paired.groupBy("experiment", "metric", "arm").agg(
        F.max(when(is_observed, col("n_a"))).alias("n_a"),
        F.max(when(is_observed, col("n_b"))).alias("n_b"),
        F.max(when(is_observed, difference)).alias("effect"),
        percentile(when(~is_observed, difference), [alpha / 2, 1 - alpha / 2]).alias(
            "_bounds"
        ),
    )
    bounds = when(
        both_arms_have_min_units(2) & col("effect").isNotNull(), col("_bounds")
    )
    return results.withColumns(
        {"ci_low": get(bounds, 0), "ci_high": get(bounds, 1)}
    ).drop("_bounds")


def run_aa_check(
    units: DataFrame,
    metrics: Sequence[str],
    num_splits: int = 1000,
    alpha: float = 0.05,
) -> DataFrame:
    """Split untreated units with the salts 'aa1', 'aa2', ... and count the significant Welch's t-tests.

    If the hashing and the test are sound, the false positive rate `reject_share` is close to `alpha`.
    Each task partially aggregates its units for all splits, so only the arms' moments are shuffled.
    """
    # Convert salts and ids to strings before the explode, rather than once per (salt, id) pair.
    salts = lit(np.array([f"aa{split}" for split in range(1, num_splits + 1)]))
    unit_metrics = repartition_by_keys(units, "unit_id").select(
        col("unit_id").cast("string").alias("_unit"), *metrics
    )
    unit_splits = unit_metrics.select("*", posexplode(salts).alias("split", "_salt"))
    tests = welch_test(
        unit_splits.withColumn("arm", even_split_arm(col("_salt"), "_unit")),
        metrics,
        ["split"],
        alpha,
    )

    def count_rejections(metric: str) -> Column:
        p_value = when(col("metric") == metric, col("p_value"))
        counts = count(p_value).alias("tested"), count_if(p_value < alpha).alias(
            "rejected"
        )
        return struct(lit(metric).alias("metric"), *counts)

    rejection_counts = tests.agg(
        array(*map(count_rejections, metrics)).alias("_outcomes")
    ).select(inline("_outcomes"))
    return rejection_counts.select(
        "metric",
        units.agg(count("*")).scalar().alias("units"),
        "tested",
        "rejected",
        try_divide("rejected", "tested").alias("reject_share"),
    )
