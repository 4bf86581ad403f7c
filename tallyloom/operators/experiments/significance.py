"""Significance tests between arms. Each test first aggregates the units into per-arm summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_samp,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from tallyloom.functions.distributions import (
    normal_critical_value,
    normal_p_value,
    t_critical_value,
    t_p_value,
)
from tallyloom.operators.experiments.arms import (
    EXPERIMENT_KEYS,
    pair_with_control,
    both_arms_have_min_units,
    is_control,
    sample_variance,
)
from tallyloom.operators.ranking import compute_exact_quantiles, value_band
from tallyloom.sources.reuse import checkpoint

WELCH_COLUMNS = ("effect", "statistic", "df", "p_value", "ci_low", "ci_high")


def welch_test(
    units: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str] = EXPERIMENT_KEYS,
    alpha: float = 0.05,
) -> DataFrame:
    """Run Welch's t-test on the difference in means, returning one row per `by`, `metric` and treatment arm."""

    def moments(metric: str) -> Column:
        value = col(metric).cast("double")
        return struct(
            count(value).alias("n"),
            avg(value).alias("mean"),
            sample_variance(value).alias("variance"),
        )

    arm_stats = units.groupBy(*by, "arm").agg(
        *(moments(metric).alias(metric) for metric in metrics)
    )
    arm_stats = arm_stats.unpivot([*by, "arm"], list(metrics), "metric", "_moments")
    return welch_test_from_moments(
        arm_stats.select(*by, "metric", "arm", "_moments.*"), [*by, "metric"], alpha
    )


def welch_test_from_moments(
    arm_stats: DataFrame, by: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Run Welch's t-test from each arm's `n`, `mean` and sample `variance`.

    The test results and confidence interval are null if an arm has fewer than two units or the standard
    error is zero.
    """
    mean_var_a = col("variance_a") / col("n_a")
    mean_var_b = col("variance_b") / col("n_b")
    effect_variance = mean_var_a + mean_var_b
    is_testable = both_arms_have_min_units(2) & (effect_variance > 0)
    dof = effect_variance**2 / (
        mean_var_a**2 / (col("n_a") - 1) + mean_var_b**2 / (col("n_b") - 1)
    )
    effect = col("effect")
    std_error = col("_error")
    tests = pair_with_control(arm_stats, by).withColumns(
        {
            "effect": col("mean_b") - col("mean_a"),
            "_error": when(is_testable, sqrt(effect_variance)),
            "df": when(is_testable, dof),
        }
    )
    tests = tests.withColumns(
        {
            "statistic": effect / std_error,
            "p_value": t_p_value(effect / std_error, col("df")),
            "_margin": t_critical_value(alpha, col("df")) * std_error,
        }
    )
    tests = tests.withColumns(
        {"ci_low": effect - col("_margin"), "ci_high": effect + col("_margin")}
    )
    return tests.select(*by, "arm", "n_a", "n_b", "mean_a", "mean_b", *WELCH_COLUMNS)


def proportion_test(
    units: DataFrame, converted: Column, by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Run a pooled two-proportion z-test on conversion rates, without continuity correction."""
    arm_stats = units.groupBy(*by, "arm").agg(
        count("*").alias("n"), count_if(converted).alias("hits")
    )
    paired = pair_with_control(arm_stats.withColumn("rate", col("hits") / col("n")), by)
    pooled_rate = (col("hits_a") + col("hits_b")) / (col("n_a") + col("n_b"))
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / col("n_a") + 1 / col("n_b"))
    )
    effect = col("rate_b") - col("rate_a")
    tests = paired.select(
        *by,
        *("arm", "n_a", "n_b", "rate_a", "rate_b"),
        effect.alias("effect"),
        when(both_arms_have_min_units(2), try_divide(effect, std_error)).alias(
            "statistic"
        ),
    )
    return tests.withColumn("p_value", normal_p_value(col("statistic")))


def ratio_test(
    units: DataFrame,
    y: str,
    x: str,
    by: Sequence[str] = EXPERIMENT_KEYS,
    alpha: float = 0.05,
) -> DataFrame:
    """Run a z-test on the difference in sum(y) / sum(x), using the delta method for the standard error.

    The standard error assumes that units are independent, but not the events within a unit. A combined
    variance below 1e-15 is treated as zero.
    """
    ratio = try_divide(F.sum(y).cast("double"), F.sum(x))
    residual_variance = (
        var_samp(y) - 2 * ratio * covar_samp(x, y) + ratio**2 * var_samp(x)
    )
    arm_stats = units.groupBy(*by, "arm").agg(
        count("*").alias("n"),
        ratio.alias("ratio"),
        try_divide(residual_variance, count("*") * avg(x) ** 2).alias("variance"),
    )
    effect_variance = col("variance_a") + col("variance_b")
    effect = col("ratio_b") - col("ratio_a")
    std_error = when(
        both_arms_have_min_units(2) & (effect_variance >= 1e-15), sqrt(effect_variance)
    )
    margin = normal_critical_value(alpha) * std_error
    return pair_with_control(arm_stats, by).select(
        *by,
        *("arm", "n_a", "n_b", "ratio_a", "ratio_b"),
        effect.alias("effect"),
        std_error.alias("std_error"),
        (effect / std_error).alias("statistic"),
        normal_p_value(effect / std_error).alias("p_value"),
        (effect - margin).alias("ci_low"),
        (effect + margin).alias("ci_high"),
    )


def mann_whitney_test(
    units: DataFrame, metric: Column, by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Run the Mann-Whitney U test, using the normal approximation with tie correction.

    Units with a null metric are excluded. `u` counts the (treatment, control) unit pairs in which the
    treatment value is greater, plus half of the ties. To avoid a cross join or a full sort of an arm,
    cumulative control counts are computed within narrow value bands and then across the bands.
    """
    n = col("n")
    control_count = F.sum(when(is_control(), n).otherwise(0.0))

    def tie_term(size: Column) -> Column:
        return size**3 - size

    values = units.select(*by, "arm", metric.alias("value")).dropna(subset="value")
    values = values.groupBy(*by, "arm", "value").agg(count("*").alias("n"))
    band_window = Window.partitionBy(*by, "band").orderBy("value")
    values = values.withColumn("band", value_band("value")).withColumns(
        {
            "up_to": control_count.over(band_window),
            "equal": control_count.over(band_window.rangeBetween(0, 0)),
        }
    )
    # A treatment's `ties` is its increment over the control's, so the two sum to the pair's tie correction.
    tied_controls = when(is_control(), 0.0).otherwise(col("equal"))
    band_stats = values.groupBy(*by, "band", "arm").agg(
        F.sum(n).alias("n"),
        F.sum(n * (col("up_to") - col("equal") / 2)).alias("u"),
        F.sum(tie_term(tied_controls + n) - tie_term(tied_controls)).alias("ties"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    lower_bands_window = (
        Window.partitionBy(*by)
        .orderBy("band")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    band_stats = band_stats.withColumn(
        "below", coalesce(control_count.over(lower_bands_window), lit(0.0))
    )
    arm_stats = band_stats.groupBy(*by, "arm").agg(
        F.sum(n).alias("n"),
        F.sum(col("u") + n * col("below")).alias("u"),
        F.sum("ties").alias("ties"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    return _compute_rank_statistics(pair_with_control(arm_stats, by), by)


def _compute_rank_statistics(paired: DataFrame, by: Sequence[str]) -> DataFrame:
    num_pairs = col("n_a").cast("double") * col("n_b")
    num_units = col("n_a").cast("double") + col("n_b")
    u_variance = (
        num_pairs
        / 12
        * (
            num_units
            + 1
            - (col("ties_a") + col("ties_b")) / (num_units * (num_units - 1))
        )
    )
    is_testable = both_arms_have_min_units(2) & (
        least("low_a", "low_b") < greatest("high_a", "high_b")
    )
    statistic = when(is_testable, (col("u_b") - num_pairs / 2) / sqrt(u_variance))
    tests = paired.select(
        *by, "arm", "n_a", "n_b", col("u_b").alias("u"), statistic.alias("statistic")
    )
    return tests.withColumn("p_value", normal_p_value(col("statistic")))


def compute_quantile_effects(
    units: DataFrame,
    metric: str,
    percentiles: Sequence[int],
    by: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compare the arms' exact percentiles of a metric, to show whether light or heavy users drive an effect."""
    quantiles = {f"p{percentile}": percentile / 100 for percentile in percentiles}
    arm_stats = compute_exact_quantiles(
        checkpoint(units), [*by, "arm"], metric, quantiles, size="n"
    )
    value_by_percentile = map_from_arrays(lit(list(percentiles)), array(*quantiles))
    arm_stats = arm_stats.select(
        *by, "arm", "n", explode(value_by_percentile).alias("percent", "value")
    )
    effect = (col("value_b") - col("value_a")).alias("effect")
    paired = pair_with_control(arm_stats, [*by, "percent"])
    return paired.select(
        *by, "arm", "percent", "n_a", "n_b", "value_a", "value_b", effect
    )


def with_q_values(
    tests: DataFrame, family_keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Add `q_value`, the Benjamini-Hochberg adjustment of `p_value` within each family of tests."""
    p_value = col("p_value")
    family_window = Window.partitionBy(*family_keys)
    rank = count(p_value).over(family_window.orderBy(p_value))
    scaled = tests.withColumn(
        "_scaled", try_divide(p_value * count(p_value).over(family_window), rank)
    )
    running_min = F.min("_scaled").over(
        family_window.orderBy(p_value.desc_nulls_first())
    )
    return scaled.withColumn("q_value", running_min).drop("_scaled")
