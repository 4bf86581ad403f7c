"""Linear models of the outcome, fitted for all experiments at once.

Spark aggregates each model's moments, the small normal equations are solved on the aggregated rows,
and the coefficients are joined back to the units.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    get,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from tallyloom.functions.linear import dot, solve
from tallyloom.operators.experiments.arms import (
    EXPERIMENT_KEYS,
    pair_with_control,
    both_arms_have_min_units,
    is_control,
    has_variance,
)
from tallyloom.operators.experiments.assignment import CONTROL_ARM
from tallyloom.operators.joins import join_group_summary
from tallyloom.sources.reuse import checkpoint


def estimate_adjusted_effects(
    units: DataFrame, y: str, covariates: Sequence[str], min_units: int = 5
) -> DataFrame:
    """Estimate each arm's effect by an OLS regression of y on an intercept, the treatment and the covariates.

    `std_error` is heteroskedasticity-robust (HC0). The results are null if an arm has fewer than
    `min_units` units, y is constant or the regressors are linearly dependent.
    """

    def arm_stat(name: str) -> Column:
        return when(is_control(), col(f"{name}_a")).otherwise(col(f"{name}_b"))

    units = checkpoint(units)
    *centred_x, centred_y = (
        col(name) - arm_stat("means")[index]
        for index, name in enumerate([*covariates, y])
    )
    residual = centred_y - dot(col("slopes"), centred_x)
    # The effect is a weighted sum of the outcomes, so its variance is the sum of (weight * residual)^2.
    weight = when(is_control(), -1).otherwise(1) / arm_stat("n") - dot(
        col("balance"), centred_x
    )
    is_estimable = both_arms_have_min_units(min_units) & (col("total") > 0)
    units_with_fits = _join_treatment_fits(
        units, _fit_common_slopes(units, y, covariates)
    )
    results = units_with_fits.groupBy(
        "experiment", "treatment", "n_a", "n_b", "total"
    ).agg(
        when(is_estimable, F.max("effect")).alias("effect"),
        when(is_estimable, sqrt(F.sum((weight * residual) ** 2))).alias("std_error"),
        when(is_estimable, 1 - F.sum(residual**2) / col("total")).alias("r_squared"),
    )
    return results.withColumnRenamed("treatment", "arm").drop("total")


def _fit_common_slopes(
    units: DataFrame, y: str, covariates: Sequence[str]
) -> DataFrame:
    """Fit the pooled within-arm `slopes` and the adjusted `effect` of each treatment against the control.

    `balance` solves the same normal equations for the difference in the arms' covariate means, and
    `total` is the total sum of squares of y.
    """
    columns = [*covariates, y]
    y_index = len(covariates)
    is_varying = [has_variance(name) for name in columns]

    def scatter_entry(row: int, column: int) -> Column:
        cross_products = covar_pop(columns[row], columns[column]) * count("*")
        return when(is_varying[row] & is_varying[column], cross_products).otherwise(0.0)

    arm_stats = units.groupBy(*EXPERIMENT_KEYS, "arm").agg(
        count("*").alias("n"),
        array(*(avg(name).cast("double") for name in columns)).alias("means"),
        array(*map(array, _build_symmetric_matrix(len(columns), scatter_entry))).alias(
            "scatter"
        ),
    )
    within_scatter = _build_symmetric_matrix(
        len(columns), lambda i, j: col("scatter_a")[i][j] + col("scatter_b")[i][j]
    )
    covariate_scatter = [row[:y_index] for row in within_scatter[:y_index]]
    *mean_diffs, raw_effect = (
        col("means_b")[index] - col("means_a")[index] for index in range(len(columns))
    )
    between_ss = raw_effect**2 * col("n_a") * col("n_b") / (col("n_a") + col("n_b"))
    fits = pair_with_control(arm_stats, EXPERIMENT_KEYS).withColumns(
        {
            "slopes": solve(covariate_scatter, within_scatter[y_index][:y_index]),
            "balance": solve(covariate_scatter, mean_diffs),
            "total": within_scatter[y_index][y_index] + between_ss,
        }
    )
    return fits.withColumn("effect", raw_effect - dot(col("slopes"), mean_diffs)).drop(
        "scatter_a", "scatter_b"
    )


def predict_uplift(
    units: DataFrame,
    y: str,
    features: Sequence[str],
    penalty: float = 10.0,
    salt: str = "uplift",
) -> DataFrame:
    """Predict each `treatment`'s effect on y for every unit in that arm or in the control.

    A ridge regression per arm predicts y from pre-experiment features, which should be on similar
    scales; `uplift` is the treatment prediction minus the control prediction. Two-fold cross-fitting
    keeps a unit's own outcome from leaking into its score, so comparing the arms among high-scoring
    units gives an out-of-sample estimate of the gain from targeting. A prediction is null if the other
    fold has no units in that arm.
    """
    units = checkpoint(
        units.withColumn(
            "half", pmod(xxhash64(lit(salt), "unit_id"), lit(2)).cast("int")
        )
    )
    terms = [lit(1.0), *(col(name).cast("double") for name in features)]
    gram = _build_symmetric_matrix(len(terms), lambda i, j: F.sum(terms[i] * terms[j]))
    for index in range(1, len(terms)):
        gram[index][index] += penalty
    fold_models = units.groupBy(*EXPERIMENT_KEYS, "arm", "half").agg(
        count("*").alias("n"),
        solve(gram, [F.sum(term * col(y)) for term in terms]).alias("weights"),
    )
    arm_models = fold_models.groupBy(*EXPERIMENT_KEYS, "arm").agg(
        F.sum("n").alias("n"),
        array(
            *(F.max(when(col("half") != fold, col("weights"))) for fold in (0, 1))
        ).alias("models"),
    )
    control_pred, treated_pred = (
        dot(get(f"models_{suffix}", col("half")), terms) for suffix in "ab"
    )
    return _join_treatment_fits(
        units, pair_with_control(arm_models, EXPERIMENT_KEYS)
    ).select(
        *("experiment", "treatment", "unit_id", "arm", y),
        control_pred.alias("if_control"),
        treated_pred.alias("if_treated"),
        (treated_pred - control_pred).alias("uplift"),
    )


def _build_symmetric_matrix(
    size: int, entry_fn: Callable[[int, int], Column]
) -> list[list[Column]]:
    upper = {
        indices: entry_fn(*indices)
        for indices in combinations_with_replacement(range(size), 2)
    }
    return [
        [upper[min(row, column), max(row, column)] for column in range(size)]
        for row in range(size)
    ]


def _join_treatment_fits(units: DataFrame, fits: DataFrame) -> DataFrame:
    """Join each treatment's fit to the units in that arm and in the control."""
    fits = fits.withColumnRenamed("arm", "treatment")
    fits_by_arm = fits.withColumn("arm", explode(array(lit(CONTROL_ARM), "treatment")))
    return join_group_summary(units, fits_by_arm, [*EXPERIMENT_KEYS, "arm"])
