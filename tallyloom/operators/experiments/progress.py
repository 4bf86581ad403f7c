"""Daily cumulative effects and sequential testing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    exp,
    explode,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    try_divide,
    when,
)

from tallyloom.operators.experiments.arms import (
    pair_with_control,
    both_arms_have_min_units,
)
from tallyloom.operators.experiments.significance import welch_test_from_moments
from tallyloom.operators.experiments.units import UNIT_KEYS


def compute_cumulative_effect(
    unit_days: DataFrame, count_col: str, alpha: float = 0.05
) -> DataFrame:
    """Run Welch's t-test on the per-unit running total of `count_col` for every day of the experiment.

    `unit_days` comes from `build_unit_days`. Units are not replicated for each day: an active day contributes
    only its increment to the arm's moments. P-values are not corrected for repeated testing (peeking).
    """
    increment = coalesce(count_col, lit(0))
    unit_window = Window.partitionBy(*UNIT_KEYS).orderBy("day")
    running_totals = unit_days.withColumns(
        {
            "_total": F.sum(increment).over(unit_window),
            "_is_first": row_number().over(unit_window) == 1,
        }
    )
    entry_day = when(col("_is_first"), col("first_day"))
    moments = _compute_daily_moments(
        running_totals, entry_day, col("_total") - increment, col("_total")
    )
    return welch_test_from_moments(moments, ["experiment", "day"], alpha)


def sequential_test(
    units: DataFrame,
    count_col: str,
    likely_effect: float,
    alpha: float = 0.05,
    min_units: int = 30,
) -> DataFrame:
    """Run a sequential test that allows daily monitoring and early stopping without inflating the false positive rate.

    `units` has one row per unit, with the `day` on which its count became final and the experiment period
    [`first_day`, `end_day`). Uses the mixture sequential probability ratio test (mSPRT; Johari, Koomen,
    Pekelis and Walsh, 2017), which is fastest at detecting effects close to `likely_effect`. The `p_value`
    never increases. It relies on a normal approximation, so it stays at 1 until both arms have `min_units`.
    """
    moments = _compute_daily_moments(units, col("day"), lit(0), col(count_col)).filter(
        col("n") > 0
    )
    effect_var = col("variance_a") / col("n_a") + col("variance_b") / col("n_b")
    prior_var = likely_effect**2
    effect = col("mean_b") - col("mean_a")
    log_likelihood_ratio = (
        prior_var * effect**2 / (effect_var * (effect_var + prior_var))
        - log1p(prior_var / effect_var)
    ) / 2
    daily_p_value = when(
        both_arms_have_min_units(min_units) & (effect_var > 0),
        exp(-log_likelihood_ratio),
    )
    p_value = least(
        F.min(daily_p_value).over(
            Window.partitionBy("experiment", "arm").orderBy("day")
        ),
        lit(1.0),
    )
    results = pair_with_control(moments, ["experiment", "day"]).select(
        "experiment",
        "arm",
        "day",
        "n_a",
        "n_b",
        effect.alias("effect"),
        p_value.alias("p_value"),
    )
    return results.withColumn("decided", col("p_value") < alpha)


def _compute_daily_moments(
    updates: DataFrame, entry_day: Column, old_count: Column, new_count: Column
) -> DataFrame:
    """Compute each arm's `n`, `mean` and `variance` of a count for every experiment day, using exact sums.

    Each row of `updates` changes one unit's count from `old_count` to `new_count` on its `day`. Exactly one
    row per unit has a non-null `entry_day`, the date on which the unit entered the sample.
    """
    increment = new_count - old_count
    square_increment = increment.cast("decimal(18,0)") * (new_count + old_count).cast(
        "decimal(19,0)"
    )
    date_cols = [
        "first_day",
        "end_day",
        entry_day.alias("joined"),
        col("day").alias("since"),
    ]
    daily_increments = updates.groupBy("experiment", "arm", *date_cols).agg(
        count("*").alias("steps"),
        F.sum(increment).alias("sum"),
        F.sum(square_increment).alias("squares"),
    )

    def cumulative_sum(value_col: str, date_col: str) -> Column:
        return F.sum(when(col(date_col) <= col("day"), col(value_col)).otherwise(0))

    n = cumulative_sum("steps", "joined")
    total = cumulative_sum("sum", "since").cast("decimal(19,0)")
    sum_squared_deviations = try_divide(
        (n * cumulative_sum("squares", "since") - total * total).cast("double"), n
    )
    exploded = daily_increments.withColumn(
        "day", explode(sequence("first_day", date_sub("end_day", 1)))
    )
    return exploded.groupBy("experiment", "day", "arm").agg(
        n.alias("n"),
        try_divide(total.cast("double"), n).alias("mean"),
        try_divide(sum_squared_deviations, n - 1).alias("variance"),
    )
