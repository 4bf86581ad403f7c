"""Per-arm summary statistics used by all statistical tests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, var_samp, when

from tallyloom.functions.values import ColumnOrName
from tallyloom.operators.experiments.assignment import CONTROL_ARM

EXPERIMENT_KEYS = ("experiment",)


def is_control() -> Column:
    """Return whether a row belongs to the control arm."""
    return col("arm") == CONTROL_ARM


def has_variance(value: ColumnOrName) -> Column:
    """Aggregate function: return whether the values differ by more than floating-point error."""
    return F.max(value) - F.min(value) > 1e-14 * F.abs(F.max(value))


def sample_variance(value: ColumnOrName) -> Column:
    """Aggregate function: return the sample variance, null for fewer than two values and exactly 0 if constant.

    Merging partial variances can leave a tiny floating-point residual, which would inflate a test statistic.
    """
    return var_samp(value) * has_variance(value).cast("int")


def pair_with_control(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pair each treatment arm's summary (`<column>_b`) with that of its control (`<column>_a`).

    `summary` must have one row per `by` and `arm`, with the unit count in `n`. If there is no control
    row, `n_a` is 0 and the other control columns are null.
    """
    stat_cols = [name for name in summary.columns if name not in (*by, "arm")]
    group_window = Window.partitionBy(*by)
    paired = summary.select(
        *by,
        "arm",
        *(
            F.max(when(is_control(), col(name))).over(group_window).alias(f"{name}_a")
            for name in stat_cols
        ),
        *(col(name).alias(f"{name}_b") for name in stat_cols),
    )
    return paired.filter(~is_control()).fillna({"n_a": 0})


def both_arms_have_min_units(min_units: int) -> Column:
    """Return whether the control and treatment arms each have at least `min_units` units."""
    return least("n_a", "n_b") >= min_units
