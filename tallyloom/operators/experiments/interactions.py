"""Interaction effects between concurrent experiments.

A pair of experiments is treated as one joint experiment over their overlap. Its `experiment` and `arm` are structs
with `first` and `second` fields, so unit metrics are computed the same way as for a single experiment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from tallyloom.functions.distributions import normal_p_value
from tallyloom.functions.times import trunc_to_month
from tallyloom.functions.values import ColumnOrName, as_column
from tallyloom.operators.experiments.arms import sample_variance
from tallyloom.operators.experiments.assignment import CONTROL_ARM


def _pair_struct(first: ColumnOrName, second: ColumnOrName) -> Column:
    return struct(as_column(first).alias("first"), as_column(second).alias("second"))


def find_overlapping_pairs(experiments: DataFrame) -> DataFrame:
    """Return each pair of overlapping experiments, in name order, with the overlap period and both lists of arms."""
    months = sequence(
        trunc_to_month("starts_at"), trunc_to_month("ends_at"), expr("INTERVAL 1 MONTH")
    )
    experiment_months = experiments.withColumn("month", explode(months))
    joined = experiment_months.alias("one").join(
        experiment_months.alias("two"), "month"
    )
    pairs = joined.filter(col("one.experiment") < col("two.experiment")).select(
        "month",
        _pair_struct("one.experiment", "two.experiment").alias("experiment"),
        greatest("one.starts_at", "two.starts_at").alias("starts_at"),
        least("one.ends_at", "two.ends_at").alias("ends_at"),
        _pair_struct("one.arms.arm", "two.arms.arm").alias("arms"),
    )
    overlaps = col("starts_at") < col("ends_at")
    return pairs.filter(overlaps & (col("month") == trunc_to_month("starts_at"))).drop(
        "month"
    )


def get_shared_units(units: DataFrame) -> DataFrame:
    """Return one row per unit and pair of experiments that it is enrolled in."""
    joined = units.alias("one").join(units.alias("two"), "unit_id")
    return joined.filter(col("one.experiment") < col("two.experiment")).select(
        _pair_struct("one.experiment", "two.experiment").alias("experiment"),
        "unit_id",
        _pair_struct("one.arm", "two.arm").alias("arm"),
    )


def interaction_test(units: DataFrame, pairs: DataFrame, metric: str) -> DataFrame:
    """Run a z-test per treatment combination of whether the joint effect differs from the sum of individual effects.

    `interaction` is null if any cell of the 2x2 design is empty. `std_error` and `p_value` are null if any cell
    has fewer than two units, or if all cells have zero variance.
    """
    cells = units.groupBy("experiment", "arm").agg(
        count("*").alias("n"),
        avg(metric).alias("mean"),
        sample_variance(metric).alias("variance"),
    )
    treatment_pairs = pairs.withColumn(
        "arm_1", explode(array_remove("arms.first", CONTROL_ARM))
    )
    treatment_pairs = treatment_pairs.withColumn(
        "arm_2", explode(array_remove("arms.second", CONTROL_ARM))
    )
    control = lit(CONTROL_ARM)
    contrast = [
        ("arm_1", "arm_2", 1),
        ("arm_1", control, -1),
        (control, "arm_2", -1),
        (control, control, 1),
    ]
    terms = array(
        *(
            struct(_pair_struct(arm_1, arm_2).alias("arm"), lit(sign).alias("sign"))
            for arm_1, arm_2, sign in contrast
        )
    )
    contrast_cells = treatment_pairs.select(
        "experiment", "arm_1", "arm_2", inline(terms)
    ).join(cells, ["experiment", "arm"], "left")

    min_cell_size = F.min(coalesce("n", lit(0)))
    std_error = sqrt(F.sum(col("variance") / col("n")))
    experiment_cols = [
        col("experiment.first").alias("experiment_1"),
        col("experiment.second").alias("experiment_2"),
    ]
    results = contrast_cells.groupBy(*experiment_cols, "arm_1", "arm_2").agg(
        coalesce(F.sum("n"), lit(0)).alias("units"),
        when(min_cell_size > 0, F.sum(col("sign") * col("mean"))).alias("interaction"),
        when((min_cell_size > 1) & (std_error > 0), std_error).alias("std_error"),
    )
    return results.withColumn(
        "p_value", normal_p_value(col("interaction") / col("std_error"))
    )
