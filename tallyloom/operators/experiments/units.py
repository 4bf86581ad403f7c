"""Aggregation of daily activity into one row of metrics per randomization unit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    date_trunc,
    lit,
    to_date,
    when,
)

from tallyloom.operators.joins import lookup_join

UNIT_KEYS = ("experiment", "unit_id", "arm")
PRE_PERIOD_DAYS = 14


def observation_period_filter(
    experiments: DataFrame, time_col: str = "ts", days_before: int = 0
) -> Column:
    """Build a pushdown predicate that skips rows outside the experiments' overall date range.

    Periods must start and end at midnight UTC, because activity is joined to them by day.
    """
    start, end = col("starts_at"), col("ends_at")
    is_day_aligned = (start == date_trunc("day", start)) & (
        end == date_trunc("day", end)
    )
    first_day, end_day, misaligned_experiment = experiments.agg(
        date_sub(F.min(start), days_before),
        to_date(F.max(end)),
        F.min(when(~is_day_aligned, col("experiment"))),
    ).first()
    if misaligned_experiment is not None:
        raise ValueError(
            f"experiment {misaligned_experiment!r} does not start and end at midnight UTC"
        )
    return (col(time_col) >= lit(first_day).cast("timestamp")) & (
        col(time_col) < lit(end_day).cast("timestamp")
    )


def build_unit_days(
    units: DataFrame, experiments: DataFrame, daily: DataFrame, days_before: int = 0
) -> DataFrame:
    """Join each unit of a listed experiment to its `daily` rows in the period and the preceding `days_before` days.

    `daily` has one row per `user_id` and `day`, so even the most active user causes little join skew.
    Units without a match are kept, with nulls. The period is added as [`first_day`, `end_day`).
    """
    join_conditions = [
        col("unit_id") == col("user_id"),
        col("day") >= date_sub("first_day", days_before),
        col("day") < col("end_day"),
    ]
    return (
        _join_experiment_period(units.select(*UNIT_KEYS), experiments)
        .join(daily, join_conditions, "left")
        .drop("user_id")
    )


def compute_unit_metrics(
    units: DataFrame,
    experiments: DataFrame,
    daily: DataFrame,
    before: Sequence[str] = (),
    days_before: int = PRE_PERIOD_DAYS,
) -> DataFrame:
    """Sum the measures in `daily` for each unit over its experiment's period.

    The measures named in `before` are also summed over the `days_before` days that precede the period,
    as `pre_<name>`. Inactive units are kept, with zeros.
    """
    in_period = col("day") >= col("first_day")

    def sum_if(name: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(name))), lit(0)).cast(
            daily.schema[name].dataType
        )

    unit_days = build_unit_days(units, experiments, daily, days_before if before else 0)
    return unit_days.groupBy(*UNIT_KEYS).agg(
        *(
            sum_if(name, in_period).alias(name)
            for name in daily.columns
            if name not in ("user_id", "day")
        ),
        *(sum_if(name, ~in_period).alias(f"pre_{name}") for name in before),
    )


def compute_first_day_metrics(
    units: DataFrame, experiments: DataFrame, daily: DataFrame
) -> DataFrame:
    """Return the units first exposed within their experiment's period, with that `day` and its zero-filled measures."""
    exposed_units = _join_experiment_period(
        units.withColumn("day", to_date("exposed_at")), experiments
    )
    exposed_units = exposed_units.filter(
        (col("day") >= col("first_day")) & (col("day") < col("end_day"))
    )
    return exposed_units.join(
        daily.withColumnRenamed("user_id", "unit_id"), ["unit_id", "day"], "left"
    ).fillna(0)


def _join_experiment_period(units: DataFrame, experiments: DataFrame) -> DataFrame:
    periods = experiments.select(
        "experiment",
        to_date("starts_at").alias("first_day"),
        to_date("ends_at").alias("end_day"),
    )
    return lookup_join(units, periods, ["experiment"], "inner")
