"""Survival analysis of the time to a user's first event, accounting for right censoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    lit,
    product,
    sqrt,
    try_divide,
    unix_micros,
    when,
)

from tallyloom.functions.times import DAY, TimeLike, in_time_range, to_micros, utc
from tallyloom.functions.values import all_not_null
from tallyloom.operators.joins import lookup_join


def with_days_to_first_event(
    users: DataFrame, events: DataFrame, start_col: str, end: TimeLike
) -> DataFrame:
    """Add `duration`, the whole days from `start_col` to each user's first event before `end`.

    `users` has one row per `user_id`. Users without such an event are censored at `end`, with `has_converted` false.
    """
    observed_events = events.filter(
        all_not_null("user_id") & in_time_range("ts", end=end)
    ).select("user_id", "ts")
    eligible_events = lookup_join(
        observed_events, users.select("user_id", start_col), ["user_id"], "inner"
    ).filter(col("ts") >= col(start_col))
    first_events = eligible_events.groupBy("user_id").agg(F.min("ts").alias("_first"))
    elapsed_micros = unix_micros(coalesce("_first", lit(utc(end)))) - unix_micros(
        start_col
    )
    outcome_cols = {
        "duration": floor(elapsed_micros / to_micros(DAY)).cast("int"),
        "has_converted": all_not_null("_first"),
    }
    return (
        users.join(first_events, "user_id", "left")
        .withColumns(outcome_cols)
        .drop("_first")
    )


def compute_conversion_curve(users: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's Kaplan-Meier cumulative conversion rate by `duration`, with Greenwood's standard error.

    The standard error is null once all users have converted. Users are aggregated first, so each window partition
    holds one row per day.
    """
    converted = col("converted")
    at_risk = col("at_risk")
    risk_table = users.groupBy(*by, "duration").agg(
        count_if("has_converted").alias("converted"),
        count_if(~col("has_converted")).alias("censored"),
    )
    group_window = Window.partitionBy(*by)
    risk_table = risk_table.withColumn(
        "at_risk",
        F.sum(converted + col("censored")).over(group_window.orderBy(desc("duration"))),
    )
    cumulative_window = group_window.orderBy("duration")
    survival_prob = product(1 - converted / at_risk).over(cumulative_window)
    relative_variance = F.sum(
        try_divide(converted / at_risk, at_risk - converted)
    ).over(cumulative_window)
    return risk_table.select(
        *by,
        *("duration", "at_risk", "converted", "censored"),
        (1 - survival_prob).alias("conversion"),
        when(survival_prob > 0, survival_prob * sqrt(relative_variance)).alias(
            "std_error"
        ),
    )
