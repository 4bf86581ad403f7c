"""Cohort analysis: retention, revenue and funnels."""

from collections.abc import Sequence
from datetime import timedelta
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    floor,
    get,
    lit,
    months_between,
    posexplode,
    trunc,
    try_divide,
    unix_micros,
)

from tallyloom.functions.times import DAY, to_micros, trunc_to_week
from tallyloom.functions.values import MONEY_TYPE, sum_money, all_not_null
from tallyloom.operators.etl.merging import union_all
from tallyloom.operators.joins import find_hot_keys, lookup_join
from tallyloom.sources.reuse import checkpoint


def get_active_periods(
    activity: DataFrame, period: str, user_col: str = "user_id", time_col: str = "ts"
) -> DataFrame:
    """Return one row per `user_id` and calendar 'week' or 'month' with activity.

    `cohort` is the start of the user's first active period and `offset` is the number of periods since then.
    """
    if period not in ("week", "month"):
        raise ValueError(f"period must be 'week' or 'month', not {period!r}")
    valid_activity = activity.filter(all_not_null(user_col, time_col))
    periods = valid_activity.select(
        col(user_col).alias("user_id"), trunc(time_col, period).alias("start")
    ).distinct()
    periods = periods.withColumn(
        "cohort", F.min("start").over(Window.partitionBy("user_id"))
    )
    offset = (
        datediff("start", "cohort") / 7
        if period == "week"
        else months_between("start", "cohort")
    )
    return periods.select("user_id", "cohort", offset.cast("int").alias("offset"))


def compute_retention(periods: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the `active` users of each cohort at each offset and compute their share of `cohort_size`.

    `periods` is the output of `get_active_periods`, plus any `by` columns, which must be constant per user.
    """
    counts = periods.groupBy("cohort", *by, "offset").agg(count("*").alias("active"))
    cohort_size = first("active").over(
        Window.partitionBy("cohort", *by).orderBy("offset")
    )
    return counts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active") / cohort_size}
    )


def compute_cohort_revenue(
    users: DataFrame, charges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate revenue by signup week, the `by` columns and full weeks since each user's registration.

    Charges made before registration are excluded. `cohort_size` includes non-paying users.
    """
    cohort_keys = ["cohort_week", *by]
    members = users.select(
        "user_id",
        "registered_at",
        trunc_to_week("registered_at").alias("cohort_week"),
        *by,
    )
    tenure_micros = unix_micros("charged_at") - unix_micros("registered_at")
    valid_charges = lookup_join(charges, members, ["user_id"], "inner").filter(
        tenure_micros >= 0
    )
    weekly_revenue = valid_charges.groupBy(
        *cohort_keys,
        floor(tenure_micros / to_micros(7 * DAY)).cast("int").alias("week_offset"),
    ).agg(
        count_distinct("user_id").alias("payers"), sum_money("amount").alias("revenue")
    )
    cohort_sizes = members.groupBy(*cohort_keys).agg(count("*").alias("cohort_size"))
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy(*cohort_keys).orderBy("week_offset")
    )
    return weekly_revenue.join(cohort_sizes, cohort_keys).select(
        *cohort_keys,
        "week_offset",
        "cohort_size",
        "payers",
        "revenue",
        cumulative_revenue.cast(MONEY_TYPE).alias("cumulative_revenue"),
        (cumulative_revenue.cast("double") / col("cohort_size")).alias(
            "revenue_per_user"
        ),
    )


def compute_funnel(
    events: DataFrame, steps: Sequence[str], conversion_window: timedelta = DAY
) -> DataFrame:
    """Count the users who reach each step of an ordered funnel of event types within the conversion window.

    A user enters the funnel at their earliest event of the first type and cannot re-enter. Each later step matches
    their earliest event of that type strictly after the previous step and strictly before entry plus
    `conversion_window`. Each event is joined to a single row, its user's previous stage, which avoids sorting events
    per user. The input is scanned once, and hot keys are computed at most once.
    """
    funnel_events = events.filter(
        all_not_null("user_id", "ts") & col("event_type").isin(*steps)
    )
    funnel_events = checkpoint(funnel_events.select("user_id", "event_type", "ts"))
    get_hot_keys = cache(lambda: find_hot_keys(funnel_events, ["user_id"]))

    def filter_by_type(event_type: str) -> DataFrame:
        return funnel_events.filter(col("event_type") == event_type).select(
            "user_id", "ts"
        )

    first_stage = (
        filter_by_type(steps[0]).groupBy("user_id").agg(F.min("ts").alias("at"))
    )
    stages = [first_stage.withColumn("deadline", col("at") + conversion_window)]
    for event_type in steps[1:]:
        stages[-1] = checkpoint(stages[-1])
        matches = lookup_join(
            filter_by_type(event_type), stages[-1], ["user_id"], "inner", get_hot_keys
        )
        valid_matches = matches.filter(
            (col("ts") > col("at")) & (col("ts") < col("deadline"))
        )
        stages.append(
            valid_matches.groupBy("user_id", "deadline").agg(F.min("ts").alias("at"))
        )
    return _compute_step_conversion(stages, steps)


def _compute_step_conversion(
    stages: Sequence[DataFrame], steps: Sequence[str]
) -> DataFrame:
    index = col("index")
    reached_steps = union_all(
        [stage.select(lit(i).alias("index")) for i, stage in enumerate(stages)]
    )
    counts = array(*(count_if(index == i) for i in range(len(steps))))
    counts_df = reached_steps.agg(counts.alias("counts"))
    counts_df = counts_df.select("counts", posexplode("counts").alias("index", "users"))
    return counts_df.select(
        (index + 1).alias("step"),
        get(lit(list(steps)), index).alias("step_name"),
        "users",
        try_divide("users", get("counts", 0)).alias("share_of_first"),
        try_divide("users", get("counts", index - 1)).alias("share_of_previous"),
    )
