"""Active user metrics: exact counts, mergeable HyperLogLog sketches and weekly growth accounting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
    trunc,
    when,
)

from tallyloom.functions.times import trunc_to_week
from tallyloom.functions.values import all_not_null
from tallyloom.operators.etl.activity import count_chat_messages
from tallyloom.operators.etl.merging import merge_activity
from tallyloom.sources.reuse import checkpoint

# A sketch has 2^14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14


def _last_day(df: DataFrame) -> Column:
    return df.agg(F.max("day")).scalar()


def count_active_users(activity: DataFrame, days: int = 7) -> DataFrame:
    """Count exact distinct users per day (`dau`) and over the trailing `days` days (`active`).

    `activity` has `user_id` and `day`; the result ends on its last day. Each visit spans the following
    days until it leaves the trailing window or the user's next visit starts. A user's spans never
    overlap, so plain counts can replace distinct counts.
    """
    visits = (
        activity.filter(all_not_null("user_id", "day"))
        .select("user_id", "day")
        .distinct()
    )
    next_visit = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    span_end = least(date_add("day", days - 1), date_sub(next_visit, 1))
    spans = visits.select(col("day").alias("visit"), span_end.alias("until"))
    spans = spans.groupBy("visit", "until").agg(count("*").alias("users"))
    span_days = spans.withColumn("day", explode(sequence("visit", "until")))
    same_day_users = when(col("day") == col("visit"), col("users")).otherwise(0)
    counts = span_days.groupBy("day").agg(
        F.sum(same_day_users).alias("dau"), F.sum("users").alias("active")
    )
    return counts.filter(col("day") <= _last_day(activity))


def audience_sketch() -> Column:
    """Aggregate `user_id` into a bounded-size, mergeable HyperLogLog sketch for estimating distinct users."""
    return hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")


def _hll_union_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))


def estimate_active_users(activity: DataFrame, window_days: Sequence[int]) -> DataFrame:
    """Estimate distinct users over each trailing window in `window_days`. Only daily sketches are shuffled."""
    daily_sketches = checkpoint(
        activity.filter(all_not_null("day")).groupBy("day").agg(audience_sketch())
    )
    exploded = daily_sketches.withColumn("window_days", explode(lit(list(window_days))))
    exploded = exploded.withColumn(
        "day", explode(sequence("day", date_add("day", col("window_days") - 1)))
    )
    estimates = exploded.groupBy("day", "window_days").agg(
        _hll_union_estimate().alias("active_users")
    )
    return estimates.filter(
        (col("active_users") > 0) & (col("day") <= _last_day(daily_sketches))
    )


def estimate_reach(
    summaries: DataFrame, dimension: str, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll up events and estimated distinct users per calendar period, for each segment and for 'all'.

    `summaries` has `day`, the dimension, `events` and an `audience_sketch`.
    """
    period_starts = map_from_arrays(
        lit(list(grains)), array(*(trunc("day", grain) for grain in grains))
    )
    exploded = summaries.select(
        "*", explode(period_starts).alias("grain", "period_start")
    )
    period_keys = ["grain", "period_start"]
    segment = when(grouping(dimension) == 1, "all").otherwise(col(dimension))
    rollup = exploded.groupingSets(
        [[*period_keys, dimension], period_keys], *period_keys, dimension
    ).agg(
        segment.alias("_segment"),
        F.sum("events").alias("events"),
        _hll_union_estimate().alias("reach"),
    )
    return rollup.drop(dimension).withColumnRenamed("_segment", dimension)


def compute_growth_accounting(activity: DataFrame) -> DataFrame:
    """Count each week's new, retained and returned users, and those who churned since the previous week.

    `activity` has `user_id` and `ts`; the result ends at the last week with active users.
    """
    visits = (
        activity.filter(all_not_null("user_id", "ts"))
        .select("user_id", trunc_to_week("ts").alias("week"))
        .distinct()
    )
    gap_days = datediff(
        "week", lag("week").over(Window.partitionBy("user_id").orderBy("week"))
    )
    weekly = (
        visits.withColumn("pause", gap_days)
        .groupBy("week")
        .agg(
            count("*").alias("active_users"),
            count_if(col("pause").isNull()).alias("new_users"),
            count_if(col("pause") == 7).alias("retained_users"),
            count_if(col("pause") > 7).alias("returned_users"),
        )
    )
    weekly = checkpoint(weekly)
    previous_week = weekly.select(
        date_add("week", 7).alias("week"), col("active_users").alias("_before")
    )
    growth = merge_activity([weekly, previous_week], ["week"]).filter(
        col("week") <= weekly.agg(F.max("week")).scalar()
    )
    return growth.withColumn("lost_users", col("_before") - col("retained_users")).drop(
        "_before"
    )


def compute_engagement_curve(activity: DataFrame) -> DataFrame:
    """Count the `users` active on exactly N days, with the share active on N or more (`share_at_least`).

    `activity` has `user_id` and `day`, already filtered to the period of interest.
    """
    valid_activity = activity.filter(all_not_null("user_id", "day"))
    per_user = valid_activity.groupBy("user_id").agg(
        count_distinct("day").alias("active_days")
    )
    histogram = checkpoint(per_user.groupBy("active_days").count())
    exploded = histogram.withColumn("level", explode(sequence(lit(1), "active_days")))
    users_at_level = when(col("level") == col("active_days"), col("count")).otherwise(0)
    curve = exploded.groupBy("level").agg(
        F.sum(users_at_level).alias("users"), F.sum("count").alias("at_least")
    )
    share = col("at_least") / histogram.agg(F.sum("count")).scalar()
    return curve.select(
        col("level").alias("active_days"), "users", share.alias("share_at_least")
    )


def compute_messaging_metrics(
    messages: DataFrame, feed_activity: DataFrame
) -> DataFrame:
    """Count messages, conversations, senders and senders also active in the feed, for each day with messages.

    A conversation is an unordered pair of distinct, non-null users. `feed_activity` has `user_id` and
    `day`.
    """
    message_counts = checkpoint(count_chat_messages(messages))
    sender = col("sender_id")
    receiver = col("receiver_id")
    conversation_key = when(
        sender != receiver, struct(least(sender, receiver), greatest(sender, receiver))
    )
    volume = message_counts.groupBy("day").agg(
        F.sum("messages").alias("messages"),
        count_distinct(conversation_key).alias("conversations"),
    )
    senders = (
        message_counts.filter(all_not_null(sender))
        .select("day", sender.alias("user_id"))
        .distinct()
    )
    feed_users = (
        feed_activity.select("day", "user_id")
        .distinct()
        .withColumn("in_feed", lit(True))
    )
    overlap = (
        senders.join(feed_users, ["day", "user_id"], "left")
        .groupBy("day")
        .agg(
            count("*").alias("senders"),
            count("in_feed").alias("senders_in_feed"),
            count_if(col("in_feed").isNull()).alias("senders_chat_only"),
        )
    )
    return merge_activity([volume, overlap], ["day"])
