"""Per-user activity: sessions, chat metrics and breakdowns by dimension."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    grouping,
    inline,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from tallyloom.functions.measures import measure_aggs, rollup_aggs
from tallyloom.functions.times import MINUTE, floor_time
from tallyloom.functions.values import all_not_null

SESSION_GAP = 30 * MINUTE


def sessionize(
    events: DataFrame, measures: Sequence[str], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return one row per session with the given additive measures. Inactivity longer than `gap` ends a session.

    Events in the same time bucket of width `gap` always belong to one session, so they are pre-aggregated.
    The per-user window then holds at most one row per bucket, regardless of the user's event volume.
    """
    buckets = events.filter(all_not_null("user_id", "ts")).groupBy(
        "user_id", floor_time("ts", gap).alias("_slot")
    )
    buckets = buckets.agg(
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        *measure_aggs(*measures)
    )
    user_window = Window.partitionBy("user_id").orderBy("started")
    is_same_session = col("started") <= lag("ended").over(user_window) + gap
    numbered = buckets.withColumn("_opens", when(is_same_session, 0).otherwise(1))
    numbered = numbered.withColumn("session_no", F.sum("_opens").over(user_window))
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        *rollup_aggs(*measures)
    )


def count_chat_messages(messages: DataFrame) -> DataFrame:
    """Count distinct `messages` per day, sender and receiver."""
    deduplicated = messages.select(
        "message_id", to_date("ts").alias("day"), "sender_id", "receiver_id"
    ).distinct()
    return deduplicated.groupBy("day", "sender_id", "receiver_id").agg(
        count("*").alias("messages")
    )


def compute_chat_activity(messages: DataFrame) -> DataFrame:
    """Return each daily sender-receiver pair's contribution to the chat metrics of both users.

    Summing the rows per `user_id` and `day`, as `merge_activity` does, gives the number of messages
    sent and received and the number of distinct non-null receivers and senders.
    """

    def participant_struct(user_col: str, partner_col: str, is_sender: bool) -> Column:
        partner_count = col(partner_col).isNotNull().cast("bigint")
        return struct(
            col(user_col).alias("user_id"),
            partner_count.alias("partners"),
            lit(is_sender).alias("sends"),
        )

    participants = array(
        participant_struct("sender_id", "receiver_id", True),
        participant_struct("receiver_id", "sender_id", False),
    )
    exploded = (
        count_chat_messages(messages)
        .select("day", "messages", inline(participants))
        .filter(all_not_null("user_id"))
    )
    is_sender = col("sends")
    return exploded.select(
        "user_id",
        "day",
        when(is_sender, col("messages")).alias("messages_sent"),
        when(~is_sender, col("messages")).alias("messages_received"),
        when(is_sender, col("partners")).alias("users_sent"),
        when(~is_sender, col("partners")).alias("users_received"),
    )


def aggregate_by_dimensions(
    df: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate per `keys` for each value of each dimension, plus a total, in long format.

    The total row has `dimension` 'total' and a null `dimension_value`, which distinguishes it from a
    null value of a real dimension.
    """
    grouping_sets = [[*keys, name] for name in dimensions] + [list(keys)]
    dimension = coalesce(
        *(when(grouping(name) == 0, name) for name in dimensions), lit("total")
    )
    value = coalesce(*(col(name).cast("string") for name in dimensions))
    grouped = df.groupingSets(grouping_sets, *keys, *dimensions)
    return grouped.agg(
        dimension.alias("dimension"), value.alias("dimension_value"), *aggregates
    ).drop(*dimensions)
