"""Stateful streaming operators. All state is bounded by a watermark or a fixed-length history."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    session_window,
    timestamp_micros,
    unix_micros,
)

from tallyloom.functions.times import MINUTE, to_interval_string, to_micros
from tallyloom.functions.values import all_not_null
from tallyloom.operators.etl.activity import SESSION_GAP
from tallyloom.operators.events import arrival_lag

WATERMARK_DELAY = 10 * MINUTE

# Event-time scale factor for session windows. Timestamps have microsecond precision, but Spark tracks watermarks in
# milliseconds and closes any window that ends at or before the watermark. That is fine for time windows, which end on
# whole minutes. Sessions can end at any microsecond and must close strictly after it, so each microsecond is scaled to
# two milliseconds, with the watermark falling in between. Their progress reports show the scaled watermark.
_DEDUP_BLOCK_SIZE = 2000


def is_on_time(delay: timedelta = WATERMARK_DELAY) -> Column:
    """Return whether an event arrived in [ts, ts + delay). False if `ts` is null."""
    return coalesce(
        (arrival_lag() >= 0) & (arrival_lag() < to_micros(delay)), lit(False)
    )


def deduplicate_locally(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle. Rows that share a key must be duplicates.

    In a streaming query, Spark shuffles every duplicate to the task that holds its key's state, so a client stuck
    in a retry loop would overload that task. This adds the map-side deduplication that batch queries get by default.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def filter_on_time_events(
    events: DataFrame, columns: Sequence[str], delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return deduplicated on-time events with `event_id`, a watermarked `ts` and the given `columns`.

    Lateness is based on each row's event time and arrival time, not the watermark. The result is therefore
    independent of micro-batch boundaries, and a device with a fast clock cannot advance the watermark past others.
    """
    on_time_events = deduplicate_locally(
        events.filter(is_on_time(delay)).select("event_id", "ts", *columns),
        ["event_id"],
    )
    # Including `ts` in the key means a duplicate that arrives after its state was evicted is dropped as late.
    return on_time_events.withWatermark("ts", to_interval_string(delay)).dropDuplicates(
        ["event_id", "ts"]
    )


def windowed_metrics(
    events: DataFrame,
    aggs: Sequence[Column],
    window_duration: timedelta,
    slide_duration: timedelta | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate over tumbling or sliding windows of a watermarked `ts`, emitting each window once it closes.

    `bucket` is the window start. Empty windows produce no rows.
    """
    window = F.window(
        "ts",
        to_interval_string(window_duration),
        to_interval_string(slide_duration or window_duration),
    )
    aggregated_df = events.groupBy(window, *by).agg(*aggs)
    return aggregated_df.select(
        col("window.start").alias("bucket"), *aggregated_df.columns[1:]
    )


def closed_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Sessionize on-time events with a non-null `user_id`, emitting each session once no event can extend it."""
    user_events = events.filter(is_on_time(delay) & all_not_null("user_id")).select(
        "event_id", "user_id", "ts"
    )
    user_events = deduplicate_locally(user_events, ["event_id"])
    user_events = user_events.withColumn(
        "_at", timestamp_micros(unix_micros("ts") * _DEDUP_BLOCK_SIZE)
    )
    user_events = user_events.withWatermark(
        "_at", to_interval_string(delay * _DEDUP_BLOCK_SIZE + timedelta(milliseconds=1))
    )
    user_events = user_events.drop("ts").dropDuplicates(["event_id", "_at"])
    # Recover `ts` from the scaled timestamp so that only one of the two columns is shuffled.
    user_events = user_events.withColumn(
        "ts", timestamp_micros(expr(f"unix_micros(_at) div {_DEDUP_BLOCK_SIZE}"))
    )
    sessions = user_events.groupBy(
        "user_id", session_window("_at", to_interval_string(gap * _DEDUP_BLOCK_SIZE))
    ).agg(
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        count("*").alias("events"),
    )
    return sessions.drop("session_window")
