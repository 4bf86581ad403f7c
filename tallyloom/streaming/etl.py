"""Streaming ingestion, sessionization, billing reconciliation and user dimension upserts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.times import TimeLike, to_utc_date, in_time_range
from tallyloom.functions.values import all_not_null, normalize_label, to_money
from tallyloom.jobs.event_archive import count_by_day, load_events
from tallyloom.jobs.user_dimension import open_dimension
from tallyloom.sources.folders import new_work_dir
from tallyloom.sources.ledger import create_event_ledger
from tallyloom.sources.schemas import TABLE_SCHEMAS
from tallyloom.sources.sinks import write_batch
from tallyloom.sources.tables import read_or_empty, read_parquet, read_table
from tallyloom.streaming import billing, operators
from tallyloom.streaming.files import (
    AVAILABLE_NOW,
    Pace,
    create_foreach_batch_sink,
    create_table_sink,
    run_stream_to_table,
    run_writers,
    stream_table,
)


def run_ingest(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append deduplicated on-time events to `events`, and quarantine other rows in `set_aside` for batch repair.

    Deduplication uses a ledger, so files can arrive arbitrarily late without data loss.
    """
    raw_events = stream_table(spark, input_dir, "app_events", pace)
    ledger = create_event_ledger(spark, f"{output_dir}/counted")

    def append_new_events(events: DataFrame, batch_id: int) -> None:
        write_batch(ledger.add(events, batch_id), f"{output_dir}/events", batch_id)

    on_time_sink = create_foreach_batch_sink(
        raw_events.filter(operators.is_on_time()),
        output_dir,
        "events",
        append_new_events,
    )
    run_writers(
        [
            on_time_sink,
            create_table_sink(
                raw_events.filter(~operators.is_on_time()), output_dir, "set_aside"
            ),
        ],
        pace,
    )
    return read_or_empty(spark, f"{output_dir}/events", raw_events.schema)


def run_repair(
    spark: SparkSession,
    output_dir: str,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Backfill `archive` from `events` and `set_aside` for the days in [start, end), or all days by default.

    This batch step merges late and early events with the on-time ones, deduplicates them and returns the stored
    counts per day. Rows with a null timestamp have no date, so they remain only in `set_aside`.
    """
    on_time_events = read_or_empty(
        spark, f"{output_dir}/events", TABLE_SCHEMAS["app_events"]
    )
    quarantined_events = read_parquet(
        spark, f"{output_dir}/set_aside", TABLE_SCHEMAS["app_events"]
    )
    events = on_time_events.unionByName(quarantined_events.distinct()).filter(
        in_time_range("ts", to_utc_date(start), to_utc_date(end))
    )
    return count_by_day(load_events(events, output_dir))


def run_sessions(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append each user session to `sessions` once it has closed."""
    raw_events = stream_table(spark, input_dir, "app_events", pace)
    return run_stream_to_table(
        operators.closed_sessions(raw_events), output_dir, "sessions", pace
    )


def run_billing_match(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append to `unbilled` each purchase that was not charged within an hour of its arrival."""
    events = stream_table(spark, input_dir, "app_events", pace)
    purchases = events.filter(normalize_label("event_type") == "purchase")
    purchases = purchases.select(
        "event_id", "user_id", "received_at", to_money("value").alias("amount")
    )
    charges = stream_table(spark, input_dir, "billing_charges", pace).filter(
        all_not_null("event_id")
    )
    combined = purchases.unionByName(
        charges.select("event_id", "charged_at"), allowMissingColumns=True
    )
    run_writers(
        [
            create_foreach_batch_sink(
                combined,
                output_dir,
                "unbilled",
                partial(billing.match_batch, output_dir),
            )
        ],
        pace,
    )
    return read_or_empty(spark, f"{output_dir}/unbilled", billing.PURCHASE_SCHEMA)


def run_user_upsert(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert each micro-batch of profile updates into the keyed table `users`. Replays are idempotent."""
    users_table = open_dimension(read_table(spark, input_dir, "app_users"), output_dir)
    updates = stream_table(spark, input_dir, "user_updates", pace)
    run_writers(
        [
            create_foreach_batch_sink(
                updates,
                output_dir,
                "users",
                lambda batch_df, _batch_id: users_table.merge(batch_df),
            )
        ],
        pace,
    )
    return users_table.read()


def ingested_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `run_ingest` on all available input in a new work directory and return the on-time events."""
    return run_ingest(spark, data_dir, new_work_dir(spark, "live-ingest"))


def repaired_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `run_ingest` and `run_repair` in a new work directory and return the archive's daily counts."""
    output_dir = new_work_dir(spark, "live-repair")
    run_ingest(spark, data_dir, output_dir)
    return run_repair(spark, output_dir)


def ended_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `run_sessions` on all available input in a new work directory and return the closed sessions."""
    return run_sessions(spark, data_dir, new_work_dir(spark, "live-sessions"))


def unbilled_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `run_billing_match` on all available input in a new work directory and return the unbilled purchases."""
    return run_billing_match(spark, data_dir, new_work_dir(spark, "live-billing"))


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `run_user_upsert` on all available input in a new work directory and return the user dimension."""
    return run_user_upsert(spark, data_dir, new_work_dir(spark, "live-users"))
