"""Maintain lifetime totals per user incrementally, one batch of events at a time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_list,
    flatten,
    size,
    to_date,
    year,
)

from tallyloom.functions.measures import required_columns, measure_aggs, rollup_aggs
from tallyloom.functions.values import all_not_null
from tallyloom.operators.events import normalize_events
from tallyloom.sources.folders import new_work_dir
from tallyloom.sources.keyed import KeyedTable
from tallyloom.sources.ledger import Ledger, create_event_ledger
from tallyloom.streaming.files import (
    AVAILABLE_NOW,
    create_foreach_batch_sink,
    run_writers,
    stream_table,
)

# `days` stores the user's distinct active days, so a day that spans two batches is not double-counted.
_TOTALS_SCHEMA = (
    "user_id bigint, first_ts timestamp, last_ts timestamp, events bigint, revenue decimal(18,2), "
    "days array<date>"
)
# Exceeds the number of months in the timestamp range, so each (load, month) pair gets a unique batch ID.
_MONTHS_PER_LOAD = 10**7


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Merge the files added since the last run, one batch per calendar month of arrival.

    Writes the keyed table `user_totals`. Spark's file source tracks processed files and the `counted` ledger tracks
    processed events, so no file is reread and each event is counted exactly once, even if late or duplicated.
    """
    table = open_totals(spark, output_dir)
    ledger = create_event_ledger(spark, f"{output_dir}/counted")
    events = normalize_events(
        stream_table(spark, input_dir, "app_events").filter(
            all_not_null("user_id", "ts")
        )
    )
    events = events.select(
        "event_id", "received_at", "user_id", "ts", *required_columns("revenue")
    )
    run_writers(
        [
            create_foreach_batch_sink(
                events, output_dir, "user_totals", partial(_apply_load, table, ledger)
            )
        ],
        AVAILABLE_NOW,
    )
    return read_totals(table)


def open_totals(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the totals table, keyed by `user_id`."""
    return KeyedTable(
        spark, f"{output_dir}/user_totals", _TOTALS_SCHEMA, ["user_id"], _merge_totals
    )


def _apply_load(
    table: KeyedTable, ledger: Ledger, events: DataFrame, load: int
) -> None:
    arrival_month = (year("received_at") * 12 + F.month("received_at")).alias("month")
    new_events = ledger.add(events, load)
    for month_index, (month,) in enumerate(
        sorted(new_events.select(arrival_month).distinct().collect())
    ):
        user_days = new_events.filter(arrival_month == month).groupBy(
            "user_id", to_date("ts").alias("day")
        )
        ts_bounds = F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        user_days = user_days.agg(*ts_bounds, *measure_aggs("events", "revenue"))
        table.merge(
            user_days.withColumn("days", array("day")),
            load * _MONTHS_PER_LOAD + month_index,
        )


def read_totals(table: KeyedTable) -> DataFrame:
    """Return each user's first and last event timestamps, event count, active day count and revenue."""
    active_days = size("days").cast("bigint").alias("active_days")
    return table.read().select(
        "user_id", "first_ts", "last_ts", "events", active_days, "revenue"
    )


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *rollup_aggs("events", "revenue"),
        array_distinct(flatten(collect_list("days"))).alias("days"),
    )


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job in a new work directory and return the totals after all batches."""
    return run(spark, data_dir, new_work_dir(spark, "user-totals"))
