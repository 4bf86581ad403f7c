"""An incrementally updated daily KPI table that stays exact with arbitrarily late events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, try_divide

from tallyloom.functions.measures import required_columns, measure_aggs, rollup_aggs
from tallyloom.functions.values import all_not_null
from tallyloom.operators.events import normalize_events
from tallyloom.operators.reports.kpis import KPIS
from tallyloom.sources.folders import new_work_dir
from tallyloom.sources.keyed import KeyedTable
from tallyloom.sources.ledger import Ledger, create_event_ledger
from tallyloom.sources.reuse import checkpoint
from tallyloom.sources.sinks import replace_partitions
from tallyloom.sources.tables import read_or_empty
from tallyloom.streaming.files import (
    AVAILABLE_NOW,
    Pace,
    create_foreach_batch_sink,
    run_writers,
    stream_table,
)

_ADDITIVE_METRICS = ("events", "views", "clicks", "purchases", "revenue")
_COUNTS_SCHEMA = (
    "day date, dau bigint, events bigint, views bigint, clicks bigint, purchases bigint"
)
_TOTALS_SCHEMA = f"{_COUNTS_SCHEMA}, revenue decimal(18,2)"
_REPORT_SCHEMA = f"{_COUNTS_SCHEMA}, ctr double, revenue decimal(18,2)"


def run_daily_kpis(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Update the affected day partitions of `kpis` after each micro-batch."""
    raw_events = stream_table(spark, input_dir, "app_events", pace).drop("props")
    run_writers(
        [
            create_foreach_batch_sink(
                raw_events, output_dir, "kpis", partial(add_events, output_dir)
            )
        ],
        pace,
    )
    return read_or_empty(spark, f"{output_dir}/kpis", _REPORT_SCHEMA)


def add_events(output_dir: str, events: DataFrame, batch: int) -> None:
    """Add a micro-batch of raw events to the daily KPIs. Replays are idempotent, even after a partial failure.

    Two ledgers deduplicate events and daily active users across batches. Only new rows are aggregated, and the
    resulting deltas are merged into the keyed table `totals`.
    """
    spark = events.sparkSession
    events = normalize_events(events.filter(all_not_null("ts")))
    events = events.select(
        "event_id", "received_at", "user_id", "day", *required_columns(*KPIS)
    )
    new_events = create_event_ledger(spark, f"{output_dir}/counted").add(events, batch)
    active_user_ledger = Ledger(
        spark,
        f"{output_dir}/active",
        "day date, user_id bigint",
        ["day", "user_id"],
        "day",
    )
    new_active_users = active_user_ledger.add(
        new_events.filter(all_not_null("user_id")).select("day", "user_id"), batch
    )
    deltas = new_events.groupBy("day").agg(*measure_aggs(*_ADDITIVE_METRICS))
    deltas = checkpoint(
        deltas.join(
            new_active_users.groupBy("day").agg(count("*").alias("dau")), "day", "left"
        ).fillna(0)
    )

    totals_table = KeyedTable(
        spark, f"{output_dir}/totals", _TOTALS_SCHEMA, ["day"], _sum_metrics_by_day
    )
    totals_table.merge(deltas, batch)
    report = totals_table.rows_for(deltas).withColumn(
        "ctr", try_divide("clicks", "views")
    )
    replace_partitions(
        report.select("day", *KPIS), f"{output_dir}/kpis", "day", aggregated=True
    )


def _sum_metrics_by_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(*rollup_aggs("dau", *_ADDITIVE_METRICS))


def live_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `run_daily_kpis` on all available input in a new work directory and return the daily KPIs."""
    return run_daily_kpis(spark, data_dir, new_work_dir(spark, "live-kpis"))
