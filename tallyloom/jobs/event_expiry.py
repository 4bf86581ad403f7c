"""Event archive with a retention period: expired days are reduced to aggregates without personal data.

A day partition holds either raw events or their aggregates, so expiring a day overwrites its partition. Aggregates
have no event ids to deduplicate on. Instead, each arrival timestamp is assigned to the first load that covered it,
aggregates are stored per load, and a run that overlaps an earlier load recomputes that load in full. The larger count
is kept, which picks up late-arriving files and avoids data loss if the load is no longer in the input.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    to_date,
    unix_date,
    unix_micros,
    when,
)

from tallyloom.functions.measures import rollup_aggs, event_type_or_other
from tallyloom.functions.times import TimeLike, to_utc_date, in_time_range
from tallyloom.functions.values import (
    MONEY_TYPE,
    all_not_null,
    normalize_label,
    to_money,
)
from tallyloom.operators.etl.merging import LoadMismatchError
from tallyloom.plans.periods import RETENTION_START_DATES, LAST_TWO_WEEKS_START
from tallyloom.sources import folders
from tallyloom.sources.schemas import TABLE_SCHEMAS
from tallyloom.sources.sinks import replace_partitions
from tallyloom.sources.tables import read_or_empty, read_parquet, read_table

_STORED = f"{TABLE_SCHEMAS['app_events']}, kind string, load int, events bigint, revenue {MONEY_TYPE}, day date"
_CELL = ["day", "kind", "load"]

# First and last arrival timestamps of a load, in epoch microseconds.
LoadRange = Sequence[int]


@dataclass(frozen=True)
class _RunState:
    """State of the archive once a run commits, and the staging path of the run's new partitions."""

    number: int = 0
    loads: list[LoadRange] = field(default_factory=list)
    keep_from: str | None = None
    staged: str | None = None


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    keep_from: TimeLike,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Archive the events that arrived in [start, end), and replace the days before `keep_from` with aggregates.

    Writes `archive`, partitioned by the earlier of event date and arrival date. Expiry is permanent, and late events
    for an expired day are added to its aggregates. Changed partitions are first staged in the shared work directory
    and validated; if a run is interrupted after that point, the next run completes it.
    """
    last_run = _recover_last_run(spark, output_dir)
    first_kept = max(
        to_utc_date(keep_from), to_utc_date(last_run.keep_from or keep_from)
    )
    arrivals, load_ranges = _select_incoming_events(
        read_table(spark, input_dir, "app_events"), last_run.loads, start, end
    )

    epoch_day = unix_date("day")
    is_affected_day = epoch_day.isin(
        [day for (day,) in arrivals.select(epoch_day).distinct().collect()]
    )
    stored = read_archive(spark, output_dir).filter(
        is_affected_day | in_time_range("day", last_run.keep_from, first_kept)
    )

    current_run = _RunState(
        last_run.number + 1,
        load_ranges,
        first_kept.isoformat(),
        folders.new_work_dir(spark, "expiry-staging"),
    )
    try:
        _merged(stored, arrivals, first_kept).write.parquet(current_run.staged)
        _validate_staged_counts(
            read_parquet(spark, current_run.staged, _STORED), stored, arrivals
        )
    except BaseException:
        folders.remove_work_dir(spark, current_run.staged)
        raise
    folders.publish_text(
        spark,
        _log_entry_path(output_dir, "staged", current_run.number),
        json.dumps(asdict(current_run)),
    )
    _publish_run(spark, output_dir, current_run)
    folders.remove_work_dir(spark, current_run.staged)
    return summarize_archive(read_archive(spark, output_dir))


def read_archive(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read raw events and aggregate rows (null `event_id`). `events` and `revenue` are additive across both."""
    return read_or_empty(spark, f"{output_dir}/archive", _STORED)


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Return event counts, revenue, and the remaining raw row and user counts per day and event type."""
    return archive_df.groupBy("day", col("kind").alias("event_type")).agg(
        *rollup_aggs("events", "revenue"),
        count("event_id").alias("raw_rows"),
        count_distinct("user_id").alias("raw_users"),
    )


def _select_incoming_events(
    events: DataFrame,
    load_ranges: list[LoadRange],
    start: TimeLike | None,
    end: TimeLike | None,
) -> tuple[DataFrame, list[LoadRange]]:
    """Return archive rows for events in the range and in overlapping earlier loads, plus the updated load ranges."""
    arrival_micros = unix_micros("received_at")
    min_arrival, max_arrival = (
        events.filter(in_time_range("received_at", start, end))
        .agg(F.min(arrival_micros), F.max(arrival_micros))
        .first()
    )
    if min_arrival is None:
        return _to_archive_rows(events.limit(0), lit(0)), load_ranges
    if not any(low <= min_arrival and max_arrival <= high for low, high in load_ranges):
        load_ranges = [*load_ranges, (min_arrival, max_arrival)]

    def find_overlapping_loads(since: int, until: int) -> dict[int, LoadRange]:
        return {
            load_id: bounds
            for load_id, bounds in enumerate(load_ranges)
            if bounds[0] <= until and since <= bounds[1]
        }

    def arrived_in(bounds: LoadRange) -> Column:
        return col("received_at").between(
            *(timestamp_micros(lit(bound)) for bound in bounds)
        )

    overlapping_loads = find_overlapping_loads(min_arrival, max_arrival)
    scan_range = (
        min(low for low, _ in overlapping_loads.values()),
        max(high for _, high in overlapping_loads.values()),
    )
    load = coalesce(
        *(
            when(arrived_in(bounds), load_id)
            for load_id, bounds in find_overlapping_loads(*scan_range).items()
        )
    )
    return (
        _to_archive_rows(
            events.filter(arrived_in(scan_range) & load.isin(*overlapping_loads)), load
        ),
        load_ranges,
    )


def _to_archive_rows(events: DataFrame, load: Column) -> DataFrame:
    event_type = event_type_or_other(normalize_label("event_type"))
    revenue = when(event_type == "purchase", to_money("value"))
    day = to_date(least("ts", "received_at"))
    return events.withColumns(
        {
            "kind": event_type,
            "load": load,
            "events": lit(1).cast("bigint"),
            "revenue": revenue,
            "day": day,
        }
    )


def _merged(stored: DataFrame, arrivals: DataFrame, first_kept: date) -> DataFrame:
    """Merge stored and incoming rows into new day partitions. Expired events are column-pruned before any shuffle."""
    raw_df = stored.filter(all_not_null("event_id")).unionByName(arrivals)
    expired_df = (
        raw_df.filter(col("day") < first_kept)
        .select("event_id", *_CELL, "events", "revenue")
        .distinct()
    )
    new_totals_df = expired_df.groupBy(*_CELL).agg(*rollup_aggs("events", "revenue"))
    all_totals_df = new_totals_df.unionByName(
        stored.filter(~all_not_null("event_id")).select(*new_totals_df.columns)
    )
    max_totals_df = (
        all_totals_df.groupBy(*_CELL)
        .agg(F.max(struct("events", "revenue")).alias("sums"))
        .select(*_CELL, "sums.*")
    )
    return (
        raw_df.filter(col("day") >= first_kept)
        .distinct()
        .unionByName(max_totals_df, allowMissingColumns=True)
    )


def _validate_staged_counts(
    staged_df: DataFrame, stored: DataFrame, arrivals: DataFrame
) -> None:
    """Check that the staged count per day, event type and load is between max(stored, loaded) and stored + loaded."""

    def count_events(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*_CELL).agg(F.sum("events").alias(alias))

    loaded_counts_df = count_events(
        arrivals.select("event_id", *_CELL, "events").distinct(), "loaded"
    )
    counts_df = (
        count_events(staged_df, "staged")
        .join(count_events(stored, "stored"), _CELL, "full")
        .join(loaded_counts_df, _CELL, "full")
    )
    is_within_bounds = col("staged").between(
        greatest("stored", "loaded"), col("stored") + col("loaded")
    )
    mismatch = counts_df.fillna(0).filter(~is_within_bounds).first()
    if mismatch:
        raise LoadMismatchError(
            f"raw and totalled events do not add up for {mismatch.asDict()}"
        )


def _publish_run(spark: SparkSession, output_dir: str, staged_run: _RunState) -> None:
    replace_partitions(
        read_parquet(spark, staged_run.staged, _STORED), f"{output_dir}/archive", "day"
    )
    folders.publish_text(
        spark, _log_entry_path(output_dir, "done", staged_run.number), ""
    )


def _recover_last_run(spark: SparkSession, output_dir: str) -> _RunState:
    log_entries = [
        name
        for name in folders.list_names(spark, f"{output_dir}/_runs/staged")
        if name.isdigit()
    ]
    if not log_entries:
        return _RunState()
    last_run = _RunState(
        **json.loads(
            folders.read_text(
                spark, _log_entry_path(output_dir, "staged", int(log_entries[-1]))
            )
        )
    )
    if not folders.exists(spark, _log_entry_path(output_dir, "done", last_run.number)):
        _publish_run(spark, output_dir, last_run)
    return last_run


def _log_entry_path(output_dir: str, status: str, number: int) -> str:
    return f"{output_dir}/_runs/{status}/{number:010d}"


def expired_archive(
    spark: SparkSession, data_dir: str, cutoff: TimeLike = LAST_TWO_WEEKS_START
) -> DataFrame:
    """Build a new archive in two fortnightly runs, splitting arrivals at `cutoff`, and return its summary."""
    output_dir = folders.new_work_dir(spark, "event-expiry")
    run(spark, data_dir, output_dir, RETENTION_START_DATES[0], end=cutoff)
    return run(spark, data_dir, output_dir, RETENTION_START_DATES[1], start=cutoff)
