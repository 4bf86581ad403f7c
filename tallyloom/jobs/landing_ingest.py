"""Ingest the web client's raw JSON and CSV files from the landing zone into a clean event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_if,
    lit,
    nullif,
    when,
)

from tallyloom.functions.times import TimeLike, in_time_range, trunc_to_month
from tallyloom.operators.etl.cleaning import validate
from tallyloom.operators.etl.merging import (
    LoadMismatchError,
    get_latest_per_key,
    union_all,
)
from tallyloom.operators.events import normalize_events
from tallyloom.plans.inputs import build_validation_rules
from tallyloom.sources.folders import new_work_dir
from tallyloom.sources.keyed import KeyedTable
from tallyloom.sources.reuse import checkpoint
from tallyloom.sources.schemas import EVENT_SCHEMA, TABLE_SCHEMAS
from tallyloom.sources.tables import read_parquet, table_path
from tallyloom.sources.text import TEXT_FORMATS, is_empty_or_header, parse_lines

_EVENTS_SCHEMA = (
    "event_id bigint, ts timestamp, day date, user_id bigint, event_type string, value double, "
    "props string, line_id bigint"
)
_QUARANTINE_SCHEMA = "line_id bigint, file_name string, raw_line string, reason string, landed_month date"


def run(
    spark: SparkSession,
    landing_path: str,
    output_dir: str,
    start: TimeLike | None = None,
) -> DataFrame:
    """Ingest the lines at `landing_path` that landed at or after `start` (all lines by default).

    Upserts into the keyed tables `events`, partitioned by day, and `quarantine`. The latest accepted line
    for an event replaces the entire row, even if that moves it to another day partition. The load is
    idempotent and does not depend on how the lines are batched.
    """
    lines = read_parquet(spark, landing_path, TABLE_SCHEMAS["landing_lines"]).filter(
        in_time_range("landed_at", start)
    )
    validated_df = checkpoint(_parse_and_validate(lines))
    _reconcile_line_counts(lines, validated_df)
    is_accepted = col("reason").isNull()
    open_quarantine(spark, output_dir).merge(validated_df.filter(~is_accepted))
    events_table = open_events(spark, output_dir)
    events_table.merge(validated_df.filter(is_accepted))
    return events_table.read()


def open_events(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table of clean events, keyed by `event_id`."""

    def get_latest_events(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, ["event_id"], ["line_id"])

    return KeyedTable(
        spark,
        f"{output_dir}/events",
        _EVENTS_SCHEMA,
        ["event_id"],
        get_latest_events,
        partition_by="day",
    )


def open_quarantine(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table of rejected lines, with their file name, raw text and rejection reason."""

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, ["line_id"], [])

    path = f"{output_dir}/quarantine"
    return KeyedTable(
        spark,
        path,
        _QUARANTINE_SCHEMA,
        ["line_id"],
        deduplicate_lines,
        partition_by="landed_month",
    )


def _parse_and_validate(lines: DataFrame) -> DataFrame:
    """Parse lines and add a rejection `reason`, null if valid. Only rejected lines keep their raw text."""
    parsed_df = union_all(
        [
            parse_lines(lines.filter(col("file_format") == fmt), fmt, EVENT_SCHEMA)
            for fmt in TEXT_FORMATS
        ]
    )
    rules = build_validation_rules(col("event_type")) | {
        "has_event_id": col("event_id").isNotNull()
    }
    failed_rules = nullif(array_join("failed_rules", ", "), lit(""))
    reason = when(col("malformed"), "malformed").otherwise(
        concat(lit("fails "), failed_rules)
    )
    return validate(normalize_events(parsed_df), rules).checked.withColumns(
        {
            "props": nullif("props", lit("")),
            "reason": reason,
            "raw_line": when(reason.isNotNull(), col("raw_line")),
            "landed_month": trunc_to_month("landed_at"),
        }
    )


def _reconcile_line_counts(lines: DataFrame, validated_df: DataFrame) -> None:
    is_skipped = is_empty_or_header(col("raw_line"), col("file_format"), EVENT_SCHEMA)
    n_landed, n_skipped = lines.agg(count("*"), count_if(is_skipped)).first()
    n_rejected, n_accepted = validated_df.agg(
        count("reason"), count_if(col("reason").isNull())
    ).first()
    if n_skipped + n_rejected + n_accepted != n_landed:
        raise LoadMismatchError(
            f"{n_landed} lines landed, but {n_skipped} were skipped, {n_rejected} rejected and {n_accepted} accepted"
        )


def landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job in a new work directory and return the clean events."""
    return run(
        spark, table_path(data_dir, "landing_lines"), new_work_dir(spark, "landing")
    )
