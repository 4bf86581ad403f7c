"""ETL plans that extract, validate and transform the raw data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_date

from tallyloom.functions.measures import required_columns, rollup_aggs
from tallyloom.functions.times import TimeLike
from tallyloom.functions.values import (
    MONEY_TYPE,
    all_not_null,
    normalize_label,
    to_money,
)
from tallyloom.operators.etl import activity, cleaning, history, merging, profiling
from tallyloom.operators.etl.enrichment import enrich
from tallyloom.operators.events import (
    deduplicate_events,
    normalize_events,
    aggregate_user_activity,
)
from tallyloom.plans.inputs import EVENT_PROPERTIES, build_validation_rules, load_events
from tallyloom.plans.periods import LAST_MONTH_START, REPORT_DATE
from tallyloom.sources.reuse import repartition_small_scan
from tallyloom.sources.schemas import EVENT_SCHEMA, TABLE_SCHEMAS
from tallyloom.sources.tables import extract, read_table, table_path
from tallyloom.sources.text import parse_lines


def event_range(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("event_id", "ts", "user_id", "event_type"),
    start: TimeLike = LAST_MONTH_START,
    end: TimeLike = REPORT_DATE,
) -> DataFrame:
    """Extract the given columns of raw events with `ts` in [start, end), without cleaning or deduplication."""
    path = table_path(data_dir, "app_events")
    return extract(
        spark, path, "parquet", TABLE_SCHEMAS["app_events"], columns, start, end
    )


def _parse_landed_events(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    lines = read_table(spark, data_dir, "landing_lines").filter(
        col("file_format") == file_format
    )
    return parse_lines(
        lines.select("line_id", "raw_line"), file_format, EVENT_SCHEMA
    ).drop("raw_line")


def json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed JSON lines into typed events, flagging unparseable lines as `malformed`."""
    return _parse_landed_events(spark, data_dir, "json")


def csv_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed CSV lines into typed events, flagging unparseable lines as `malformed`."""
    return _parse_landed_events(spark, data_dir, "csv")


def normalized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw event's type, derive its day, round its value to cents and extract known properties."""
    events = repartition_small_scan(read_table(spark, data_dir, "app_events"))
    normalized = cleaning.normalize(
        events, {"value": MONEY_TYPE}, ["event_type"], EVENT_PROPERTIES
    )
    return normalized.select(
        "event_id", "ts", "day", "user_id", "event_type", "value", *EVENT_PROPERTIES
    )


def event_validation(spark: SparkSession, data_dir: str) -> cleaning.ValidationResult:
    """Split the raw events into `valid` and `rejected` using the five validation rules, keeping all columns."""
    event_type = normalize_label("event_type")
    rules = build_validation_rules(event_type) | {
        "amount_ok": (col("value") >= 0) | (event_type != "purchase"),
        "not_future": col("ts") <= col("received_at"),
    }
    users = read_table(spark, data_dir, "app_users").select("user_id")
    return cleaning.validate(
        read_table(spark, data_dir, "app_events"), rules, {"known_user": users}
    )


def event_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and failed rules for each raw event."""
    return event_validation(spark, data_dir).checked.select(
        "event_id", "is_valid", "failed_rules"
    )


def newest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines, keeping the row with the latest ship date for each."""
    lines = read_table(spark, data_dir, "lineitem")
    leading_columns = ["l_orderkey", "l_linenumber", "l_shipdate"]
    lines = lines.select(*leading_columns, *lines.drop(*leading_columns).columns)
    return merging.get_latest_per_key(
        lines, ["l_orderkey", "l_linenumber"], ["l_shipdate"]
    )


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw events with user and market attributes. Fails if a dimension table has duplicate keys."""
    events = read_table(spark, data_dir, "app_events").select("event_id", "user_id")
    users = read_table(spark, data_dir, "app_users").select(
        "user_id", "os", "channel", "market"
    )
    markets = read_table(spark, data_dir, "markets").select(
        "market", "market_name", "area"
    )
    return enrich(
        enrich(events, users, ["user_id"], matched="user_known"), markets, ["market"]
    ).select(
        "event_id",
        "user_id",
        "user_known",
        "os",
        "channel",
        "market",
        "market_name",
        "area",
    )


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest profile by upserting the change feed into the dimension, without writing it."""
    updates = read_table(spark, data_dir, "user_updates").drop("received_at")
    users = read_table(spark, data_dir, "app_users")
    return merging.upsert(
        users, updates, ["user_id"], "revision", then_by=["update_id"]
    )


def _load_profile_versions(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    """Load the latest profile revision for each user and `changed_at`."""
    columns = ["user_id", "changed_at", "revision", *attributes]
    users = read_table(spark, data_dir, "app_users").select(*columns)
    updates = read_table(spark, data_dir, "user_updates").select(*columns, "update_id")
    versions = merging.upsert(
        users, updates, ["user_id", "changed_at"], "revision", then_by=["update_id"]
    )
    return versions.drop("update_id")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each user's operating system, channel and market."""
    tracked_columns = ("os", "channel", "market")
    versions = _load_profile_versions(spark, data_dir, *tracked_columns)
    return history.build_validity_periods(
        versions, ["user_id"], "changed_at", tracked_columns
    )


def events_with_past_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deduplicated event to its user's profile as of the event time."""
    events = deduplicate_events(
        read_table(spark, data_dir, "app_events"), "user_id", "ts"
    )
    versions = _load_profile_versions(spark, data_dir, "os", "market")
    return history.enrich_as_of(events, versions, ["user_id"], "ts", "changed_at")


def merged_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge feed, chat and billing activity into one wide row per identified user and day."""
    feed = aggregate_user_activity(
        load_events(spark, data_dir), ["day"], ["events", "views", "clicks"]
    )
    chat = activity.compute_chat_activity(read_table(spark, data_dir, "chat_messages"))
    billing = read_table(spark, data_dir, "billing_charges").select(
        "user_id", to_date("charged_at").alias("day"), col("amount").alias("charged")
    )
    return merging.merge_activity([feed, chat, billing], ["user_id", "day"]).filter(
        all_not_null("user_id")
    )


def daily_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily events, users and revenue by operating system, by channel, by market and in total."""
    dimensions = ("os", "channel", "market")
    users = read_table(spark, data_dir, "app_users").select("user_id", *dimensions)
    user_days = aggregate_user_activity(
        load_events(spark, data_dir), ["day"], ["events", "revenue"]
    )
    aggs = [
        *rollup_aggs("events"),
        count("user_id").alias("users"),
        *rollup_aggs("revenue"),
    ]
    return activity.aggregate_by_dimensions(
        user_days.join(users, "user_id", "left"), ["day"], dimensions, aggs
    )


def ledger_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile purchases with the ledger, labelling unmatched purchases 'missing' and unmatched charges 'extra'."""
    events = normalize_events(read_table(spark, data_dir, "app_events"))
    purchases = events.filter(col("event_type") == "purchase")
    expected = deduplicate_events(
        purchases, "user_id", to_money("value").alias("amount")
    )
    return merging.reconcile(
        expected,
        read_table(spark, data_dir, "billing_charges").select(expected.columns),
    )


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each identified user's events with a 30-minute inactivity timeout."""
    events = deduplicate_events(
        load_events(spark, data_dir), "user_id", "ts", *required_columns("revenue")
    )
    return activity.sessionize(events, ["events", "views", "clicks", "revenue"])


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, missing fields and late arrivals in the raw events for each ingestion day."""
    return profiling.audit_delivery(read_table(spark, data_dir, "app_events"))


def property_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON properties found in events to detect schema drift, such as new keys or changed types."""
    return profiling.profile_properties(
        repartition_small_scan(read_table(spark, data_dir, "app_events"))
    )
