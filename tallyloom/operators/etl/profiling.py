"""Data quality checks on the raw event log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    to_date,
    transform,
    try_variant_get,
)

from tallyloom.functions.json_values import json_type, parse_json_object, variant_kind
from tallyloom.functions.times import MINUTE
from tallyloom.functions.values import all_not_null
from tallyloom.operators.events import arrival_lag, deduplicate_events
from tallyloom.operators.ranking import compute_exact_quantiles
from tallyloom.sources.reuse import checkpoint


def audit_delivery(
    events: DataFrame, late_threshold: timedelta = 10 * MINUTE
) -> DataFrame:
    """Report duplicates, null fields, early and late events, and exact lag percentiles per arrival day.

    All counts except `raw_rows` are of distinct events. Percentiles are in seconds and exclude negative lags.
    """
    lag = col("lag")
    delivery_counts = events.groupBy(
        "event_id",
        to_date("received_at").alias("day"),
        (arrival_lag() / 1e6).alias("lag"),
        col("user_id").isNull().alias("anonymous"),
    ).count()
    delivery_counts = checkpoint(delivery_counts.drop("event_id"))
    daily_counts = delivery_counts.groupBy("day").agg(
        F.sum("count").alias("raw_rows"),
        count("*").alias("events"),
        count_if(lag.isNull()).alias("null_ts"),
        count_if("anonymous").alias("null_user"),
        count_if(lag < 0).alias("early"),
        count_if(lag >= late_threshold.total_seconds()).alias("late"),
    )
    lag_percentiles = compute_exact_quantiles(
        delivery_counts.filter(lag >= 0),
        ["day"],
        lag,
        {"lag_p50": 0.5, "lag_p99": 0.99},
    )
    return daily_counts.join(lag_percentiles, "day", "left")


def profile_properties(events: DataFrame) -> DataFrame:
    """Report the event count and first and last arrival day per top-level property and JSON type in `props`.

    Text that is not a JSON object is reported as property '(unreadable)' of type 'invalid'. Events are
    reduced to their property names and types before deduplication, so large values are never shuffled.
    """
    props_map = try_variant_get(parse_json_object("props"), "$", "map<string,variant>")
    event_schemas = deduplicate_events(
        events.filter(all_not_null("props")).withColumn("members", props_map),
        to_date("received_at").alias("day"),
        map_keys("members").alias("names"),
        transform(map_values("members"), variant_kind).alias("kinds"),
    )
    schema_counts = event_schemas.groupBy("day", "names", "kinds").count()
    types = map_from_arrays("names", transform("kinds", json_type))
    types = coalesce(types, create_map(lit("(unreadable)"), lit("invalid")))
    property_counts = schema_counts.select(
        "day", "count", explode(types).alias("property", "json_type")
    )
    return property_counts.groupBy("property", "json_type").agg(
        F.sum("count").alias("events"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
