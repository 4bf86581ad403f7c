"""Explicit schemas for the input tables. Schema inference is not used."""

from pyspark.sql.types import StructType

Schema = StructType | str

_PROFILE_SCHEMA = (
    "user_id bigint, revision int, changed_at timestamp, registered_at timestamp, "
    "os string, channel string, market string, gender string, age int"
)

EVENT_SCHEMA = "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string"

TABLE_SCHEMAS = {
    "app_events": f"{EVENT_SCHEMA}, received_at timestamp",
    "app_users": _PROFILE_SCHEMA,
    "billing_charges": (
        "charge_id bigint, event_id bigint, user_id bigint, amount decimal(18,2), charged_at timestamp"
    ),
    "chat_messages": "message_id bigint, ts timestamp, sender_id bigint, receiver_id bigint, n_chars int",
    "events": EVENT_SCHEMA,
    "experiments": (
        "experiment string, salt string, starts_at timestamp, ends_at timestamp, "
        "arms array<struct<arm: string, weight: int>>"
    ),
    "exposures": "exposure_id bigint, experiment string, user_id bigint, arm string, exposed_at timestamp",
    "landing_lines": (
        "line_id bigint, file_name string, file_format string, landed_at timestamp, raw_line string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp"
    ),
    "markets": "market string, market_name string, area string, utc_offset_minutes int",
    "metric_points": "metric string, segment string, bucket timestamp, value double, received_at timestamp",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp, o_orderpriority string"
    ),
    "outage_tickets": (
        "ticket_id bigint, metric string, segment string, started timestamp, ended timestamp, note string"
    ),
    "sent_alerts": (
        "alert_id bigint, metric string, segment string, started timestamp, sent_at timestamp, route string"
    ),
    "user_updates": f"update_id bigint, {_PROFILE_SCHEMA}, received_at timestamp",
}


def to_struct_type(schema: Schema) -> StructType:
    """Convert a DDL string to a StructType. A StructType is returned unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
