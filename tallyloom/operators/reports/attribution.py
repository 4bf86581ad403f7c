"""Last-touch attribution of purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyloom.functions.times import DAY
from tallyloom.operators.etl.history import enrich_as_of
from tallyloom.operators.etl.merging import get_latest_per_key
from tallyloom.sources.reuse import checkpoint

UNATTRIBUTED_SOURCE = "(direct)"


def attribute_last_touch(
    purchases: DataFrame, touches: DataFrame, source_col: str, lookback: timedelta = DAY
) -> DataFrame:
    """Attribute each purchase to the `source_col` of the user's latest touch in (ts - `lookback`, ts].

    Both tables have `user_id` and `ts`. Ties on timestamp are broken by the highest `event_id`, and a
    purchase without a matching touch is attributed to '(direct)'.
    """
    touch_events = touches.select(
        "user_id", col("ts").alias("_since"), "event_id", source_col
    )
    deduped_touches = checkpoint(
        get_latest_per_key(touch_events, ["user_id", "_since"], ["event_id"]).drop(
            "event_id"
        )
    )
    deduped_touches = deduped_touches.withColumn("_until", col("_since") + lookback)
    matched = enrich_as_of(purchases, deduped_touches, ["user_id"], "ts", "_since")
    attributed_source = when(col("ts") < col("_until"), col(source_col)).otherwise(
        UNATTRIBUTED_SOURCE
    )
    return matched.withColumn(source_col, attributed_source).drop("_until")
