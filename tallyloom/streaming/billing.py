"""Streaming reconciliation of purchases against charges."""

import json
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, unix_micros

from tallyloom.functions.times import DAY, HOUR, to_micros
from tallyloom.functions.values import all_not_null
from tallyloom.operators.joins import lookup_join
from tallyloom.sources import folders
from tallyloom.sources.ledger import Ledger
from tallyloom.sources.reuse import checkpoint
from tallyloom.sources.schemas import to_struct_type
from tallyloom.sources.sinks import write_batch
from tallyloom.streaming.operators import WATERMARK_DELAY

PURCHASE_SCHEMA = (
    "event_id bigint, user_id bigint, received_at timestamp, amount decimal(18,2)"
)

_CHARGE_SCHEMA = "event_id bigint, charged_at timestamp"
_MIN_TIMESTAMP_MICROS = -(2**62)


@dataclass(frozen=True)
class _StreamProgress:
    """The maximum timestamp seen in each stream, in epoch microseconds."""

    purchases: int = _MIN_TIMESTAMP_MICROS
    charges: int = _MIN_TIMESTAMP_MICROS

    @property
    def both(self) -> int:
        return min(self.purchases, self.charges)


def match_batch(
    output_dir: str,
    arrivals: DataFrame,
    batch: int,
    within: timedelta = HOUR,
    delay: timedelta = WATERMARK_DELAY,
) -> None:
    """Process a micro-batch of purchases and charges, appending finalized purchases with no match to `unbilled`.

    A purchase matches a charge with the same `event_id` in [received_at, received_at + within). It is finalized once
    both streams have advanced more than `within` plus `delay` past it. Pending rows are stored in ledgers instead of
    watermarked state. This keeps the cutoff exact to the microsecond, stops a far-future charge from making
    subsequent ones late, and avoids shuffling all charges for a hot key to a single task.
    """
    spark = arrivals.sparkSession
    columns = to_struct_type(PURCHASE_SCHEMA).names
    purchase_ledger = Ledger(
        spark, f"{output_dir}/purchases", PURCHASE_SCHEMA, ["event_id"], "received_at"
    )
    charge_ledger = Ledger(
        spark,
        f"{output_dir}/charges",
        _CHARGE_SCHEMA,
        ["event_id", "charged_at"],
        "charged_at",
    )
    arrivals = checkpoint(arrivals)
    new_purchases = purchase_ledger.add(
        arrivals.filter(all_not_null("received_at")).select(*columns), batch
    )
    charge_ledger.add(
        arrivals.filter(all_not_null("charged_at")).select("event_id", "charged_at"),
        batch,
    )

    start, end = (
        progress.both - to_micros(within + delay)
        for progress in _update_progress(spark, output_dir, arrivals, batch)
    )
    received_micros = unix_micros("received_at")
    pending = purchase_ledger.read(
        range(start // to_micros(DAY), end // to_micros(DAY) + 1)
    ).filter(received_micros >= start)
    finalized = checkpoint(
        pending.select(*columns)
        .union(new_purchases)
        .filter(received_micros < end)
        .distinct()
    )

    charge_days = {
        day + offset
        for day in purchase_ledger.days_of(finalized)
        for offset in range(within // DAY + 2)
    }
    matches = lookup_join(
        charge_ledger.read(charge_days),
        finalized.select("event_id", "received_at"),
        ["event_id"],
        "inner",
    )
    billed = matches.filter(
        (unix_micros("charged_at") - received_micros).between(0, to_micros(within) - 1)
    )
    unbilled = finalized.join(
        billed.select("event_id").distinct(), "event_id", "left_anti"
    )
    write_batch(unbilled, f"{output_dir}/unbilled", batch)


def _update_progress(
    spark: SparkSession, output_dir: str, arrivals: DataFrame, batch: int
) -> tuple[_StreamProgress, _StreamProgress]:
    """Return stream progress before and after a micro-batch, persisting the latter for the next batch."""
    previous_path, current_path = (
        f"{output_dir}/_progress/{batch_id}.json" for batch_id in (batch - 1, batch)
    )
    previous = (
        _StreamProgress(**json.loads(folders.read_text(spark, previous_path)))
        if batch
        else _StreamProgress()
    )
    max_timestamps = arrivals.agg(
        greatest(F.max(unix_micros("received_at")), lit(previous.purchases)),
        greatest(F.max(unix_micros("charged_at")), lit(previous.charges)),
    )
    current = _StreamProgress(*max_timestamps.first())
    if not folders.exists(spark, current_path):
        folders.publish_text(spark, current_path, json.dumps(asdict(current)))
    return previous, current
