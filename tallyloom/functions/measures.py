"""Aggregate expressions for events with `event_type` and `value` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from tallyloom.functions.values import ColumnOrName, as_column, sum_money, to_money

EVENT_TYPES = ("view", "click", "purchase", "signup", "error")
OTHER_TYPE = "other"

_EVENT_TYPE_BY_MEASURE = {f"{event_type}s": event_type for event_type in EVENT_TYPES}


def event_type_or_other(event_type: ColumnOrName) -> Column:
    """Map unrecognised and null event types to 'other'. The input must already be normalized."""
    return when(
        as_column(event_type).isin(*EVENT_TYPES), as_column(event_type)
    ).otherwise(OTHER_TYPE)


def measure_agg(name: str) -> Column:
    """Return the aggregate expression for the named measure.

    `events` counts all rows, while `views`, `clicks`, `purchases`, `signups` and `errors` each count one event type.
    `revenue` sums purchase values, each rounded to cents first. These measures are additive across groups; `dau`
    (distinct non-null users) and `ctr` (clicks per view, null without views) are not.
    """
    if name in _EVENT_TYPE_BY_MEASURE:
        return count_if(col("event_type") == _EVENT_TYPE_BY_MEASURE[name])
    if name == "events":
        return count("*")
    if name == "revenue":
        return sum_money(when(col("event_type") == "purchase", to_money("value")))
    if name == "dau":
        return count_distinct("user_id")
    if name == "ctr":
        return try_divide(measure_agg("clicks"), measure_agg("views"))
    raise ValueError(f"unknown measure {name!r}")


def measure_aggs(*names: str) -> list[Column]:
    """Return an aggregate expression for each measure, aliased to its name."""
    return [measure_agg(name).alias(name) for name in names]


def rollup_aggs(*names: str) -> list[Column]:
    """Return aggregate expressions that roll up precomputed measures to a coarser grain."""
    return [
        (sum_money(name) if name == "revenue" else F.sum(name)).alias(name)
        for name in names
    ]


def affects_measures(*names: str) -> Column:
    """Return a predicate for events that can affect the measures, so the rest can be dropped before a shuffle."""
    event_types = {
        (_EVENT_TYPE_BY_MEASURE | {"revenue": "purchase"}).get(name) for name in names
    }
    return (
        lit(True)
        if None in event_types
        else col("event_type").isin(sorted(event_types))
    )


def required_columns(*names: str) -> list[ColumnOrName]:
    """Return the minimal projection of `event_type` and `value` that the measures need, to reduce shuffle size."""
    if "revenue" in names:
        return [
            "event_type",
            when(col("event_type") == "purchase", col("value")).alias("value"),
        ]
    return [] if set(names) <= {"events", "dau"} else ["event_type"]
