"""Enrichment of fact tables with dimension attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyloom.functions.values import UNKNOWN, all_not_null
from tallyloom.operators.joins import lookup_join


class DuplicateKeyError(ValueError):
    """Raised when a dimension has duplicate keys, which would fan out fact rows in a join."""


def require_unique_keys(dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the dimension if its non-null keys are unique, or raise `DuplicateKeyError` naming a duplicate."""
    counts = dimension.filter(all_not_null(*keys)).groupBy(*keys).count()
    duplicate_key = counts.filter(col("count") > 1).agg(F.min(struct(*keys))).first()[0]
    if duplicate_key is not None:
        raise DuplicateKeyError(
            f"the dimension has several rows for {duplicate_key.asDict()}"
        )
    return dimension


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    matched: str | None = None,
) -> DataFrame:
    """Left join the dimension's columns onto the facts, without dropping or duplicating fact rows.

    Unmatched facts get nulls. If given, `matched` names a boolean column that flags whether each fact
    matched. Raises `DuplicateKeyError` if the dimension has duplicate keys.
    """
    dimension = require_unique_keys(dimension, on)
    if matched is None:
        return lookup_join(facts, dimension, on)
    return lookup_join(facts, dimension.withColumn(matched, lit(True)), on).fillna(
        {matched: False}
    )


def with_user_labels(df: DataFrame, users: DataFrame, *labels: str) -> DataFrame:
    """Add string attributes from `users` (one row per `user_id`), using 'unknown' if null or unmatched.

    `df` must already be aggregated per user and period, so that no user becomes a hot key in the join.
    """
    return df.join(users.select("user_id", *labels), "user_id", "left").fillna(
        UNKNOWN, labels
    )
