"""Unions, upserts, activity merges and reconciliation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyloom.sources.reuse import repartition_by_keys

_COPIES_PER_CHUNK = 10_000


class LoadMismatchError(RuntimeError):
    """Raised when the data a job stored or processed does not reconcile with its input."""


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result does not depend on row order. Partial aggregation
    reduces each task's output to one row per key before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)


def upsert(
    current: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version_col: str,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Keep the row with the highest `version_col` per key. Ties prefer `changes`, then the highest `then_by`."""
    candidates = union_all([current, changes.withColumn("_is_change", lit(True))])
    return get_latest_per_key(
        candidates, keys, [version_col, "_is_change", *then_by]
    ).drop("_is_change")


def merge_activity(sources: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge the sources into one wide row per key, summing each non-key column. Missing values default to 0.

    Uses a union and a single aggregation instead of a chain of full outer joins.
    """
    unioned = union_all(sources)
    sums = [
        coalesce(F.sum(field.name), lit(0)).cast(field.dataType).alias(field.name)
        for field in unioned.schema
        if field.name not in keys
    ]
    return unioned.groupBy(*keys).agg(*sums)


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the target's missing and extra rows, labeled in `side`, with one row per unmatched occurrence.

    The comparison is null-safe and computes both directions in one aggregation. A row with a very large
    count difference is exploded in chunks to spread the work across tasks.
    """
    signed = source.withColumn("_sign", lit(1)).unionByName(
        target.withColumn("_sign", lit(-1))
    )
    count_diffs = signed.groupBy(*source.columns).agg(F.sum("_sign").alias("_balance"))
    num_copies = F.abs("_balance")
    chunks = count_diffs.filter(num_copies > 0).withColumn(
        "_from", explode(sequence(lit(1), num_copies, lit(_COPIES_PER_CHUNK)))
    )
    chunks = repartition_by_keys(chunks, *chunks.columns)
    copy_indices = sequence(
        "_from", least(num_copies, col("_from") + _COPIES_PER_CHUNK - 1)
    )
    side = when(col("_balance") > 0, "missing").otherwise("extra")
    return chunks.withColumn("_copy", explode(copy_indices)).select(
        side.alias("side"), *source.columns
    )


def require_same_rows(source: DataFrame, target: DataFrame) -> None:
    """Raise `LoadMismatchError` unless the target contains exactly the source's rows."""
    differences = dict(reconcile(source, target).groupBy("side").count().collect())
    if differences:
        raise LoadMismatchError(
            f"the stored rows differ from the computed ones: {differences}"
        )
