"""Skew-tolerant joins against lookup tables that have one row per join key."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyloom.functions.values import all_not_null
from tallyloom.sources.reuse import checkpoint, get_shuffle_parallelism

MAX_BROADCAST_BYTES = 16 * 2**20

# Maps each hot key's hash to its salt count, the number of tasks its rows are spread over.
SaltCounts = dict[int, int]

# A key is hot when its row count exceeds this fraction of an average task's rows.
_HOT_TASK_SHARE = 0.25
_FIELD_BYTES = 8


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salts: Callable[[], SaltCounts] | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with an inner, left or left semi join. Null keys never match.

    The table is broadcast if its estimated size is small enough. Otherwise each hot key is salted in
    proportion to its row count, and only the table rows for those keys are replicated. `salts` is called only
    in that case; if it is omitted, hot keys are detected from `rows`. Inputs that are read more than once
    should be scans or checkpoints.
    """
    if can_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    hot_keys = salts() if salts else find_hot_keys(rows, keys)
    num_salts = _salt_count_for_key(
        xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys)),
        hot_keys,
    )
    salted_rows = rows.withColumn(
        "_salt", spark_partition_id() % num_salts if hot_keys else lit(0)
    )
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def join_group_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary, which is checkpointed so that it is computed only once.

    Keys such as day or experiment have low cardinality and very large groups, so a window or a plain
    shuffle join on them would concentrate the work in a few tasks.
    """
    return lookup_join(rows, checkpoint(summary), keys, how)


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within `MAX_BROADCAST_BYTES`.

    The estimate is 8 bytes per field and per row, plus the variable-width fields' size as strings. The
    row count alone is enough for a large table, or for one with only fixed-width fields.
    """
    size_bytes = table.count() * _FIELD_BYTES * (len(table.columns) + 1)
    var_width_cols = [
        name
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    if var_width_cols and size_bytes <= MAX_BROADCAST_BYTES:
        size_bytes += (
            table.agg(
                F.sum(octet_length(struct(*var_width_cols).cast("string")))
            ).first()[0]
            or 0
        )
    return size_bytes <= MAX_BROADCAST_BYTES


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> SaltCounts:
    """Find the hot keys in `rows`, counting only the candidates (at most 10,000) from a frequent-items sketch."""
    hashes = rows.select(xxhash64(*keys).alias("key_hash"))
    min_support = max(
        _HOT_TASK_SHARE / get_shuffle_parallelism(rows.sparkSession), 1e-4
    )
    candidates = hashes.stat.freqItems(["key_hash"], min_support).first()[0]
    counts = (
        hashes.groupBy(when(_is_in("key_hash", candidates), col("key_hash")))
        .count()
        .collect()
    )
    return _compute_salt_counts(
        [row for row in counts if row[0] is not None],
        sum(row[1] for row in counts),
        rows,
    )


def find_hot_keys_from_counts(counts: DataFrame, keys: Sequence[str]) -> SaltCounts:
    """Find the hot keys from pre-aggregated `counts`, which has one row per key with its `count`."""
    total = counts.agg(F.sum("count")).first()[0] or 0
    hot_key_counts = counts.filter(
        all_not_null(*keys) & (col("count") > _hot_key_threshold(total, counts))
    )
    return _compute_salt_counts(
        hot_key_counts.select(xxhash64(*keys), "count").collect(), total, counts
    )


def _hot_key_threshold(total: int, rows: DataFrame) -> float:
    return max(_HOT_TASK_SHARE * total / get_shuffle_parallelism(rows.sparkSession), 1)


def _compute_salt_counts(
    counts: Sequence[tuple[int, int]], total: int, rows: DataFrame
) -> SaltCounts:
    threshold = _hot_key_threshold(total, rows)
    num_tasks = get_shuffle_parallelism(rows.sparkSession)
    return {
        key: min(2 ** math.ceil(math.log2(count / threshold)), num_tasks)
        for key, count in counts
        if count > threshold
    }


def _salt_count_for_key(key_hash: Column, salts: SaltCounts) -> Column:
    """Return each key's salt count. The counts are powers of two, so a few set lookups suffice."""
    hashes_by_salt_count = defaultdict(list)
    num_salts = lit(1)
    for key, count in salts.items():
        hashes_by_salt_count[count].append(key)
    for count, hashes in hashes_by_salt_count.items():
        num_salts = when(key_hash.isin(hashes), count).otherwise(num_salts)
    return num_salts


def _is_in(column: str, values: Sequence[int]) -> Column:
    """Build the equivalent of `isin` without a JVM call for each value."""
    return expr(f"{column} IN ({', '.join(f'{value}L' for value in values) or 'NULL'})")
