"""Slowly changing dimensions: validity periods (SCD Type 2) and as-of joins.

Both need each key's rows in time order, and a hot key can hold a large share of all rows. To limit
skew, time is split into slices. Rows are sorted only within a key and slice, and state is carried
across slices through a table with one row per key and slice.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
)

from tallyloom.functions.times import MINUTE, floor_time
from tallyloom.functions.values import all_not_null
from tallyloom.operators.etl.merging import union_all
from tallyloom.operators.joins import join_group_summary
from tallyloom.sources.reuse import checkpoint

TIME_SLICE_WIDTH = 10 * MINUTE

# Sort order for rows with equal timestamps: facts sort last so they pick up changes made at the same time.
_CARRIED, _CHANGE, _FACT = range(3)


def build_validity_periods(
    versions: DataFrame,
    keys: Sequence[str],
    effective_col: str,
    tracked_cols: Sequence[str],
    slice_width: timedelta = TIME_SLICE_WIDTH,
) -> DataFrame:
    """Build the periods [valid_from, valid_to) during which a key's `tracked_cols` were unchanged.

    `versions` must have one row per key and `effective_col`, none of which may be null. Each key's last
    period is open-ended and is the only one marked `is_current`.
    """
    states = versions.select(
        *keys,
        col(effective_col).alias("valid_from"),
        struct(*tracked_cols).alias("_state"),
    )
    states = _with_adjacent_value(states, keys, "_state", slice_width, following=False)
    changes = states.filter(~col("_state").eqNullSafe(col("_neighbour"))).drop(
        "_neighbour"
    )
    periods = _with_adjacent_value(
        changes, keys, "valid_from", slice_width, following=True
    )
    valid_to = col("_neighbour")
    return periods.select(
        *keys,
        "valid_from",
        valid_to.alias("valid_to"),
        "_state.*",
        valid_to.isNull().alias("is_current"),
    )


def _with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    slice_width: timedelta,
    following: bool,
) -> DataFrame:
    """Add `_neighbour`: the lag of `value_col` per key, ordered by `valid_from`, or its lead if `following`."""
    sort_order, boundary_agg = (desc, min_by) if following else (asc, max_by)
    sliced = checkpoint(df).withColumn("_slice", floor_time("valid_from", slice_width))
    boundaries = sliced.groupBy(*keys, "_slice").agg(
        boundary_agg(value_col, "valid_from").alias("_edge")
    )
    lag_across_slices = lag("_edge").over(
        Window.partitionBy(*keys).orderBy(sort_order("_slice"))
    )
    lag_within_slice = lag(value_col).over(
        Window.partitionBy(*keys, "_slice").orderBy(sort_order("valid_from"))
    )
    joined = sliced.join(
        boundaries.withColumn("_edge", lag_across_slices), [*keys, "_slice"]
    )
    return joined.select(
        *df.columns, coalesce(lag_within_slice, "_edge").alias("_neighbour")
    )


def enrich_as_of(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    effective_col: str,
    slice_width: timedelta = TIME_SLICE_WIDTH,
) -> DataFrame:
    """Enrich each fact with the attributes of its key's latest version where `effective_col` <= `time_col`.

    `versions` must have one row per key and `effective_col`. Facts with a null key, a null timestamp or no
    matching version get nulls. Each input is computed once. The distinct fact timestamps and the versions
    are unioned into one timeline to avoid a range join, and facts with the same key and timestamp share
    one lookup.
    """
    attributes = [
        name for name in versions.columns if name not in (*keys, effective_col)
    ]
    changes = (
        checkpoint(versions)
        .filter(all_not_null(*keys, effective_col))
        .select(
            *keys,
            floor_time(effective_col, slice_width).alias("_slice"),
            col(effective_col).alias(time_col),
            lit(_CHANGE).alias("_kind"),
            struct(*attributes).alias("_state"),
        )
    )
    facts = checkpoint(facts)
    fact_times = (
        facts.filter(all_not_null(*keys, time_col)).select(*keys, time_col).distinct()
    )
    sliced_fact_times = fact_times.withColumns(
        {"_slice": floor_time(time_col, slice_width), "_kind": lit(_FACT)}
    )

    slice_end_states = changes.groupBy(*keys, "_slice", "_kind").agg(
        max_by("_state", time_col).alias("_state")
    )
    fact_slices = (
        sliced_fact_times.select(*keys, "_slice")
        .distinct()
        .withColumn("_kind", lit(_CARRIED))
    )
    slice_start_states = _forward_fill_state(
        [fact_slices, slice_end_states], keys, "_slice", _CARRIED
    ).dropna(subset="_state")

    timeline = [
        sliced_fact_times,
        changes,
        slice_start_states.withColumn(time_col, col("_slice")),
    ]
    as_of_states = _forward_fill_state(
        timeline, [*keys, "_slice"], time_col, _FACT
    ).dropna(subset="_state")
    enriched = join_group_summary(
        facts,
        as_of_states.select(*keys, time_col, "_state.*"),
        [*keys, time_col],
        "left",
    )
    return enriched.select(*facts.columns, *attributes)


def _forward_fill_state(
    dfs: Sequence[DataFrame], keys: Sequence[str], time_col: str, target_kind: int
) -> DataFrame:
    """Union the inputs, forward-fill `_state` per key and return the rows of `target_kind`."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, "_kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = union_all(dfs).withColumn(
        "_state", last("_state", ignorenulls=True).over(running_window)
    )
    return filled.filter(col("_kind") == target_kind)
