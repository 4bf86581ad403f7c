"""Stateful k-sigma anomaly detection on a stream of metric points."""

from collections.abc import Collection, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyloom.functions.times import HOUR, floor_time, to_micros
from tallyloom.functions.values import finite_or_null
from tallyloom.operators.anomalies.detectors import Band
from tallyloom.operators.anomalies.series import SERIES_KEYS
from tallyloom.streaming.operators import deduplicate_locally

SCORES_SCHEMA = (
    "metric string, segment string, bucket timestamp, value double, "
    "expected double, lower double, upper double, is_anomaly boolean"
)

_STATE_SCHEMA = "last_slot bigint, history array<double>"
_OUTPUT_SCHEMA = "metric string, segment string, slot bigint, value double, mean double, deviation double"


def live_sigma_scores(
    points: DataFrame,
    arrival_col: str,
    count_metrics: Collection[str],
    window_size: int = 24,
    k: float = 3.0,
    interval: timedelta = HOUR,
) -> DataFrame:
    """Score each point against the mean and standard deviation of its series' previous `window_size` buckets.

    Points are processed in `arrival_col` order, and a point is dropped unless its bucket is newer than all
    previous ones. Missing buckets are filled with 0 for `count_metrics` and null otherwise. Rows with the same
    series and bucket must be duplicates. The state per series is its last bucket and `window_size` values.
    """

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        slots, input_values, _arrival_times = _deduplicate_slots(chunks)
        last_slot, history = (
            state.get if state.exists else (slots[0] - 1, [np.nan] * window_size)
        )
        is_new = (slots > last_slot) & (slots == np.maximum.accumulate(slots))
        if not is_new.any():
            return
        slot_range = np.arange(last_slot + 1, slots.max() + 1)
        values = np.full(len(slot_range), 0.0 if key[0] in count_metrics else np.nan)
        values[slots[is_new] - slot_range[0]] = input_values[is_new]
        all_values = np.concatenate([history, values])
        state.update((int(slot_range[-1]), all_values[-window_size:].tolist()))
        mean, stddev = _rolling_mean_std(all_values[:-1], window_size)
        yield pd.DataFrame(
            dict(
                zip(SERIES_KEYS, key),
                slot=slot_range,
                value=values,
                mean=mean,
                deviation=stddev,
            )
        )

    bucketed_points = points.select(
        *SERIES_KEYS,
        (unix_micros(floor_time("bucket", interval)) / to_micros(interval))
        .cast("bigint")
        .alias("slot"),
        finite_or_null("value").alias("value"),
        unix_micros(arrival_col).alias("arrival"),
    )
    bucketed_points = deduplicate_locally(bucketed_points, [*SERIES_KEYS, "slot"])
    rolling_stats = bucketed_points.groupBy(*SERIES_KEYS).applyInPandasWithState(
        update_state,
        _OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    bucket = timestamp_micros(col("slot") * to_micros(interval)).alias("bucket")
    score_cols = Band.around(col("mean"), k * col("deviation")).scores()
    return rolling_stats.withColumns(score_cols).select(
        *SERIES_KEYS, bucket, "value", *score_cols
    )


def _deduplicate_slots(chunks: Iterator[pd.DataFrame]) -> list[np.ndarray]:
    """Return the slot, value and arrival arrays of the earliest row per slot, sorted by arrival and then slot.

    Duplicates are dropped after each chunk, so memory use does not grow with the number of duplicates.
    """
    deduplicated = {
        "slot": np.empty(0, np.int64),
        "value": np.empty(0),
        "arrival": np.empty(0, np.int64),
    }
    for chunk in chunks:
        combined = {
            name: np.concatenate([column, chunk[name]])
            for name, column in deduplicated.items()
        }
        sort_order = np.lexsort((combined["slot"], combined["arrival"]))
        first_indices = sort_order[
            np.sort(np.unique(combined["slot"][sort_order], return_index=True)[1])
        ]
        deduplicated = {
            name: column[first_indices] for name, column in combined.items()
        }
    return list(deduplicated.values())


def _rolling_mean_std(
    values: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling mean and sample standard deviation. Both are NaN for windows that contain a NaN."""
    windows = sliding_window_view(values, window_size)
    # Subtract each window's first value to avoid floating-point error on a constant series.
    offsets = windows - windows[:, :1]
    return windows[:, 0] + offsets.mean(axis=1), offsets.std(axis=1, ddof=1)
