"""Nearest-neighbor search for the series with the strongest positive or negative correlation.

An all-pairs comparison is quadratic in the number of series. Instead, series are assigned to tiles by their nearest
patterns, so that similar series tend to share a tile, and each tile keeps only the top neighbors per series. Rounds of
assignment repeat until a validation sample reaches nearly the total absolute correlation of its exact neighbors.
"""

import math
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    unix_micros,
    xxhash64,
)

from tallyloom.functions.times import HOUR, to_micros
from tallyloom.functions.values import finite_or_null, all_not_null
from tallyloom.operators.anomalies.patterns import fit_patterns, nearest_patterns
from tallyloom.operators.anomalies.series import SERIES_KEYS
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ranking import top_k
from tallyloom.session import changed_settings
from tallyloom.sources.reuse import checkpoint, repartition_by_keys

_OTHER = ("other_metric", "other_segment")
_PARTNERS = "metric string, segment string, other_metric string, other_segment string, shared_hours bigint, correlation double"

# Each round assigns every series to this many tiles, so it costs about as much as an exact search over that many tiles.
_TILES_PER_DEAL = 12
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class CorrelationSearchConfig:
    """Settings for the number of neighbors per series and the accuracy of the search.

    Two series are comparable if they share `min_hours` hours over which neither is constant. `quality` is the target
    fraction of the maximum possible sum of absolute correlations. A task holds about `tile_size` series per side.
    """

    k: int = 5
    min_hours: int = 168
    quality: float = 0.95
    tile_size: int = 1024


def compute_hourly_changes(points: DataFrame, lag_hours: int = 24) -> DataFrame:
    """Return one row per series with its `hours` and `changes` since `lag_hours` earlier. Points must be distinct."""
    hourly = points.withColumn("hour", floor(unix_micros("bucket") / to_micros(HOUR)))
    lagged_value = F.max("value").over(
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("hour")
        .rangeBetween(-lag_hours, -lag_hours)
    )
    changes = hourly.withColumn(
        "change", finite_or_null(col("value") - lagged_value)
    ).where(all_not_null("change"))
    collected = changes.groupBy(*SERIES_KEYS).agg(
        sort_array(collect_list(struct("hour", "change"))).alias("points")
    )
    return collected.select(
        *SERIES_KEYS,
        col("points.hour").alias("hours"),
        col("points.change").alias("changes")
    )


def find_correlated_series(
    changes: DataFrame, search: CorrelationSearchConfig = CorrelationSearchConfig()
) -> DataFrame:
    """Return each series' top `k` comparable neighbors by absolute correlation, or all of them if it has fewer.

    Reported correlations are exact, but a slightly weaker neighbor may replace a true one. Exact search is used for
    series left with fewer than `k` neighbors, and for all series when approximate search would not be cheaper.
    """
    is_non_constant = array_min("changes") < array_max("changes")
    series = checkpoint(
        changes.where((size("hours") >= search.min_hours) & is_non_constant)
    )
    tiles = _get_tile_count(series, search)
    neighbors = (
        _find_approximate_neighbors(series, tiles, search)
        if tiles >= _TILES_PER_DEAL
        else None
    )
    if neighbors is None:
        return _true_partners(series, series, tiles, search)
    complete = neighbors.groupBy(*SERIES_KEYS).count().where(col("count") == search.k)
    incomplete = checkpoint(series.join(complete, list(SERIES_KEYS), "left_anti"))
    return neighbors.join(complete, list(SERIES_KEYS), "left_semi").unionByName(
        _true_partners(incomplete, series, tiles, search)
    )


def _get_tile_count(series: DataFrame, search: CorrelationSearchConfig) -> int:
    return max(math.ceil(series.count() / search.tile_size), 1)


def _hash_partition_id(num_partitions: Column | int, seed: int = 0) -> Column:
    return pmod(xxhash64(*SERIES_KEYS, lit(seed)), lit(num_partitions)).cast("int")


def _true_partners(
    asking: DataFrame, series: DataFrame, tiles: int, search: CorrelationSearchConfig
) -> DataFrame:
    """Find the exact top neighbors in `series` for the query series in `asking`, using a blockwise comparison."""
    num_query_blocks = _get_tile_count(asking, search)

    def explode_partition_ids(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    queries = asking.withColumns(
        {
            "_tile": _hash_partition_id(num_query_blocks),
            "asks": lit(True),
            "offers": lit(False),
        }
    )
    candidates = series.withColumns(
        {"_part": _hash_partition_id(tiles), "asks": lit(False), "offers": lit(True)}
    )
    tiled = queries.withColumn("_part", explode_partition_ids(tiles)).unionByName(
        candidates.withColumn("_tile", explode_partition_ids(num_query_blocks))
    )
    return _select_top_neighbors(_find_neighbors_per_tile(tiled, search), search)


def _find_approximate_neighbors(
    series: DataFrame, tiles: int, search: CorrelationSearchConfig
) -> DataFrame | None:
    """Run search rounds until the neighbors reach the target quality. Return None if exact search is cheaper."""

    def sum_abs_correlations(df: DataFrame) -> float:
        return df.agg(F.sum(F.abs("correlation"))).first()[0] or 0.0

    in_validation_sample = _hash_partition_id(tiles) == 0
    target_sum = search.quality * sum_abs_correlations(
        _true_partners(series.where(in_validation_sample), series, tiles, search)
    )
    neighbors = None
    for seed in range(1, tiles // _TILES_PER_DEAL + 1):
        candidates = _find_neighbors_per_tile(
            _assign_tiles(series, tiles, search, seed), search
        )
        with changed_settings(series.sparkSession, _FREE_SHUFFLES):
            neighbors = checkpoint(
                _select_top_neighbors(
                    (
                        candidates
                        if neighbors is None
                        else neighbors.unionByName(candidates)
                    ),
                    search,
                )
            )
        if sum_abs_correlations(neighbors.where(in_validation_sample)) >= target_sum:
            return neighbors
    return None


def _assign_tiles(
    series: DataFrame, tiles: int, search: CorrelationSearchConfig, seed: int
) -> DataFrame:
    """Assign each series to the tiles of its nearest patterns. Tiles average half full; oversized ones are split."""
    patterns = series.sparkSession.sparkContext.broadcast(
        fit_patterns(series, 2 * _TILES_PER_DEAL * tiles, seed)
    )
    tiled = series.withColumn(
        "_tile", explode(nearest_patterns(patterns, _TILES_PER_DEAL))
    )
    with_tile_sizes = join_group_summary(
        tiled, tiled.groupBy("_tile").count(), ["_tile"]
    )
    salt = _hash_partition_id(
        greatest(F.round(col("count") / search.tile_size), lit(1)).cast("bigint"), seed
    )
    return with_tile_sizes.withColumns(
        {"_part": salt, "asks": lit(True), "offers": lit(True)}
    )


def _find_neighbors_per_tile(
    tiled: DataFrame, search: CorrelationSearchConfig
) -> DataFrame:
    k, min_hours = search.k, search.min_hours
    grouped = repartition_by_keys(tiled, "_tile", "_part").groupBy("_tile", "_part")
    return grouped.applyInPandas(
        lambda tile: _compute_tile_neighbors(tile, k, min_hours), _PARTNERS
    )


def _select_top_neighbors(
    neighbors: DataFrame, search: CorrelationSearchConfig
) -> DataFrame:
    deduplicated = neighbors.dropDuplicates([*SERIES_KEYS, *_OTHER])
    return top_k(
        deduplicated, SERIES_KEYS, [F.abs("correlation").desc(), *_OTHER], search.k
    ).drop("place")


def _compute_tile_neighbors(tile: pd.DataFrame, k: int, min_hours: int) -> pd.DataFrame:
    """Rank a tile's pairs using matrix products, then recompute the top pairs without catastrophic cancellation."""
    hours, column_indices = np.unique(
        np.concatenate(tile["hours"].tolist()), return_inverse=True
    )
    values = np.full((len(tile), len(hours)), np.nan)
    values[np.repeat(np.arange(len(tile)), tile["hours"].map(len)), column_indices] = (
        np.concatenate(tile["changes"].tolist())
    )
    query_rows = np.flatnonzero(tile["asks"])
    candidate_rows = np.flatnonzero(tile["offers"])
    shared_hours, abs_correlations = _approximate_abs_correlations(
        values, query_rows, candidate_rows
    )

    keys = list(zip(tile["metric"], tile["segment"]))
    records = []
    for query_row, hour_counts, scores in zip(
        query_rows, shared_hours, abs_correlations
    ):
        ranked = np.argsort(-scores, kind="stable")
        eligible = (
            idx
            for idx in ranked[hour_counts[ranked] >= min_hours]
            if keys[candidate_rows[idx]] != keys[query_row]
        )
        exact_correlations = (
            (idx, _pearson_correlation(values[query_row], values[candidate_rows[idx]]))
            for idx in eligible
        )
        for idx, correlation in islice(
            (pair for pair in exact_correlations if pair[1] is not None), k
        ):
            records.append(
                (
                    *keys[query_row],
                    *keys[candidate_rows[idx]],
                    int(hour_counts[idx]),
                    correlation,
                )
            )
    return pd.DataFrame(
        records, columns=[*SERIES_KEYS, *_OTHER, "shared_hours", "correlation"]
    )


def _approximate_abs_correlations(
    values: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise shared hour counts and absolute correlations for two sets of rows. NaN marks a missing hour."""
    observed_mask = np.isfinite(values).astype(float)
    centred = np.nan_to_num(values - np.nanmedian(values, axis=1, keepdims=True))
    centred /= np.abs(centred).max(axis=1, keepdims=True)
    x = centred[left_rows]
    mask_x = observed_mask[left_rows]
    y = centred[right_rows].T
    mask_y = observed_mask[right_rows].T
    shared_hours = mask_x @ mask_y
    sum_x = x @ mask_y
    sum_y = mask_x @ y
    variance_products = (shared_hours * (x**2 @ mask_y) - sum_x**2) * (
        shared_hours * (mask_x @ y**2) - sum_y**2
    )
    return shared_hours, np.abs(shared_hours * (x @ y) - sum_x * sum_y) / np.sqrt(
        np.where(variance_products > 0, variance_products, np.inf)
    )


def _pearson_correlation(left: np.ndarray, right: np.ndarray) -> float | None:
    """Return the Pearson correlation over the shared hours, or None if either series is constant over them."""
    shared_mask = np.isfinite(left) & np.isfinite(right)
    x, y = left[shared_mask], right[shared_mask]
    range_x, range_y = np.ptp(x), np.ptp(y)
    if range_x == 0 or range_y == 0:
        return None
    x = (x - x.mean()) / range_x
    y = (y - y.mean()) / range_y
    return min(
        max(float((x * y).sum() / math.sqrt((x * x).sum() * (y * y).sum())), -1.0), 1.0
    )
