"""Clustering of series into change patterns, and lookup of each series' nearest patterns by absolute correlation."""

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pandas_udf, shiftrightunsigned, xxhash64

from tallyloom.operators.anomalies.series import SERIES_KEYS

MAX_PATTERNS = 2048
MAX_SAMPLE_SIZE = 16_384

_SAMPLES_PER_PATTERN = 16
_KMEANS_ITERATIONS = 6
_PROFILE_HOURS = 1024
_BATCH_SIZE = 512


def fit_patterns(series: DataFrame, num_patterns: int, seed: int) -> np.ndarray:
    """Fit up to `num_patterns` centroids to the `hours` and `changes` of non-constant series, as unit-norm rows.

    Fitting uses a hash-based sample of at most about `MAX_SAMPLE_SIZE` series, at 4 KB each.
    """
    num_patterns = min(num_patterns, MAX_PATTERNS)

    @pandas_udf("binary")
    def encode_profiles(hours: pd.Series, changes: pd.Series) -> pd.Series:
        return pd.Series(
            [_build_profile(*row).tobytes() for row in zip(hours, changes)]
        )

    def fit_centroids(sample_pdf: pd.DataFrame) -> pd.DataFrame:
        profiles = _decode_profiles(
            sample_pdf.sort_values("draw")["profile"].drop_duplicates().tolist()
        )
        return pd.DataFrame(
            {
                "pattern": [
                    pattern.tobytes()
                    for pattern in _fit_spherical_kmeans(profiles, num_patterns)
                ]
            }
        )

    uniform_hash = shiftrightunsigned(xxhash64(*SERIES_KEYS, lit(seed)), 11) / float(
        2**53
    )
    sampled_series = series.where(
        uniform_hash * series.count()
        < min(num_patterns * _SAMPLES_PER_PATTERN, MAX_SAMPLE_SIZE)
    )
    sample = sampled_series.select(
        uniform_hash.alias("draw"), encode_profiles("hours", "changes").alias("profile")
    )
    return _decode_profiles(
        [
            row.pattern
            for row in sample.groupBy()
            .applyInPandas(fit_centroids, "pattern binary")
            .collect()
        ]
    )


def nearest_patterns(patterns: Broadcast, k: int) -> Column:
    """Return the indices of the `k` patterns with the highest absolute correlation to a row's `hours` and `changes`."""

    @pandas_udf("array<int>")
    def find_nearest(hours: pd.Series, changes: pd.Series) -> pd.Series:
        num_nearest = min(k, len(patterns.value))
        indices = []
        for start in range(0, len(hours), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            profiles = np.stack(
                [
                    _build_profile(*row)
                    for row in zip(hours.iloc[batch], changes.iloc[batch])
                ]
            )
            indices += np.argpartition(
                np.abs(profiles @ patterns.value.T), -num_nearest
            )[:, -num_nearest:].tolist()
        return pd.Series(indices)

    return find_nearest("hours", "changes")


def _build_profile(hours: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Encode a series as a fixed-length vector whose dot products approximate correlations. Long spans wrap around."""
    scaled = changes / np.abs(changes).max()
    centred = scaled - scaled.mean()
    return np.bincount(
        hours % _PROFILE_HOURS, centred / np.linalg.norm(centred), _PROFILE_HOURS
    ).astype(np.float32)


def _decode_profiles(encoded_profiles: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(encoded_profiles), np.float32).reshape(
        -1, _PROFILE_HOURS
    )


def _fit_spherical_kmeans(profiles: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run sign-invariant spherical k-means, initialized from the first `num_clusters` profiles."""
    centroids = profiles[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for batch in np.split(profiles, range(_BATCH_SIZE, len(profiles), _BATCH_SIZE)):
            similarities = batch @ centroids.T
            assignments = np.abs(similarities).argmax(axis=1)
            np.add.at(
                sums,
                assignments,
                batch * similarities[np.arange(len(batch)), assignments, None],
            )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids
