"""Tests for the correlated series search, validated against a brute-force all-pairs comparison."""

import numpy as np
import pandas as pd
import pytest

from tallyloom.operators.anomalies import related
from tallyloom.operators.anomalies.series import get_finite_points
from tallyloom.plans import anomalies
from tallyloom.sources.tables import read_table
from tests.support import load_finite_series, hour, collect_sorted_rows, write_tables


def write_metric_series(data_dir, **series):
    points = [
        ("m", name, hour(i), float(value), hour(i))
        for name in series
        for i, value in enumerate(series[name])
    ]
    return write_tables(data_dir, metric_points=points)


def assert_near_best(result, data_dir, min_score_ratio):
    values = pd.DataFrame(
        {name: dict(points) for name, points in load_finite_series(data_dir).items()}
    )
    changes = values - values.shift(freq="24h")
    correlations = changes.corr(min_periods=168)
    top_correlations = {
        name: correlations[name].drop(name).dropna().abs().nlargest(5)
        for name in changes
    }
    rows = collect_sorted_rows(result)
    assert len({row[:4] for row in rows}) == len(rows)
    assert sorted(row[:2] for row in rows) == sorted(
        name for name in top_correlations for _ in top_correlations[name]
    )
    for row in rows:
        assert row[:2] != row[2:4]
        assert row[4] == (changes[row[:2]] + changes[row[2:4]]).count()
        assert row[5] == pytest.approx(correlations[row[:2]][row[2:4]], abs=1e-9)
    assert (
        sum(abs(row[5]) for row in rows)
        >= min_score_ratio * sum(scores.sum() for scores in top_correlations.values())
        - 1e-6
    )


def test_small_input_returns_exact_neighbors(spark, sample_dir):
    assert_near_best(anomalies.related_series(spark, sample_dir), sample_dir, 1.0)


def test_empty_input_returns_no_neighbors(spark, empty_dir):
    assert anomalies.related_series(spark, empty_dir).isEmpty()


def test_skips_short_series_and_pairs_with_constant_overlap(spark, tmp_path):
    noise = np.random.default_rng(0).normal(size=400)
    initially_constant = np.r_[np.full(200, 0.1), noise[200:]]
    data_dir = write_metric_series(
        tmp_path,
        base=noise,
        mirror=-noise[:192],
        short=noise[:191],
        waking=initially_constant,
        flat=np.ones(400),
    )
    result = anomalies.related_series(spark, data_dir)
    assert {row[1:4:2] for row in collect_sorted_rows(result) if row[1] < row[3]} == {
        ("base", "mirror"),
        ("base", "waking"),
    }
    assert_near_best(result, data_dir, 1.0)


def test_finds_clustered_series_without_all_pairs_comparison(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(24, 200))
    series = {
        f"s{i}": rng.choice([-1, 1]) * centroids[i % 24] + rng.normal(0, 0.15, 200)
        for i in range(240)
    }
    late_series = {
        f"late{i}": np.r_[np.full(200, np.nan), rng.normal(size=200)] for i in range(3)
    }
    data_dir = write_metric_series(tmp_path, **series, **late_series)

    exact_query_counts = []
    exact_search = related._true_partners

    def exact_search_spy(query_df, *args):
        exact_query_counts.append(query_df.count())
        return exact_search(query_df, *args)

    monkeypatch.setattr(related, "_true_partners", exact_search_spy)
    changes_df = related.compute_hourly_changes(
        get_finite_points(read_table(spark, data_dir, "metric_points"))
    )
    assert_near_best(
        related.find_correlated_series(
            changes_df, related.CorrelationSearchConfig(tile_size=16)
        ),
        data_dir,
        0.9,
    )
    assert sum(exact_query_counts) < 80


def create_packed_changes_df(spark, changes, hours):
    rows = [("m", f"s{i}", list(hours), row.tolist()) for i, row in enumerate(changes)]
    return spark.createDataFrame(
        rows,
        "metric string, segment string, hours array<bigint>, changes array<double>",
    )


def test_finds_series_sharing_only_a_spike_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    changes = rng.normal(size=(1500, 170))
    for row in changes:
        row[rng.choice(170, 2, replace=False)] += rng.choice([-1, 1], 2) * rng.uniform(
            8, 16, 2
        )

    exact_query_counts = []
    exact_search = related._true_partners

    def exact_search_spy(query_df, *args):
        exact_query_counts.append(query_df.count())
        return exact_search(query_df, *args)

    monkeypatch.setattr(related, "_true_partners", exact_search_spy)
    result = related.find_correlated_series(
        create_packed_changes_df(spark, changes, range(170)),
        related.CorrelationSearchConfig(tile_size=64),
    )
    assert sum(exact_query_counts) < 150

    correlations = np.corrcoef(changes) - np.eye(1500)
    exact_neighbors = np.argsort(-np.abs(correlations))[:, :5]
    pairs = {
        (int(row.segment[1:]), int(row.other_segment[1:])): row.correlation
        for row in result.collect()
    }
    assert sorted(series_id for series_id, _ in pairs) == sorted([*range(1500)] * 5)
    assert list(pairs.values()) == pytest.approx(
        [correlations[pair] for pair in pairs], abs=1e-9
    )
    assert (
        np.mean(
            [
                neighbor_id in exact_neighbors[series_id]
                for series_id, neighbor_id in pairs
            ]
        )
        >= 0.9
    )


def test_tile_size_is_bounded_for_duplicate_and_negated_series_over_long_time_range(
    spark,
):
    base_series = np.random.default_rng(3).normal(size=200)
    changes_df = create_packed_changes_df(
        spark, np.outer([1, -1e200] * 200, base_series), range(-5000, 5000, 50)
    )
    config = related.CorrelationSearchConfig(tile_size=32)
    tile_counts_df = (
        related._assign_tiles(changes_df, 13, config, seed=1)
        .groupBy("_tile", "_part")
        .count()
    )
    assert max(row["count"] for row in tile_counts_df.collect()) <= 2 * config.tile_size
    abs_correlations = [
        abs(row.correlation)
        for row in related.find_correlated_series(changes_df, config).collect()
    ]
    assert abs_correlations == pytest.approx([1.0] * 2000)
