"""Tests for metric series, anomaly detectors and incidents, using small hand-computed cases."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import avg, count, lit

from tallyloom.functions.times import HOUR
from tallyloom.operators.anomalies import alerts, baselines, detectors, series
from tests.support import assert_same_rows, create_df, hour, collect_sorted_rows

TWO_SPIKES = [10, 12, 11, 13, 9, 11, 10, 12, 40, 41, 11]


def create_hourly_series_df(spark, values):
    rows = [("m", "s", hour(index), value) for index, value in enumerate(values)]
    return create_df(
        spark, "metric string, segment string, bucket timestamp, value double", rows
    )


def collect_in_time_order(scored_df, *columns):
    return [
        row[1:]
        for row in sorted(collect_sorted_rows(scored_df.select("bucket", *columns)))
    ]


def test_sigma_detector_misses_second_spike_after_first_widens_bounds(spark):
    scored_df = detectors.score(
        create_hourly_series_df(spark, TWO_SPIKES), detectors.sigma_detector(n=8)
    )
    rows = collect_in_time_order(scored_df, "lower", "upper", "is_anomaly")
    assert rows[:8] == [(None, None, None)] * 8
    expected = [
        (7.072078, 14.927922, True),
        (-16.084813, 45.584813, False),
        (-22.756974, 59.506974, False),
    ]
    assert_same_rows(rows[8:], expected, tolerance=1e-6)


def test_iqr_detector_flags_both_spikes_as_one_incident(spark):
    scored_df = detectors.score(
        create_hourly_series_df(spark, TWO_SPIKES), detectors.iqr_detector(n=8)
    )
    rows = collect_in_time_order(scored_df, "lower", "upper", "is_anomaly")
    assert rows[8:] == [(7.0, 15.0, True), (8.5, 14.5, True), (-2.75, 33.25, False)]
    assert collect_sorted_rows(alerts.group_into_incidents(scored_df, HOUR)) == [
        ("m", "s", hour(8), hour(9), 2, 29.5)
    ]


@pytest.mark.parametrize(
    "make_detector",
    [
        pytest.param(lambda: detectors.period_detector(2 * HOUR), id="period"),
        pytest.param(lambda: detectors.sigma_detector(n=3), id="sigma"),
        pytest.param(lambda: detectors.iqr_detector(n=5), id="iqr"),
        pytest.param(lambda: detectors.seasonal_detector(2 * HOUR, n=3), id="seasonal"),
    ],
)
class TestEveryDetector:
    def test_scores_do_not_depend_on_future_points(self, spark, make_detector):
        full_df = detectors.score(
            create_hourly_series_df(spark, TWO_SPIKES), make_detector()
        )
        prefix_df = detectors.score(
            create_hourly_series_df(spark, TWO_SPIKES[:9]), make_detector()
        )
        assert_same_rows(full_df.filter(f"bucket < '{hour(9)}'"), prefix_df)

    def test_constant_series_with_large_values_is_not_anomalous(
        self, spark, make_detector
    ):
        scored_df = detectors.score(
            create_hourly_series_df(spark, [123456789012.1] * 9), make_detector()
        )
        assert collect_in_time_order(scored_df, "expected", "is_anomaly")[-1] == (
            123456789012.1,
            False,
        )


def test_offset_must_be_multiple_of_bucket_size(spark):
    with pytest.raises(ValueError, match="whole number of buckets"):
        detectors.period_detector(timedelta(minutes=90))


def test_series_includes_every_complete_bucket_in_range(spark):
    events_df = create_df(
        spark,
        "ts timestamp, x double",
        [(hour(0.75), 9.0), (hour(2), 1.0), (hour(2.9), 3.0), (hour(4), 9.0)],
    )
    result_df = series.build_metric_series(
        events_df, {"n": count("*")}, hour(0.5), hour(4.5), gauges={"mean": avg("x")}
    )
    expected_counts = [
        ("n", "all", hour(index), value)
        for index, value in enumerate([0.0, 2.0, 0.0], 1)
    ]
    expected_means = [
        ("mean", "all", hour(index), value)
        for index, value in enumerate([None, 2.0, None], 1)
    ]
    assert_same_rows(result_df, expected_counts + expected_means)


def test_finds_leading_and_ongoing_data_gaps(spark):
    points_df = create_hourly_series_df(
        spark, [None, float("nan"), None, 1, None, None, 1, float("inf"), None, None]
    )
    gaps_df = alerts.find_data_gaps(points_df).drop("metric", "segment")
    assert collect_sorted_rows(gaps_df) == [
        (hour(0), hour(2), 3, False),
        (hour(7), hour(9), 3, True),
    ]


def test_clipping_iterates_until_masked_outliers_are_removed(spark):
    values = [5.0] * 20 + [10.0**power for power in range(2, 12)]
    points_df = create_hourly_series_df(spark, values).withColumn(
        "bucket", lit(hour(0))
    )
    result_df = baselines.clipped_baseline(points_df).select(
        "points", "kept", "rounds", "mean", "std_dev"
    )
    assert collect_sorted_rows(result_df) == [(30, 20, 10, 5.0, 0.0)]


def test_change_point_ties_are_broken_by_earliest_time(spark):
    change_points_df = baselines.detect_change_points(
        create_hourly_series_df(spark, [0.1] * 4 + [0.7] * 4 + [0.1] * 4), min_size=2
    )
    assert_same_rows(
        change_points_df.drop("metric", "segment"),
        [(hour(4), 1, 0.1, 0.4), (hour(8), 2, 0.7, 0.1)],
    )
