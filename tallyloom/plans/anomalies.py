"""Anomaly detection over the monitoring time series and the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tallyloom.functions.measures import affects_measures, rollup_aggs
from tallyloom.functions.times import HOUR, MINUTE, TimeLike, floor_time, trunc_to_week
from tallyloom.functions.values import finite_or_null, or_unknown, all_not_null
from tallyloom.operators.anomalies import (
    alerts,
    baselines,
    detectors,
    drift,
    explanations,
    outages,
    related,
)
from tallyloom.operators.anomalies.series import (
    get_finite_points,
    build_metric_series,
    regularize_series,
    sum_across_segments,
)
from tallyloom.operators.etl.enrichment import with_user_labels
from tallyloom.operators.events import deduplicate_events, aggregate_user_activity
from tallyloom.operators.joins import lookup_join
from tallyloom.plans.inputs import (
    load_events,
    load_events_with_property,
    load_labelled_user_days,
)
from tallyloom.plans.periods import LAST_WEEK_START, MONITORING_START, REPORT_DATE
from tallyloom.sources.reuse import checkpoint
from tallyloom.sources.tables import read_table


def _load_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return regularize_series(read_table(spark, data_dir, "metric_points"))


def _load_finite_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_finite_points(read_table(spark, data_dir, "metric_points"))


def quarter_hour_series(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = MONITORING_START,
    end: TimeLike = REPORT_DATE,
) -> DataFrame:
    """Build gap-filled 15-minute series of events, users and click-through rate for each operating system."""
    interval = 15 * MINUTE
    events = load_events(spark, data_dir, start, end)
    activity = aggregate_user_activity(
        events, [floor_time("ts", interval).alias("ts")], ["events", "views", "clicks"]
    )
    activity = with_user_labels(
        activity, read_table(spark, data_dir, "app_users"), "os"
    )
    counts = {"events": F.sum("events"), "users": count("user_id")}
    gauges = {"ctr": try_divide(F.sum("clicks"), F.sum("views"))}
    return build_metric_series(
        activity, counts, start, end, interval, by="os", gauges=gauges
    )


def period_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour against the same hour of the previous day, flagging changes of more than 50%."""
    return detectors.score(
        _load_hourly_series(spark, data_dir), detectors.period_detector()
    )


def sigma_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour against a three-sigma band around the mean of the previous 24 hours."""
    return detectors.score(
        _load_hourly_series(spark, data_dir), detectors.sigma_detector()
    )


def iqr_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour against the interquartile range (IQR) fences of the previous 24 hours."""
    return detectors.score(
        _load_hourly_series(spark, data_dir), detectors.iqr_detector()
    )


def seasonal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour against the same hour of the previous seven days."""
    return detectors.score(
        _load_hourly_series(spark, data_dir), detectors.seasonal_detector()
    )


def detector_votes(spark: SparkSession, data_dir: str, at_least: int = 2) -> DataFrame:
    """Return the hours flagged by `at_least` or more of the four rolling detectors. Voting reduces false positives."""
    ensemble = {
        "by_period": detectors.period_detector(),
        "by_sigma": detectors.sigma_detector(),
        "by_iqr": detectors.iqr_detector(),
        "by_season": detectors.seasonal_detector(),
    }
    return detectors.detect_by_vote(
        _load_hourly_series(spark, data_dir), ensemble, at_least
    )


def ewma_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each point against an exponentially weighted mean and variance, which track drift and tolerate gaps."""
    return baselines.ewma_scores(_load_finite_points(spark, data_dir))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' baseline per hour of day, excluding outliers."""
    return baselines.clipped_baseline(_load_finite_points(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained level shifts, which the rolling detectors quickly absorb into their baselines."""
    return baselines.detect_change_points(_load_finite_points(spark, data_dir))


def forecast_scores(
    spark: SparkSession, data_dir: str, cutoff: TimeLike = LAST_WEEK_START
) -> DataFrame:
    """Score the points from `cutoff` onwards against a seasonal forecast fitted on the preceding weeks."""
    return baselines.forecast_scores(_load_finite_points(spark, data_dir), cutoff)


def unsent_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IQR anomalies of all series into incidents and return those with no alert sent yet."""
    incidents = alerts.group_into_incidents(iqr_scores(spark, data_dir))
    return alerts.filter_new_incidents(
        incidents, read_table(spark, data_dir, "sent_alerts")
    )


def silent_series(spark: SparkSession, data_dir: str, at_least: int = 3) -> DataFrame:
    """Find runs of hours in which a series has no valid data, which value-based detectors cannot catch."""
    gaps = alerts.find_data_gaps(read_table(spark, data_dir, "metric_points"), at_least)
    return gaps.withColumnRenamed("buckets", "hours")


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of nine sigma detector configurations against the outage tickets."""
    tickets = read_table(spark, data_dir, "outage_tickets")
    labelled_series = outages.with_outage_labels(
        _load_hourly_series(spark, data_dir), tickets
    )
    return outages.backtest_thresholds(
        labelled_series, lengths=(12, 24, 48), widths=(2, 3, 4)
    )


def outage_scores(
    spark: SparkSession, data_dir: str, cutoff: TimeLike = LAST_WEEK_START
) -> DataFrame:
    """Predict the outage probability of each point from `cutoff` onwards, using a model trained on earlier tickets."""
    tickets = read_table(spark, data_dir, "outage_tickets")
    return outages.predict_outages(
        outages.with_outage_labels(_load_finite_points(spark, data_dir), tickets),
        cutoff,
    )


def market_contributors(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = MONITORING_START,
    end: TimeLike = REPORT_DATE,
    k: int = 3,
) -> DataFrame:
    """Return the top `k` contributing markets for each hour whose traffic changed by more than 50% day over day."""
    events = load_events(spark, data_dir, start, end)
    activity = aggregate_user_activity(
        events, [floor_time("ts", HOUR).alias("ts")], ["events"]
    )
    activity = with_user_labels(
        activity, read_table(spark, data_dir, "app_users"), "market"
    )
    market_series = checkpoint(
        build_metric_series(
            activity, {"events": F.sum("events")}, start, end, by="market"
        )
    )
    anomalies = detectors.score(
        sum_across_segments(market_series), detectors.period_detector()
    ).filter("is_anomaly")
    anomalies = anomalies.select(
        "metric", "bucket", (col("value") - col("expected")).alias("total_change")
    )
    return explanations.find_top_contributors(anomalies, market_series, k).select(
        "bucket",
        "place",
        col("segment").alias("market"),
        *(
            col(name).cast("bigint")
            for name in ("value", "earlier", "change", "total_change")
        ),
    )


def root_causes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each day's `k` OS, channel and market slices that deviate most from the overall week-over-week change."""
    dimensions = ("os", "channel", "market")
    return explanations.find_root_causes(
        load_labelled_user_days(spark, data_dir, ["events"], *dimensions), dimensions, k
    )


def ctr_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the week-over-week change in click-through rate into rate and mix effects by operating system."""
    user_days = load_labelled_user_days(spark, data_dir, ["views", "clicks"], "os")
    report = user_days.groupBy("day", "os").agg(*rollup_aggs("views", "clicks"))
    return explanations.decompose_ratio_change(report, "os", "clicks", "views")


def outlying_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with unusually high daily event counts, such as bots that distort reports and experiments."""
    user_days = aggregate_user_activity(
        load_events(spark, data_dir).filter(all_not_null("user_id")),
        ["day"],
        ["events"],
    )
    return explanations.find_outlier_users(user_days.select("day", "user_id", "events"))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the individual users and posts that account for at least 1% of a week's events."""
    events = load_events_with_property(spark, data_dir, "post_id")
    events = deduplicate_events(
        events, trunc_to_week("ts").alias("week"), "user_id", "post_id"
    )
    items = events.withColumnsRenamed({"user_id": "user", "post_id": "post"})
    items = items.unpivot("week", ["user", "post"], "kind", "item_id")
    return explanations.find_heavy_hitters(items, ["week", "kind"], "item_id")


def value_drift(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Detect distribution drift in view durations and purchase amounts per OS and day, against the previous `days` days."""
    valid_events = load_events(spark, data_dir).filter(
        affects_measures("views", "purchases") & all_not_null(finite_or_null("value"))
    )
    enriched_events = lookup_join(
        valid_events,
        read_table(spark, data_dir, "app_users").select("user_id", "os"),
        ["user_id"],
    )
    events = deduplicate_events(
        enriched_events, "day", "event_type", or_unknown("os").alias("os"), "value"
    )
    return drift.daily_drift(events, ["event_type", "os"], days)


def related_series(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each monitoring series, find the `k` others with the highest absolute correlation of day-over-day changes."""
    return related.find_correlated_series(
        related.compute_hourly_changes(_load_finite_points(spark, data_dir)),
        related.CorrelationSearchConfig(k),
    )
