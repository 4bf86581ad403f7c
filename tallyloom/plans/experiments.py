"""A/B test design, validation and analysis.

Unless noted otherwise, an experiment's units are the users exposed to exactly one of its arms, and only
experiments in the `experiments` table are included. Metrics use deduplicated events from the experiment period.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, log1p, to_date, try_divide

from tallyloom.functions.times import TimeLike, to_utc_date
from tallyloom.functions.values import sum_money, or_unknown, all_not_null
from tallyloom.operators.etl.enrichment import with_user_labels
from tallyloom.operators.events import aggregate_user_activity
from tallyloom.operators.experiments import (
    assignment,
    clusters,
    interactions,
    planning,
    progress,
    regression,
    resampling,
    sensitivity,
    significance,
    synthetic,
    units,
)
from tallyloom.operators.experiments.significance import WELCH_COLUMNS, welch_test
from tallyloom.operators.joins import lookup_join
from tallyloom.plans.inputs import (
    filter_measured_events,
    load_events,
    load_experiment_activity,
)
from tallyloom.plans.periods import (
    FIRST_EXPERIMENT_START,
    MARKET_CHANGE_DAY,
    MONITORING_START,
    REPORT_DATE,
)
from tallyloom.sources.reuse import checkpoint
from tallyloom.sources.tables import read_table

_COMPARISON = ("experiment", "arm", "n_a", "n_b")


def _load_exposed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignment.get_exposed_units(read_table(spark, data_dir, "exposures"))


def _load_unit_metrics(
    spark: SparkSession, data_dir: str, *names: str, before: Sequence[str] = ()
) -> DataFrame:
    experiments = read_table(spark, data_dir, "experiments")
    daily_activity = load_experiment_activity(
        spark, data_dir, experiments, names, units.PRE_PERIOD_DAYS if before else 0
    )
    return units.compute_unit_metrics(
        _load_exposed_units(spark, data_dir), experiments, daily_activity, before
    )


def _load_untreated_users(
    spark: SparkSession, data_dir: str, start: TimeLike, end: TimeLike, *names: str
) -> DataFrame:
    events = filter_measured_events(load_events(spark, data_dir, start, end), names)
    users = read_table(spark, data_dir, "app_users").join(
        aggregate_user_activity(events, [], names), "user_id", "left"
    )
    return users.select(
        col("user_id").alias("unit_id"), or_unknown("os").alias("os"), *names
    ).fillna(0)


def hash_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every user a bucket and arm in each experiment randomized by a salted hash."""
    users = read_table(spark, data_dir, "app_users").select(
        col("user_id").alias("unit_id")
    )
    return assignment.assign_arms(users, read_table(spark, data_dir, "experiments"))


def cluster_assignments(
    spark: SparkSession, data_dir: str, salt: str = "cluster1"
) -> DataFrame:
    """Randomize all users 50/50 by cluster, so that users connected by two-way chats always share an arm."""
    edges = clusters.find_mutual_edges(read_table(spark, data_dir, "chat_messages"))
    user_clusters = clusters.cluster_users(
        edges, read_table(spark, data_dir, "app_users")
    )
    return user_clusters.withColumn(
        "arm", assignment.even_split_arm(lit(salt), "cluster_id")
    )


def sample_sizes(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = MONITORING_START,
    end: TimeLike = FIRST_EXPERIMENT_START,
) -> DataFrame:
    """Compute users per arm, by OS, needed to detect a 2%, 5% or 10% click lift over the [start, end) baseline."""
    users = _load_untreated_users(spark, data_dir, start, end, "clicks")
    return planning.compute_sample_size(users, "clicks", (2, 5, 10), by=["os"])


def aa_check(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = MONITORING_START,
    end: TimeLike = FIRST_EXPERIMENT_START,
    splits: int = 1000,
) -> DataFrame:
    """Estimate the false positive rate from repeated A/A splits of all users in the untreated period [start, end)."""
    metrics = ("views", "clicks")
    return resampling.run_aa_check(
        _load_untreated_users(spark, data_dir, start, end, *metrics), metrics, splits
    )


def exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the exposure log for data quality issues that would invalidate experiment results."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("exposures", "experiments", "app_users")
    )
    return assignment.audit_exposures(*tables)


def sample_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test arm sizes against the planned weights to detect sample ratio mismatch (SRM)."""
    return assignment.check_sample_ratio(
        _load_exposed_units(spark, data_dir), read_table(spark, data_dir, "experiments")
    )


def unit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of metrics per experiment and unit, including inactive units."""
    experiments = read_table(spark, data_dir, "experiments")
    count_metrics = ("events", "views", "clicks", "purchases")
    daily_activity = load_experiment_activity(
        spark, data_dir, experiments, [*count_metrics, "revenue"]
    )
    daily_activity = daily_activity.select(
        "user_id",
        "day",
        *count_metrics,
        lit(1).cast("bigint").alias("active_days"),
        "revenue",
    )
    return units.compute_unit_metrics(
        _load_exposed_units(spark, data_dir), experiments, daily_activity
    ).withColumn("ctr", try_divide("clicks", "views"))


def mean_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-tests on views, clicks and revenue per user."""
    metrics = ("views", "clicks", "revenue")
    return welch_test(_load_unit_metrics(spark, data_dir, *metrics), metrics)


def conversion_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each treatment changes the purchase conversion rate."""
    return significance.proportion_test(
        _load_unit_metrics(spark, data_dir, "purchases"), col("purchases") > 0
    )


def ctr_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Mann-Whitney U tests on per-user click-through rate (CTR), excluding users with no views."""
    metrics_df = _load_unit_metrics(spark, data_dir, "views", "clicks")
    return significance.mann_whitney_test(metrics_df, try_divide("clicks", "views"))


def ctr_delta_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test overall CTR, using delta method standard errors to account for user-level randomization."""
    return significance.ratio_test(
        _load_unit_metrics(spark, data_dir, "views", "clicks"), "clicks", "views"
    )


def linearized_ctr_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-tests on linearized CTR, defined as `clicks - control_ctr * views`."""
    results = sensitivity.linearized_test(
        _load_unit_metrics(spark, data_dir, "views", "clicks"), "clicks", "views"
    )
    return results.select(
        *_COMPARISON, col("control_ratio").alias("control_ctr"), *WELCH_COLUMNS
    )


def ctr_bucket_tests(
    spark: SparkSession, data_dir: str, buckets: int = 50
) -> DataFrame:
    """Hash users into buckets and run Welch's t-tests on per-bucket CTR."""
    ratios = sensitivity.compute_bucket_ratios(
        _load_unit_metrics(spark, data_dir, "views", "clicks"),
        "clicks",
        "views",
        buckets,
    )
    results = welch_test(ratios, ["ratio"]).select(
        *_COMPARISON, "effect", "statistic", "df", "p_value"
    )
    return results.withColumnsRenamed({"n_a": "buckets_a", "n_b": "buckets_b"})


def bootstrap_intervals(
    spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute bootstrap confidence intervals for the effects on mean clicks and CTR."""
    ratios = {"clicks": ("clicks", None), "ctr": ("clicks", "views")}
    return resampling.compute_bootstrap_intervals(
        _load_unit_metrics(spark, data_dir, "views", "clicks"), ratios, replicates, seed
    )


def adjusted_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CUPED variance reduction to each unit's clicks, using its clicks in the two-week pre-period."""
    return sensitivity.apply_cuped(
        _load_unit_metrics(spark, data_dir, "clicks", before=["clicks"]),
        "clicks",
        "pre_clicks",
    )


def regression_adjusted_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate effects on clicks, adjusting for clicks and views in the two-week pre-period."""
    metrics_df = _load_unit_metrics(
        spark, data_dir, "clicks", "views", before=["clicks", "views"]
    )
    return regression.estimate_adjusted_effects(
        metrics_df, "clicks", ["pre_clicks", "pre_views"]
    )


def winsorized_revenue_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-tests on billed revenue per user, winsorized at the 99th percentile."""
    experiments = read_table(spark, data_dir, "experiments")
    charges = read_table(spark, data_dir, "billing_charges").filter(
        units.observation_period_filter(experiments, "charged_at")
    )
    daily_charges = charges.groupBy("user_id", to_date("charged_at").alias("day"))
    unit_spend = units.compute_unit_metrics(
        _load_exposed_units(spark, data_dir),
        experiments,
        daily_charges.agg(sum_money("amount").alias("spend")),
    )
    results = welch_test(
        sensitivity.winsorize(unit_spend, "spend"),
        ["winsorized"],
        by=["experiment", "ceiling"],
    )
    return results.select(*_COMPARISON, "ceiling", *WELCH_COLUMNS)


def segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate effects on clicks by operating system and by channel, correcting for multiple comparisons."""
    dimensions = ["os", "channel"]
    group_keys = ["experiment", "dimension", "segment"]
    metrics_df = _load_unit_metrics(spark, data_dir, "clicks").withColumnRenamed(
        "unit_id", "user_id"
    )
    enriched = with_user_labels(
        metrics_df, read_table(spark, data_dir, "app_users"), *dimensions
    )
    segmented = enriched.unpivot(
        ["experiment", "arm", "clicks"], dimensions, "dimension", "segment"
    )
    results = welch_test(segmented, ["clicks"], group_keys).select(
        *group_keys, "arm", "n_a", "n_b", "effect", "p_value"
    )
    return significance.with_q_values(results)


def cumulative_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative effect on clicks for each experiment day, to show whether it stabilizes or decays."""
    experiments = read_table(spark, data_dir, "experiments")
    unit_days = units.build_unit_days(
        _load_exposed_units(spark, data_dir),
        experiments,
        load_experiment_activity(spark, data_dir, experiments, ["clicks"]),
    )
    results = progress.compute_cumulative_effect(unit_days, "clicks")
    return results.select("experiment", "arm", "day", "n_a", "n_b", *WELCH_COLUMNS)


def sequential_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily always-valid p-values for clicks on each user's first day of exposure.

    Users are attributed to the arm of their first exposure, so later data never changes an earlier day's row.
    """
    experiments = read_table(spark, data_dir, "experiments")
    daily_activity = load_experiment_activity(spark, data_dir, experiments, ["clicks"])
    first_exposures = assignment.get_first_exposures(
        read_table(spark, data_dir, "exposures")
    )
    first_day_metrics = units.compute_first_day_metrics(
        first_exposures, experiments, daily_activity
    )
    return progress.sequential_test(first_day_metrics, "clicks", likely_effect=0.1)


def view_quantile_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate effects on the quartiles and the 95th percentile of views per user."""
    return significance.compute_quantile_effects(
        _load_unit_metrics(spark, data_dir, "views"), "views", (25, 50, 75, 95)
    )


def click_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each treatment's per-user click uplift for rollout targeting.

    The outcome is ln(1 + clicks), so that a few highly active accounts do not dominate the model and `uplift`
    approximates a relative change. `gains` is true when the uplift is positive.
    """
    metrics_df = _load_unit_metrics(
        spark, data_dir, "clicks", "views", before=["clicks", "views"]
    )
    users = read_table(spark, data_dir, "app_users").withColumnRenamed(
        "user_id", "unit_id"
    )
    features = {
        "log_pre_clicks": log1p("pre_clicks"),
        "log_pre_views": log1p("pre_views"),
        "on_android": col("os") == "android",
        "on_ios": col("os") == "ios",
        "came_by_ads": col("channel") == "ads",
        "came_unprompted": col("channel") == "organic",
        "is_young": col("age").between(1, 24),
    }
    training_df = metrics_df.join(users, "unit_id", "left").select(
        *units.UNIT_KEYS,
        log1p("clicks").alias("outcome"),
        *(
            coalesce(expr.cast("double"), lit(0.0)).alias(name)
            for name, expr in features.items()
        ),
    )
    return regression.predict_uplift(training_df, "outcome", list(features)).withColumn(
        "gains", col("uplift") > 0
    )


def click_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for interaction effects on clicks between each pair of logged experiments that overlap in time."""
    experiments = read_table(spark, data_dir, "experiments").filter(
        ~all_not_null("salt")
    )
    pairs = checkpoint(interactions.find_overlapping_pairs(experiments))
    exposures = lookup_join(
        read_table(spark, data_dir, "exposures"),
        experiments.select("experiment"),
        ["experiment"],
        "left_semi",
    )
    shared_units = interactions.get_shared_units(
        assignment.get_exposed_units(exposures)
    )
    metrics_df = units.compute_unit_metrics(
        shared_units,
        pairs,
        load_experiment_activity(spark, data_dir, pairs, ["clicks"]),
    )
    return interactions.interaction_test(metrics_df, pairs, "clicks")


def market_counterfactuals(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = MONITORING_START,
    change: TimeLike = MARKET_CHANGE_DAY,
    end: TimeLike = REPORT_DATE,
) -> DataFrame:
    """Compare each market's daily active users with a synthetic control fitted on other markets before `change`."""
    user_days = (
        load_events(spark, data_dir, to_utc_date(start), to_utc_date(end))
        .select("user_id", "day")
        .distinct()
    )
    user_markets = (
        read_table(spark, data_dir, "app_users")
        .filter(all_not_null("market"))
        .select("user_id", "market")
    )
    daily_users = (
        user_days.join(user_markets, "user_id")
        .groupBy("market", "day")
        .agg(count("*").alias("users"))
    )
    return synthetic.fit_synthetic_controls(
        daily_users,
        "market",
        "users",
        to_utc_date(start),
        to_utc_date(change),
        to_utc_date(end),
    )
