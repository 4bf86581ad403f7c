"""Compare every analysis and job that has an exact result against its reference SQL query."""

import pytest

from tallyloom.jobs import (
    activity_mart,
    alert_review,
    batch_alerts,
    daily_report,
    event_expiry,
    experiment_readout,
    landing_ingest,
    messaging_snapshot,
    release_health,
    report_backfill,
    results_sql,
    user_dimension,
    user_totals,
)
from tallyloom.plans import (
    anomalies,
    anomalies_sql,
    etl,
    etl_sql,
    experiments,
    experiments_sql,
    reports,
    reports_sql,
)
from tests.support import assert_matches_sql

CASES = [
    (etl.event_range, etl_sql.EVENT_RANGE_SQL),
    (etl.json_events, etl_sql.JSON_EVENTS_SQL),
    (etl.csv_events, etl_sql.CSV_EVENTS_SQL),
    (etl.normalized_events, etl_sql.NORMALIZED_EVENTS_SQL),
    (etl.event_verdicts, etl_sql.EVENT_VERDICTS_SQL),
    (etl.newest_order_lines, etl_sql.LATEST_ORDER_LINES_SQL),
    (etl.current_profiles, etl_sql.CURRENT_PROFILES_SQL),
    (etl.enriched_events, etl_sql.ENRICHED_EVENTS_SQL),
    (etl.merged_activity, etl_sql.MERGED_ACTIVITY_SQL),
    (etl.daily_slices, etl_sql.DAILY_SLICES_SQL),
    (etl.ledger_differences, etl_sql.LEDGER_DIFFERENCES_SQL),
    (etl.user_history, etl_sql.USER_HISTORY_SQL),
    (etl.events_with_past_profiles, etl_sql.EVENTS_WITH_PAST_PROFILES_SQL),
    (etl.visits, etl_sql.VISITS_SQL),
    (etl.delivery_audit, etl_sql.DELIVERY_AUDIT_SQL),
    (etl.property_inventory, etl_sql.PROPERTY_INVENTORY_SQL),
    (reports.daily_kpis, reports_sql.DAILY_KPIS_SQL),
    (reports.feed_snapshot, reports_sql.FEED_SNAPSHOT_SQL),
    (reports.active_users, reports_sql.ACTIVE_USERS_SQL),
    (reports.channel_changes, reports_sql.CHANNEL_CHANGES_SQL),
    (reports.market_trends, reports_sql.MARKET_TRENDS_SQL),
    (reports.top_markets, reports_sql.TOP_MARKETS_SQL),
    (reports.weekly_retention, reports_sql.WEEKLY_RETENTION_SQL),
    (reports.order_retention, reports_sql.ORDER_RETENTION_SQL),
    (reports.purchase_funnel, reports_sql.PURCHASE_FUNNEL_SQL),
    (reports.top_posts, reports_sql.TOP_POSTS_SQL),
    (reports.audience_flow, reports_sql.AUDIENCE_FLOW_SQL),
    (reports.engagement_curve, reports_sql.ENGAGEMENT_CURVE_SQL),
    (reports.revenue_by_last_click, reports_sql.REVENUE_BY_LAST_CLICK_SQL),
    (reports.cohort_revenue, reports_sql.COHORT_REVENUE_SQL),
    (reports.area_rollup, reports_sql.AREA_ROLLUP_SQL),
    (anomalies.quarter_hour_series, anomalies_sql.QUARTER_HOUR_SERIES_SQL),
    (anomalies.period_deviations, anomalies_sql.PERIOD_DEVIATIONS_SQL),
    (anomalies.sigma_scores, anomalies_sql.SIGMA_SCORES_SQL),
    (anomalies.iqr_scores, anomalies_sql.IQR_SCORES_SQL),
    (anomalies.seasonal_scores, anomalies_sql.SEASONAL_SCORES_SQL),
    (anomalies.detector_votes, anomalies_sql.DETECTOR_VOTES_SQL),
    (anomalies.market_contributors, anomalies_sql.MARKET_CONTRIBUTORS_SQL),
    (anomalies.root_causes, anomalies_sql.ROOT_CAUSES_SQL),
    (anomalies.ctr_decomposition, anomalies_sql.CTR_DECOMPOSITION_SQL),
    (anomalies.outlying_users, anomalies_sql.OUTLYING_USERS_SQL),
    (anomalies.heavy_hitters, anomalies_sql.HEAVY_HITTERS_SQL),
    (anomalies.unsent_incidents, anomalies_sql.UNSENT_INCIDENTS_SQL),
    (anomalies.silent_series, anomalies_sql.SILENT_SERIES_SQL),
    (anomalies.threshold_backtest, anomalies_sql.THRESHOLD_BACKTEST_SQL),
    (experiments.hash_assignments, experiments_sql.HASH_ASSIGNMENTS_SQL),
    (experiments.sample_sizes, experiments_sql.SAMPLE_SIZES_SQL),
    (experiments.aa_check, experiments_sql.AA_CHECK_SQL),
    (experiments.exposure_audit, experiments_sql.EXPOSURE_AUDIT_SQL),
    (experiments.sample_ratios, experiments_sql.SAMPLE_RATIOS_SQL),
    (experiments.unit_metrics, experiments_sql.UNIT_METRICS_SQL),
    (experiments.mean_tests, experiments_sql.MEAN_TESTS_SQL),
    (experiments.conversion_tests, experiments_sql.CONVERSION_TESTS_SQL),
    (experiments.ctr_rank_tests, experiments_sql.CTR_RANK_TESTS_SQL),
    (experiments.ctr_delta_tests, experiments_sql.CTR_DELTA_TESTS_SQL),
    (experiments.linearized_ctr_tests, experiments_sql.LINEARIZED_CTR_TESTS_SQL),
    (experiments.ctr_bucket_tests, experiments_sql.CTR_BUCKET_TESTS_SQL),
    (experiments.adjusted_clicks, experiments_sql.ADJUSTED_CLICKS_SQL),
    (
        experiments.winsorized_revenue_tests,
        experiments_sql.WINSORIZED_REVENUE_TESTS_SQL,
    ),
    (experiments.segment_effects, experiments_sql.SEGMENT_EFFECTS_SQL),
    (experiments.cumulative_effects, experiments_sql.CUMULATIVE_EFFECTS_SQL),
    (experiments.sequential_tests, experiments_sql.SEQUENTIAL_TESTS_SQL),
    (experiments.view_quantile_effects, experiments_sql.VIEW_QUANTILE_EFFECTS_SQL),
    (daily_report.daily_report, results_sql.DAILY_REPORT_SQL),
    (batch_alerts.queued_incidents, results_sql.QUEUED_INCIDENTS_SQL),
    (experiment_readout.readout, results_sql.READOUT_SQL),
    (landing_ingest.landed_events, results_sql.LANDED_EVENTS_SQL),
    (activity_mart.activity_mart, results_sql.ACTIVITY_MART_SQL),
    (user_dimension.upserted_users, results_sql.UPSERTED_USERS_SQL),
    (report_backfill.repaired_report, results_sql.REPAIRED_REPORT_SQL),
    (user_totals.user_totals, results_sql.USER_TOTALS_SQL),
    (messaging_snapshot.messaging_snapshot, results_sql.MESSAGING_SNAPSHOT_SQL),
    (release_health.release_report, results_sql.RELEASE_REPORT_SQL),
    (alert_review.reviewed_weeks, results_sql.REVIEWED_WEEKS_SQL),
    (event_expiry.expired_archive, results_sql.EXPIRED_ARCHIVE_SQL),
    (reports.visit_paths, reports_sql.VISIT_PATHS_SQL),
    (reports.time_to_purchase, reports_sql.TIME_TO_PURCHASE_SQL),
    (anomalies.value_drift, anomalies_sql.VALUE_DRIFT_SQL),
    (experiments.click_interactions, experiments_sql.CLICK_INTERACTIONS_SQL),
]

pytestmark = pytest.mark.parametrize(
    ("analysis", "sql"), CASES, ids=[analysis.__name__ for analysis, _ in CASES]
)


def test_matches_sql_on_edge_case_tables(spark, awkward_dir, analysis, sql):
    assert_matches_sql(analysis(spark, awkward_dir), awkward_dir, sql)


@pytest.mark.thorough
def test_matches_sql_on_sample_tables(spark, sample_dir, analysis, sql):
    assert_matches_sql(analysis(spark, sample_dir), sample_dir, sql)


@pytest.mark.thorough
def test_matches_sql_on_empty_tables(spark, empty_dir, analysis, sql):
    assert_matches_sql(analysis(spark, empty_dir), empty_dir, sql)
