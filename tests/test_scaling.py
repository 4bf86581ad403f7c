"""Tests for physical plan properties that determine scalability on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from tallyloom.operators import joins
from tallyloom.operators.anomalies import alerts
from tallyloom.operators.etl.history import enrich_as_of
from tallyloom.operators.reports.cohorts import compute_funnel
from tallyloom.plans import (
    anomalies,
    etl,
    etl_sql,
    experiments,
    experiments_sql,
    reports,
    reports_sql,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    hour,
    settings,
)

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}$", plan, re.MULTILINE))


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows share one hot key and another third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(0, 24_000, 1, 64).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(
    spark, skewed_facts, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    lookup_df = spark.range(900).select(
        col("id").cast("int").alias("key"), (-col("id")).alias("label")
    )
    assert_same_rows(
        joins.lookup_join(skewed_facts, lookup_df, ["key"], how),
        skewed_facts.join(lookup_df, "key", how),
    )


def test_shuffle_join_spreads_hot_and_null_keys_across_partitions(
    spark, skewed_facts, monkeypatch, plan_of
):
    lookup_df = spark.range(900).toDF("key").withColumn("label", -col("key"))
    with settings(
        spark, NO_BROADCAST_OR_AQE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        assert "BroadcastHashJoin" in plan_of(
            joins.lookup_join(skewed_facts, lookup_df, ["key"])
        )
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
        joined_df = joins.lookup_join(skewed_facts, lookup_df, ["key"])
        assert "Broadcast" not in plan_of(joined_df)
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 24_000 / 6
        )


def test_only_hot_keys_are_salted_in_proportion_to_row_count(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        assert (
            joins.find_hot_keys(
                spark.range(0, 200_000, 1, 4).withColumn("key", col("id") % 100_000),
                ["key"],
            )
            == {}
        )
    df = spark.range(6400).withColumn(
        "key", expr("CASE WHEN id < 3200 THEN 0 WHEN id < 3290 THEN 1 ELSE id END")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert sorted(joins.find_hot_keys(df, ["key"]).values()) == [4, 64]
        assert joins.find_hot_keys_from_counts(
            df.groupBy("key").count(), ["key"]
        ) == joins.find_hot_keys(df, ["key"])


def test_as_of_join_spreads_facts_with_same_key_and_timestamp_across_partitions(
    spark, skewed_facts, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    facts_df = skewed_facts.withColumn("ts", lit("2024-03-05").cast("timestamp"))
    versions_df = create_df(
        spark,
        "key bigint, since timestamp, label string",
        [(7, hour(0), "old"), (7, hour(1), "new")],
    )
    with settings(
        spark, NO_BROADCAST_OR_AQE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        partition_counts_df = (
            enrich_as_of(facts_df, versions_df, ["key"], "ts", "since")
            .groupBy(spark_partition_id(), "label")
            .count()
        )
        max_count, total_count = (
            partition_counts_df.filter("label = 'new'")
            .agg(F.max("count"), F.sum("count"))
            .first()
        )
    assert total_count >= 8000 and max_count < total_count / 4


@pytest.mark.parametrize("operator", ["as-of join", "funnel"])
def test_events_are_scanned_once(spark, monkeypatch, operator):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    schema = "user_id bigint, ts timestamp, event_type string"
    events_df = create_df(
        spark, schema, [(1, hour(0), "view"), (1, hour(1), "click")]
    ).mapInArrow(count_rows, schema)
    if operator == "funnel":
        compute_funnel(events_df, ["view", "click", "purchase"]).collect()
    else:
        versions_df = create_df(
            spark, "user_id bigint, since timestamp, os string", [(1, hour(1), "tv")]
        )
        enrich_as_of(events_df, versions_df, ["user_id"], "ts", "since").collect()
    assert rows_scanned.value == 2


@pytest.mark.parametrize(
    ("analysis", "sql"),
    [
        pytest.param(
            etl.enriched_events, etl_sql.ENRICHED_EVENTS_SQL, id="two lookups in a row"
        ),
        pytest.param(etl.delivery_audit, etl_sql.DELIVERY_AUDIT_SQL, id="struct keys"),
        pytest.param(
            reports.purchase_funnel, reports_sql.PURCHASE_FUNNEL_SQL, id="funnel"
        ),
        pytest.param(
            etl.events_with_past_profiles,
            etl_sql.EVENTS_WITH_PAST_PROFILES_SQL,
            id="as-of join",
        ),
        pytest.param(
            experiments.hash_assignments,
            experiments_sql.HASH_ASSIGNMENTS_SQL,
            id="large test plan",
        ),
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, analysis, sql
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, NO_BROADCAST_OR_AQE_CONF):
        assert_matches_sql(analysis(spark, awkward_dir), awkward_dir, sql)


def test_extract_pushes_down_time_range_and_prunes_columns(spark, sample_dir, plan_of):
    plan = plan_of(etl.event_range(spark, sample_dir, ["user_id"]))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThan\(ts", plan)
    assert "ReadSchema: struct<ts:timestamp,user_id:bigint>" in plan


def test_experiments_push_down_time_range_and_non_null_user_filters(
    spark, sample_dir, plan_of
):
    plan = plan_of(experiments.conversion_tests(spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts,2024-02-1.*LessThan\(ts.*IsNotNull\(user_id",
        plan,
    )


@pytest.mark.parametrize(
    ("analysis", "shuffles"),
    [
        (etl.enriched_events, 0),
        (etl.newest_order_lines, 1),
        (etl.visits, 3),
        (reports.daily_kpis, 2),
        (anomalies.detector_votes, 2),
        (anomalies.forecast_scores, 2),
        (anomalies.clipped_baselines, 2),
    ],
)
def test_plan_has_expected_shuffle_count(
    spark, sample_dir, plan_of, analysis, shuffles
):
    assert steps(plan_of(analysis(spark, sample_dir)), "Exchange") == shuffles


def test_incidents_reuse_series_partitioning_and_add_one_shuffle_for_sent_log(
    spark, sample_dir, plan_of
):
    assert (
        steps(
            plan_of(
                alerts.group_into_incidents(anomalies.iqr_scores(spark, sample_dir))
            ),
            "Exchange",
        )
        == 2
    )
    assert (
        steps(plan_of(anomalies.unsent_incidents(spark, sample_dir)), "Exchange") == 3
    )


@pytest.mark.parametrize(
    "analysis",
    [
        etl.events_with_past_profiles,
        etl.merged_activity,
        reports.active_users,
        reports.market_trends,
        reports.purchase_funnel,
        anomalies.quarter_hour_series,
        anomalies.silent_series,
        anomalies.threshold_backtest,
        experiments.hash_assignments,
        experiments.aa_check,
        experiments.ctr_rank_tests,
        experiments.cumulative_effects,
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_reading_props(
    spark, sample_dir, plan_of, analysis
):
    plan = plan_of(analysis(spark, sample_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ReadSchema:.*props",
        plan,
    )


def test_aa_check_avoids_string_casts_when_hashing_unit_split_pairs(
    spark, sample_dir, plan_of
):
    plan = plan_of(experiments.aa_check(spark, sample_dir, splits=3))
    (hash_line,) = (line for line in plan.splitlines() if "md5(" in line)
    assert not re.search(r"cast\(\w+#\d+L? as string\)", hash_line)


def test_top_n_applies_window_group_limit_before_shuffle(spark, sample_dir, plan_of):
    assert steps(plan_of(reports.top_posts(spark, sample_dir)), "WindowGroupLimit") == 2


def test_detector_computes_each_window_function_once(spark, sample_dir, plan_of):
    assert plan_of(anomalies.sigma_scores(spark, sample_dir)).count("stddev_samp") == 1
