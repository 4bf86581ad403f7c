"""Tests for ETL operators, using small hand-computed cases."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, count

from tallyloom.operators.etl import (
    activity,
    cleaning,
    enrichment,
    history,
    merging,
    profiling,
)
from tallyloom.plans import etl
from tallyloom.sources.tables import read_table
from tests.support import assert_same_rows, hour, create_df, collect_sorted_rows

ONE_MICROSECOND = timedelta(microseconds=1)


def test_normalize_sets_invalid_values_to_null_without_dropping_rows(spark):
    raw_df = create_df(
        spark,
        "ts timestamp, label string, value double, props string",
        [
            (hour(24) - ONE_MICROSECOND, " ПОКАЗ ", 1.005, '{"k":1}'),
            (None, "  ", 1e30, '{"k":"1"}'),
            (hour(24), "\tA", -0.125, ""),
        ],
    )
    normalized_df = cleaning.normalize(
        raw_df, {"value": "decimal(18,2)"}, ["label"], {"k": ("$.k", "bigint")}
    )
    assert_same_rows(
        normalized_df.select("day", "label", "value", "k"),
        [
            (date(2024, 3, 4), "показ", Decimal("1.01"), 1),
            (None, None, None, None),
            (date(2024, 3, 5), "\ta", Decimal("-0.13"), None),
        ],
    )


def test_null_rule_result_fails_and_duplicate_reference_keys_do_not_fan_out(spark):
    df = create_df(spark, "id int, owner int", [(1, 5), (2, None), (3, 6)])
    owners_df = create_df(spark, "owner int", [(5,), (5,), (None,)])
    validation = cleaning.validate(
        df, {"positive": col("owner") > 0}, {"known": owners_df}
    )
    assert collect_sorted_rows(validation.valid) == [(1, 5)]
    assert_same_rows(
        validation.rejected, [(2, None, ["known", "positive"]), (3, 6, ["known"])]
    )


def test_union_of_valid_and_rejected_events_equals_input(spark, awkward_dir):
    validation = etl.event_validation(spark, awkward_dir)
    combined_df = validation.valid.union(validation.rejected.drop("failed_rules"))
    assert_same_rows(combined_df, read_table(spark, awkward_dir, "app_events"))


def test_enrich_raises_error_naming_duplicate_join_key(spark):
    dimension_df = create_df(
        spark,
        "id bigint, name string",
        [(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e")],
    )
    with pytest.raises(enrichment.DuplicateKeyError, match="'id': 2"):
        enrichment.enrich(spark.range(3), dimension_df, ["id"])


def test_upsert_applies_equal_version_and_ignores_older_version(spark):
    schema = "id int, version int, name string"
    current_df = create_df(spark, schema, [(1, 2, "stored"), (2, 2, "stored")])
    changes_df = create_df(
        spark, schema, [(1, 2, None), (2, 1, "stale"), (3, 1, "a"), (3, 1, "b")]
    )
    assert collect_sorted_rows(
        merging.upsert(current_df, changes_df, ["id"], "version")
    ) == [(1, 2, None), (2, 2, "stored"), (3, 1, "b")]


def test_reconcile_reports_every_unmatched_duplicate(spark):
    source_df = create_df(spark, "id int", [(None,)] * 25_002 + [(1,), (2,)])
    target_df = create_df(spark, "id int", [(None,), (1,), (2,), (2,)])
    counts_df = merging.reconcile(source_df, target_df).groupBy("side", "id").count()
    assert collect_sorted_rows(counts_df) == [
        ("extra", 2, 1),
        ("missing", None, 25_001),
    ]


def test_null_dimension_value_is_distinct_from_total_row(spark):
    df = create_df(spark, "day int, os string", [(1, None), (1, "ios"), (1, "ios")])
    aggregated_df = activity.aggregate_by_dimensions(df, ["day"], ["os"], [count("*")])
    assert_same_rows(
        aggregated_df, [(1, "os", None, 1), (1, "os", "ios", 2), (1, "total", None, 3)]
    )


def test_gap_equal_to_timeout_does_not_start_new_session(spark):
    timestamps = [hour(23.5), hour(23.5), hour(24), hour(24.5) + ONE_MICROSECOND]
    events_df = create_df(
        spark,
        "user_id int, ts timestamp",
        [(1, ts) for ts in timestamps] + [(None, hour(0)), (1, None)],
    )
    assert collect_sorted_rows(activity.sessionize(events_df, ["events"])) == [
        (1, 1, timestamps[0], timestamps[2], 3),
        (1, 2, timestamps[3], timestamps[3], 1),
    ]


@pytest.mark.parametrize("width", [timedelta(minutes=7), timedelta(days=3650)])
def test_validity_periods_and_as_of_join_are_independent_of_bucket_width(spark, width):
    version_rows = [
        (1, hour(0), None),
        (1, hour(1), None),
        (1, hour(2), "ios"),
        (1, hour(2.01), "tv"),
        (1, hour(50), "tv"),
    ]
    versions_df = create_df(spark, "id int, since timestamp, os string", version_rows)
    assert_same_rows(
        history.build_validity_periods(versions_df, ["id"], "since", ["os"], width),
        [
            (1, hour(0), hour(2), None, False),
            (1, hour(2), hour(2.01), "ios", False),
            (1, hour(2.01), None, "tv", True),
        ],
    )
    expected = [
        (1, hour(2) - ONE_MICROSECOND, None),
        (1, hour(2), "ios"),
        (1, hour(30), "tv"),
    ]
    expected += [(1, None, None), (None, hour(3), None), (2, hour(3), None)]
    facts_df = create_df(spark, "id int, ts timestamp", [row[:2] for row in expected])
    assert_same_rows(
        history.enrich_as_of(facts_df, versions_df, ["id"], "ts", "since", width),
        expected,
    )


def test_duplicate_json_key_is_counted_once_using_last_value(spark):
    duplicate_rows = [(1, '{"k":1,"K":[],"k":"1"}', hour(0))] * 2
    events_df = create_df(
        spark, "event_id int, props string, received_at timestamp", duplicate_rows
    )
    profile_df = profiling.profile_properties(events_df).select(
        "property", "json_type", "events"
    )
    assert collect_sorted_rows(profile_df) == [("K", "array", 1), ("k", "string", 1)]
