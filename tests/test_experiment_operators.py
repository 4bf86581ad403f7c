"""Check arm assignment, distributions and significance tests against published and hand-computed values."""

import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit

from tallyloom.functions import distributions
from tallyloom.functions.hashing import hash_bucket
from tallyloom.operators.experiments import (
    assignment,
    planning,
    progress,
    regression,
    sensitivity,
    significance,
)
from tallyloom.operators.experiments.resampling import run_aa_check
from tallyloom.operators.experiments.units import observation_period_filter
from tallyloom.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    assert_same_rows,
    create_df,
    hour,
    md5_bucket,
    collect_sorted_rows,
)

UNITS_SCHEMA = (
    "experiment string, arm string, clicks bigint, views bigint, pre_clicks bigint"
)


@pytest.fixture(scope="module")
def units(spark):
    control = zip([1, 2, 2, 4, 6], [10, 10, 20, 20, 40], [1, 3, 2, 3, 6])
    treated = zip([2, 5, 7, 8, 9, 11], [10, 20, 20, 30, 30, 40], [1, 3, 4, 6, 5, 8])
    return create_df(
        spark,
        UNITS_SCHEMA,
        [("e", "a", *unit) for unit in control]
        + [("e", "b", *unit) for unit in treated],
    )


def create_experiment_df(spark, starts_at=hour(0), **weights):
    arms = [{"arm": arm, "weight": weight} for arm, weight in weights.items()]
    return create_df(
        spark, TABLE_SCHEMAS["experiments"], [("e", "exp1", starts_at, hour(48), arms)]
    )


def assert_values(result, **expected):
    assert result.select(*expected).distinct().toArrow().to_pylist() == [
        pytest.approx(expected, abs=1e-6)
    ]


def test_tail_probabilities_match_closed_forms_and_tables(spark):
    one = lit(1.0)
    cases = [
        (distributions.normal_p_value(-one * 10), math.erfc(10 / 2**0.5)),
        (distributions.chi_square_p_value(one * 300, one * 2), math.exp(-150)),
        (distributions.chi_square_p_value(one * 0, one), 1.0),
        (distributions.chi_square_p_value(one * 1e12, one), 0.0),
        (distributions.t_p_value(one * 0.5, one), 1 - 2 * math.atan(0.5) / math.pi),
        (distributions.t_p_value(one * 1e6, one), 2 * math.atan(1e-6) / math.pi),
        (distributions.t_p_value(one * 0, one * 5), 1.0),
        (distributions.t_p_value(one * 2, one * 1e10), math.erfc(2**0.5)),
        (distributions.t_critical_value(0.001, one), math.tan(math.pi * 0.4995)),
        (distributions.t_critical_value(0.05, one * 10), 2.228138851986),
        (distributions.t_critical_value(0.05, one * 1e10), 1.959963984540),
    ]
    values = spark.range(1).select(*(column for column, _ in cases)).first()
    assert list(values) == pytest.approx([value for _, value in cases], rel=1e-6, abs=0)
    assert (
        spark.range(1)
        .select(distributions.t_critical_value(0.05, lit(None).cast("double")))
        .first()[0]
        is None
    )


def test_assign_arms_uses_half_open_bucket_ranges_and_leaves_null_units_unassigned(
    spark,
):
    units_df = create_df(spark, "unit_id bigint", [(0,), (1,), (2,), (3,), (None,)])
    assigned_df = assignment.assign_arms(
        units_df, create_experiment_df(spark, a=5438, b=2233, c=2329)
    ).drop("experiment")
    assert_same_rows(
        assigned_df,
        [
            (0, 5438, "b"),
            (1, 7670, "b"),
            (2, 8042, "c"),
            (3, 2789, "a"),
            (None, None, None),
        ],
    )


def test_observation_period_rejects_partial_days(spark):
    with pytest.raises(ValueError, match="midnight"):
        observation_period_filter(
            create_experiment_df(spark, starts_at=hour(9), a=5000, b=5000)
        )


def test_detects_sample_ratio_mismatch(spark):
    assignments_df = create_df(
        spark, "experiment string, arm string", [("e", "a")] * 450 + [("e", "b")] * 550
    )
    result = assignment.check_sample_ratio(
        assignments_df, create_experiment_df(spark, a=5000, b=5000)
    )
    assert_values(result, statistic=10.0, p_value=0.001565, mismatch=True)


def test_welch_matches_reference_values(units):
    result = significance.welch_test(units, ["clicks"])
    assert_values(result, effect=4.0, statistic=2.546858, df=8.503106, p_value=0.032743)


def test_swapping_arms_negates_effect_and_preserves_p_value(units):
    swapped_df = units.replace({"a": "b", "b": "a"}, subset="arm")
    assert_values(
        significance.welch_test(swapped_df, ["clicks"]), effect=-4.0, p_value=0.032743
    )


def test_welch_statistic_is_null_for_constant_arms_across_partitions(spark):
    constant_df = create_df(
        spark,
        "experiment string, arm string, y double",
        [("e", "a", 0.1)] * 343 + [("e", "b", 0.7)] * 343,
    )
    assert_values(
        significance.welch_test(constant_df.repartition(7), ["y"]),
        effect=0.6,
        statistic=None,
        ci_low=None,
    )


def test_mann_whitney_matches_reference_values(units):
    result = significance.mann_whitney_test(units, col("clicks"))
    assert_values(result, u=26.0, statistic=2.026826, p_value=0.042680)


def test_mann_whitney_returns_u_but_null_p_value_when_all_values_tie(units):
    assert_values(
        significance.mann_whitney_test(units, col("clicks") * 0 - 3),
        u=15.0,
        statistic=None,
        p_value=None,
    )


def test_delta_method_matches_reference_values(units):
    result = significance.ratio_test(units, "clicks", "views")
    assert_values(
        result, ratio_a=0.15, ratio_b=0.28, std_error=0.022366, statistic=5.812421
    )


def test_proportion_test_matches_reference_values(spark):
    rows = [
        ("e", arm, i < conversions)
        for arm, conversions in (("a", 100), ("b", 130))
        for i in range(1000)
    ]
    visitors_df = create_df(spark, "experiment string, arm string, hit boolean", rows)
    result = significance.proportion_test(visitors_df, col("hit"))
    assert_values(result, effect=0.03, statistic=2.102741, p_value=0.035488)


def test_cuped_preserves_mean_and_reduces_variance(units):
    adjusted_df = sensitivity.apply_cuped(units, "clicks", "pre_clicks")
    assert_values(adjusted_df, theta=1.357143)
    assert_values(significance.welch_test(adjusted_df, ["adjusted"]), effect=1.964286)
    checks_df = adjusted_df.selectExpr(
        "avg(adjusted - clicks) AS shift",
        "variance(adjusted) < variance(clicks) AS lower",
    )
    assert_values(checks_df, shift=0.0, lower=True)


@pytest.mark.parametrize("second", ["pre_clicks * 3 + 1", "7", "if(arm = 'a', 2, 5)"])
def test_collinear_regressors_return_null_estimate(units, second):
    result = regression.estimate_adjusted_effects(
        units.withColumn("x", expr(second)), "clicks", ["pre_clicks", "x"]
    )
    assert collect_sorted_rows(result) == [("e", "b", 5, 6, None, None, None)]


def test_q_values_are_monotonic_in_p_values(spark):
    expected_q_values = {0.01: 0.04, 0.03: 0.04, 0.5: 0.5, None: None}
    p_values_df = create_df(
        spark,
        "experiment string, p_value double",
        [("e", p) for p in [*expected_q_values, 0.03]],
    )
    assert_same_rows(
        significance.with_q_values(p_values_df).drop("experiment").distinct(),
        list(expected_q_values.items()),
    )


def test_sequential_test_detects_true_effect_with_few_false_positives(spark):
    rng = random.Random(2)
    period = (date(2024, 3, 1), date(2024, 3, 21))
    lifts = {"real": 0.2} | {f"same {i}": 0.0 for i in range(100)}
    rows = [
        (
            experiment,
            arm,
            *period,
            date(2024, 3, 1 + unit % 20),
            int(rng.random() < 0.3 + lift * (arm == "b")),
        )
        for experiment, lift in lifts.items()
        for arm in "ab"
        for unit in range(500)
    ]
    rows += [("real", "tiny", *period, period[0], 1)] * 3
    units_df = create_df(
        spark,
        "experiment string, arm string, first_day date, end_day date, day date, y bigint",
        rows,
    )
    decided_df = progress.sequential_test(units_df, "y", likely_effect=0.1).filter(
        "decided"
    )
    stopped_arms = collect_sorted_rows(
        decided_df.select("experiment", "arm").distinct()
    )
    assert [arm for experiment, arm in stopped_arms if experiment == "real"] == ["b"]
    assert len(stopped_arms) - 1 <= 5


def test_sample_size_for_variance_four_and_effect_one(spark):
    history_df = create_df(spark, "y double", [(8,), (10,), (12,)])
    assert_values(
        planning.compute_sample_size(history_df, "y", [10]),
        variance=4.0,
        effect=1.0,
        units_per_arm=63,
    )


@pytest.mark.parametrize(
    "ids", [[], [1], [None, None, 3, 3, 0, -(2**63), 2**63 - 1, *range(4, 12)]]
)
def test_aa_check_keeps_duplicate_ids_and_assigns_null_ids_to_second_arm(spark, ids):
    rows = [
        (unit_id, None if unit_id == 5 else index**2 % 7)
        for index, unit_id in enumerate(ids)
    ]
    split_rows = [
        (
            split,
            (
                "a"
                if unit_id is not None and md5_bucket(f"aa{split}", unit_id) < 5000
                else "b"
            ),
            clicks,
        )
        for split in range(1, 41)
        for unit_id, clicks in rows
    ]
    welch_df = significance.welch_test(
        create_df(spark, "split int, arm string, y bigint", split_rows),
        ["y"],
        ["split"],
    )
    rejections = [
        p_value < 0.5
        for (p_value,) in collect_sorted_rows(welch_df.select("p_value").dropna())
    ]
    expected = (
        "y",
        len(ids),
        len(rejections),
        sum(rejections),
        sum(rejections) / len(rejections) if rejections else None,
    )
    assert_same_rows(
        run_aa_check(
            create_df(spark, "unit_id bigint, y bigint", rows), ["y"], 40, 0.5
        ),
        [expected],
    )


def test_hash_bucket_slices_digest_as_binary_and_matches_client_implementation(
    spark, capsys
):
    pairs = [
        (salt, unit_id)
        for salt in ("aa1", "", "größe", None)
        for unit_id in (0, -1, 2**63 - 1, None)
    ]
    hashed_df = create_df(spark, "salt string, unit bigint", pairs).repartition(1)
    hashed_df = hashed_df.withColumn("bucket", hash_bucket(col("salt"), "unit"))
    assert_same_rows(
        hashed_df,
        [(*pair, None if None in pair else md5_bucket(*pair)) for pair in pairs],
    )
    hashed_df.explain()
    assert "substring(cast(md5(" in capsys.readouterr().out
