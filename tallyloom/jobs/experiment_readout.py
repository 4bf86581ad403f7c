"""Readout for all experiments that assign users by salted hash."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyloom.functions.values import all_not_null
from tallyloom.operators.experiments.assignment import (
    CONTROL_ARM,
    assign_arms,
    get_planned_arms,
    check_sample_ratio,
)
from tallyloom.operators.experiments.sensitivity import apply_cuped
from tallyloom.operators.experiments.significance import WELCH_COLUMNS, welch_test
from tallyloom.operators.experiments.units import PRE_PERIOD_DAYS, compute_unit_metrics
from tallyloom.operators.joins import lookup_join
from tallyloom.plans.inputs import load_experiment_activity
from tallyloom.sources.folders import new_work_dir
from tallyloom.sources.sinks import overwrite_encoded_partitions
from tallyloom.sources.tables import read_table


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Assign users to arms, check for sample ratio mismatch and test each arm's effect on CUPED-adjusted clicks.

    Writes `units` and `results`, both partitioned by experiment so that each readout overwrites the previous one.
    `srm_p` is the p-value of the observed arm sizes against the planned weights.
    """
    plan_df = read_table(spark, input_dir, "experiments").filter(all_not_null("salt"))
    users_df = read_table(spark, input_dir, "app_users").select(
        col("user_id").alias("unit_id")
    )
    daily_activity_df = load_experiment_activity(
        spark, input_dir, plan_df, ["clicks"], PRE_PERIOD_DAYS
    )
    unit_metrics_df = compute_unit_metrics(
        assign_arms(users_df, plan_df), plan_df, daily_activity_df, before=["clicks"]
    )
    units_df = _overwrite_experiments(
        apply_cuped(unit_metrics_df, "clicks", "pre_clicks"),
        f"{output_dir}/units",
        plan_df,
    )
    return _overwrite_experiments(
        _compute_results(units_df, plan_df), f"{output_dir}/results", plan_df
    )


def _compute_results(units_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    # Add a null-valued placeholder row per planned arm so that empty arms appear in the results with zero units.
    planned_arms_df = get_planned_arms(plan_df).drop("weight")
    tests_df = welch_test(
        units_df.unionByName(planned_arms_df, allowMissingColumns=True), ["adjusted"]
    )
    theta_df = units_df.groupBy("experiment").agg(F.max("theta").alias("theta"))
    srm_df = check_sample_ratio(units_df, plan_df).filter(col("arm") == CONTROL_ARM)
    srm_df = srm_df.select("experiment", col("p_value").alias("srm_p"))
    results_df = (
        tests_df.join(theta_df, "experiment", "left")
        .join(srm_df, "experiment", "left")
        .fillna({"theta": 0.0})
    )
    return results_df.select(
        "experiment", "arm", "n_a", "n_b", "theta", *WELCH_COLUMNS, "srm_p"
    )


def _overwrite_experiments(df: DataFrame, path: str, plan_df: DataFrame) -> DataFrame:
    """Overwrite the planned experiments' partitions and read them back, excluding experiments from earlier plans."""
    return lookup_join(
        overwrite_encoded_partitions(df, path, "experiment"),
        plan_df.select("experiment"),
        ["experiment"],
        "left_semi",
    )


def readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job in a new work directory and return the results."""
    return run(spark, data_dir, new_work_dir(spark, "readout"))
