"""Streaming experiment enrolment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, try_divide, when

from tallyloom.functions.hashing import NUM_BUCKETS
from tallyloom.functions.measures import rollup_aggs
from tallyloom.functions.values import all_not_null
from tallyloom.operators.experiments.assignment import get_planned_arms
from tallyloom.operators.joins import lookup_join
from tallyloom.sources.folders import new_work_dir
from tallyloom.sources.keyed import KeyedTable
from tallyloom.sources.reuse import checkpoint
from tallyloom.sources.sinks import overwrite_encoded_partitions
from tallyloom.sources.tables import read_or_empty, read_table
from tallyloom.streaming.files import (
    AVAILABLE_NOW,
    Pace,
    create_foreach_batch_sink,
    run_writers,
    stream_table,
)

_ENROLMENT_KEYS = ("experiment", "user_id")
_ENROLMENT_SCHEMA = "experiment string, user_id bigint, exposed_at timestamp, exposure_id bigint, arm string, switched boolean"
_ARM_KEYS = ["experiment", "arm"]
_COUNTS_SCHEMA = "experiment string, arm string, users bigint, switched_users bigint"
_ARMS_SCHEMA = f"{_COUNTS_SCHEMA}, share double, planned_share double"


def run_enrolment(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert each micro-batch of exposures into the keyed table `enrolment`, and refresh the arm sizes in `arms`.

    A user is enrolled in the first planned arm they were exposed to, and is flagged as switched if also exposed to
    another. `arm_counts` is updated incrementally by subtracting the affected users' previous enrolments and adding
    their updated ones. It is committed first, so a batch replayed after a failure is not double-counted.
    """
    planned_arms = get_planned_arms(read_table(spark, input_dir, "experiments"))
    enrolment_table = KeyedTable(
        spark,
        f"{output_dir}/enrolment",
        _ENROLMENT_SCHEMA,
        _ENROLMENT_KEYS,
        _get_first_exposures,
    )
    counts_table = KeyedTable(
        spark, f"{output_dir}/arm_counts", _COUNTS_SCHEMA, _ARM_KEYS, _sum_counts_by_arm
    )

    def upsert_enrolments(exposures: DataFrame, batch_id: int) -> None:
        valid_exposures = lookup_join(
            exposures.filter(all_not_null("user_id")),
            planned_arms,
            _ARM_KEYS,
            "left_semi",
        )
        first_exposures = checkpoint(
            _get_first_exposures(valid_exposures.withColumn("switched", lit(False)))
        )
        previous = checkpoint(enrolment_table.rows_for(first_exposures))
        updated = _get_first_exposures(previous.unionByName(first_exposures))
        counts_table.merge(
            _to_count_deltas(updated, 1).union(_to_count_deltas(previous, -1)), batch_id
        )
        enrolment_table.merge(first_exposures, batch_id)
        overwrite_encoded_partitions(
            _compare_to_planned_shares(counts_table.read(), planned_arms),
            f"{output_dir}/arms",
            "experiment",
        )

    exposures_stream = stream_table(spark, input_dir, "exposures", pace)
    run_writers(
        [
            create_foreach_batch_sink(
                exposures_stream, output_dir, "enrolment", upsert_enrolments
            )
        ],
        pace,
    )
    return read_or_empty(spark, f"{output_dir}/arms", _ARMS_SCHEMA)


def _to_count_deltas(enrolments: DataFrame, sign: int) -> DataFrame:
    delta = lit(sign).cast("bigint")
    return enrolments.select(
        *_ARM_KEYS,
        delta.alias("users"),
        when(col("switched"), delta).otherwise(0).alias("switched_users"),
    )


def _sum_counts_by_arm(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_ARM_KEYS).agg(*rollup_aggs("users", "switched_users"))


def _compare_to_planned_shares(counts: DataFrame, planned_arms: DataFrame) -> DataFrame:
    share = try_divide("users", F.sum("users").over(Window.partitionBy("experiment")))
    arms = planned_arms.join(counts, _ARM_KEYS, "left").fillna(0)
    arms = arms.withColumns(
        {"share": share, "planned_share": col("weight") / NUM_BUCKETS}
    )
    return arms.filter(all_not_null("share")).drop("weight")


def _get_first_exposures(rows: DataFrame) -> DataFrame:
    enrolments = rows.groupBy(*_ENROLMENT_KEYS).agg(
        F.min(struct("exposed_at", "exposure_id", "arm")).alias("first"),
        (bool_or("switched") | (F.min("arm") != F.max("arm"))).alias("switched"),
    )
    return enrolments.select(*_ENROLMENT_KEYS, "first.*", "switched")


def live_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `run_enrolment` on all available input in a new work directory and return the arm sizes."""
    return run_enrolment(spark, data_dir, new_work_dir(spark, "live-enrolment"))
