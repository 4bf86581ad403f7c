"""Arm assignment, sample ratio mismatch (SRM) checks and exposure audits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tallyloom.functions.distributions import chi_square_p_value
from tallyloom.functions.hashing import NUM_BUCKETS, hash_bucket
from tallyloom.functions.values import all_not_null
from tallyloom.operators.joins import join_group_summary, can_broadcast, lookup_join

CONTROL_ARM = "a"

_EXPERIMENTS_PER_CHUNK = 100


def assign_arms(
    units: DataFrame, experiments: DataFrame, unit_col: str = "unit_id"
) -> DataFrame:
    """Assign each unit a hash `bucket` and an `arm` in every experiment that has a `salt`.

    Arms cover consecutive bucket ranges, in listed order and sized by weight. A null unit gets a null
    arm. If the experiment config is small enough, it is broadcast to avoid shuffling the units. Otherwise
    it is split into chunks, and the units are joined to each chunk.
    """
    salted = experiments.filter(all_not_null("salt"))
    upper_bounds = transform(
        "arms",
        lambda _arm, index: aggregate(
            F.slice("arms.weight", 1, index + 1),
            lit(0),
            lambda acc, weight: acc + weight,
        ),
    )
    config = struct(
        "experiment",
        "salt",
        col("arms.arm").alias("_arms"),
        upper_bounds.alias("_ends"),
    )
    if can_broadcast(salted):
        with_configs = units.withColumn(
            "_plan", salted.agg(collect_list(config)).scalar()
        )
    else:
        num_chunks = salted.count() // _EXPERIMENTS_PER_CHUNK + 1
        chunks = salted.groupBy(
            pmod(F.hash("experiment"), lit(num_chunks)).alias("_piece")
        )
        replicated = units.withColumn(
            "_piece", explode(sequence(lit(0), lit(num_chunks - 1)))
        )
        with_configs = join_group_summary(
            replicated, chunks.agg(collect_list(config).alias("_plan")), ["_piece"]
        )
    bucketed = with_configs.select(*units.columns, inline("_plan"))
    bucketed = bucketed.withColumn("bucket", hash_bucket(col("salt"), unit_col))
    arm_index = size(F.filter("_ends", lambda bound: bound <= col("bucket")))
    arm = when(col("bucket").isNotNull(), get("_arms", arm_index))
    return bucketed.select("experiment", *units.columns, "bucket", arm.alias("arm"))


def even_split_arm(salt: Column, unit_col: str) -> Column:
    """Return arm 'a' if the unit hashes to the lower half of the buckets, and 'b' otherwise."""
    return when(hash_bucket(salt, unit_col) < NUM_BUCKETS // 2, CONTROL_ARM).otherwise(
        "b"
    )


def get_exposed_units(exposures: DataFrame) -> DataFrame:
    """Return the arm and first exposure time of each non-null user exposed to only one arm of an experiment."""
    by_user = exposures.filter(all_not_null("user_id")).groupBy(
        "experiment", col("user_id").alias("unit_id")
    )
    user_arms = by_user.agg(
        F.min("arm").alias("arm"),
        F.max("arm").alias("_last"),
        F.min("exposed_at").alias("exposed_at"),
    )
    return user_arms.filter(col("arm") == col("_last")).drop("_last")


def get_first_exposures(exposures: DataFrame) -> DataFrame:
    """Return the arm and time of each non-null user's first exposure per experiment, ignoring later exposures."""
    by_user = exposures.filter(all_not_null("user_id")).groupBy(
        "experiment", col("user_id").alias("unit_id")
    )
    first_exposures = by_user.agg(
        F.min(struct("exposed_at", "exposure_id", "arm")).alias("first")
    )
    return first_exposures.select(
        "experiment", "unit_id", "first.arm", "first.exposed_at"
    )


def get_planned_arms(experiments: DataFrame) -> DataFrame:
    """Return one row per configured `experiment` and `arm`, with its `weight` out of 10,000."""
    return experiments.select("experiment", inline("arms"))


def compute_arm_sizes(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Count the `observed` units in each configured arm, for experiments that have units.

    Empty arms count as 0, units in unconfigured arms are excluded, and `total` is the experiment's unit count.
    """
    sizes = units.groupBy("experiment", "arm").agg(count("*").alias("observed"))
    arms = (
        get_planned_arms(experiments)
        .join(sizes, ["experiment", "arm"], "left")
        .fillna(0)
    )
    total = F.sum("observed").over(Window.partitionBy("experiment"))
    return arms.withColumn("total", total).filter(col("total") > 0)


def check_sample_ratio(
    units: DataFrame, experiments: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Run a chi-square test of each experiment's arm sizes against its weights, reported on every arm's row."""
    experiment_window = Window.partitionBy("experiment")
    expected = col("total") * col("weight") / NUM_BUCKETS
    results = compute_arm_sizes(units, experiments).select(
        "experiment",
        "arm",
        "observed",
        expected.alias("expected"),
        F.sum((col("observed") - expected) ** 2 / expected)
        .over(experiment_window)
        .alias("statistic"),
        (count("*").over(experiment_window) - 1).cast("int").alias("df"),
    )
    results = results.withColumn(
        "p_value", chi_square_p_value(col("statistic"), col("df"))
    )
    return results.withColumn("mismatch", col("p_value") < alpha)


def audit_exposures(
    exposures: DataFrame, experiments: DataFrame, users: DataFrame
) -> DataFrame:
    """Count data quality issues in the deduplicated exposures, for each experiment they reference.

    The counts of rows with an unconfigured arm or outside the experiment period are null if the
    experiment itself is not `listed` in `experiments`.
    """
    configs = experiments.select(
        "experiment", "starts_at", "ends_at", col("arms.arm").alias("listed_arms")
    )
    joined = lookup_join(exposures.distinct(), configs, ["experiment"])
    is_outside_period = (col("exposed_at") < col("starts_at")) | (
        col("exposed_at") >= col("ends_at")
    )
    per_user = joined.groupBy(
        "experiment", col("starts_at").isNotNull().alias("listed"), "user_id"
    ).agg(
        count("*").alias("rows"),
        (F.min("arm") != F.max("arm")).alias("mixed"),
        count_if(~array_contains("listed_arms", col("arm"))).alias("unlisted"),
        count_if(is_outside_period).alias("outside"),
    )
    per_user = per_user.join(
        users.select("user_id", lit(True).alias("registered")), "user_id", "left"
    )
    has_user_id = col("user_id").isNotNull()
    is_listed = col("listed")
    return per_user.groupBy("experiment", "listed").agg(
        F.sum("rows").alias("exposure_rows"),
        F.sum(when(has_user_id, 0).otherwise(col("rows"))).alias("anonymous_rows"),
        count_if(has_user_id).alias("users"),
        count_if(has_user_id & col("mixed")).alias("mixed_users"),
        count_if(has_user_id & col("registered").isNull()).alias("unknown_users"),
        when(is_listed, F.sum("unlisted")).alias("unlisted_arm_rows"),
        when(is_listed, F.sum("outside")).alias("outside_rows"),
    )
