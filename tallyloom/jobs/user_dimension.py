"""Maintain the user dimension table by upserting from the profile change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom.operators.etl.merging import get_latest_per_key
from tallyloom.sources.folders import new_work_dir
from tallyloom.sources.keyed import KeyedTable
from tallyloom.sources.schemas import TABLE_SCHEMAS
from tallyloom.sources.tables import read_parquet, table_path


def run(
    spark: SparkSession, users_path: str, updates_path: str, output_dir: str
) -> DataFrame:
    """Upsert a change feed into the user dimension, seeding it from `users_path` on the first run.

    Writes the keyed table `users`. The merge is idempotent and does not depend on update order or batching.
    """
    table = open_dimension(
        read_parquet(spark, users_path, TABLE_SCHEMAS["app_users"]), output_dir
    )
    table.merge(read_parquet(spark, updates_path, TABLE_SCHEMAS["user_updates"]))
    return table.read()


def open_dimension(initial_profiles: DataFrame, output_dir: str) -> KeyedTable:
    """Open the user dimension table, seeding it with `initial_profiles` if not already seeded."""
    schema = f"{TABLE_SCHEMAS['app_users']}, update_id bigint"
    table = KeyedTable(
        initial_profiles.sparkSession,
        f"{output_dir}/users",
        schema,
        ["user_id"],
        _get_latest_profiles,
    )
    table.merge(
        initial_profiles.withColumn("update_id", lit(None).cast("bigint")), batch=0
    )
    return table


def _get_latest_profiles(profiles: DataFrame) -> DataFrame:
    # Seed rows have a null update_id, so any update with the same revision takes precedence.
    return get_latest_per_key(profiles, ["user_id"], ["revision", "update_id"])


def upserted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job in a new work directory and return the latest profile for each user."""
    users_path = table_path(data_dir, "app_users")
    updates_path = table_path(data_dir, "user_updates")
    return run(spark, users_path, updates_path, new_work_dir(spark, "user-dimension"))
