"""Checkpointing and repartitioning helpers for intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.folders import get_shared_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions needed to use the whole cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition `df` by `keys` across all cores, before a step that explodes rows or is compute-heavy.

    By default, Spark sizes tasks by input bytes and would process a small input in a single task.
    """
    return df.repartition(get_shuffle_parallelism(df.sparkSession), *keys)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than there are cores, before expensive parsing.

    Larger inputs already use every core and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)
