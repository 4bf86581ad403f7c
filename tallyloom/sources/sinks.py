"""Idempotent writers for plain Parquet tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, url_encode

from tallyloom.sources.reuse import repartition_by_keys
from tallyloom.sources.tables import read_or_empty


def replace_partitions(
    rows: DataFrame, path: str, partition_by: str, aggregated: bool = False
) -> DataFrame:
    """Overwrite only the partitions present in `rows`, then read back the full table.

    The write is idempotent, so an interrupted load can be rerun. Rows are rebalanced so that a small
    partition becomes one file and a large one is split across tasks. The partitions of an `aggregated`
    table are known to be small, so it is just repartitioned by key and written in parallel.
    """
    repartitioned_df = (
        repartition_by_keys(rows, partition_by)
        if aggregated
        else rows.hint("rebalance", partition_by)
    )
    writer = repartitioned_df.write.partitionBy(partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return read_or_empty(rows.sparkSession, path, rows.schema)


def overwrite_encoded_partitions(
    rows: DataFrame, path: str, partition_by: str
) -> DataFrame:
    """Like `replace_partitions`, but URL-encode a free-text column to get safe partition directory names."""
    encoded_col = f"{partition_by}_key"
    encoded_df = rows.withColumn(
        encoded_col, concat(lit("of-"), url_encode(partition_by))
    )
    return replace_partitions(encoded_df, path, encoded_col).drop(encoded_col)


def overwrite_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a single-partition table and read it back. Empty input truncates the table."""
    partition_path = f"{path}/snapshot=latest"
    rows.hint("rebalance").write.parquet(partition_path, mode="overwrite")
    return read_or_empty(rows.sparkSession, partition_path, rows.schema)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to its own partition, keyed by batch ID so that retries are idempotent."""
    writer = (
        rows.hint("rebalance")
        .withColumn("batch", lit(batch_id))
        .write.partitionBy("batch")
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
