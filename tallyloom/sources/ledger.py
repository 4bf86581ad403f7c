"""A persistent record of processed rows, used to drop duplicates no matter how late they arrive."""

from collections.abc import Container, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, unix_date

from tallyloom.sources.folders import list_names
from tallyloom.sources.reuse import checkpoint
from tallyloom.sources.schemas import to_struct_type
from tallyloom.sources.tables import create_empty_df


class Ledger:
    """A deduplication log that stores the `schema` columns of each new row, partitioned by the day of `date_col`.

    Streaming state would have to evict old rows or grow without bound. A ledger is stored in files, and each batch
    reads only the partitions it needs. Rows with equal `keys` must be exact duplicates with the same non-null date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        date_col: str,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(f"{schema}, batch bigint, day_number int")
        self.keys = list(keys)
        self.day_number = unix_date(to_date(date_col))

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the distinct rows that were not seen in any batch with a lower ID.

        A batch replayed after a restart returns the same rows. They are then recorded twice, which is harmless.
        """
        df = checkpoint(df.distinct())
        seen_df = self.read(self.days_of(df)).filter(col("batch") < batch_id)
        # Semi-join the stored side first so that Spark can broadcast a small batch instead of shuffling whole days.
        new_df = checkpoint(
            df.join(seen_df.join(df, self.keys, "left_semi"), self.keys, "left_anti")
        )
        entries_df = new_df.withColumns(
            {"batch": lit(batch_id).cast("bigint"), "day_number": self.day_number}
        )
        entries_df = entries_df.select(*self.schema.names).hint(
            "rebalance", "day_number"
        )
        entries_df.write.parquet(self.path, mode="append", partitionBy="day_number")
        return new_df.select(*df.columns)

    def read(self, epoch_days: Container[int]) -> DataFrame:
        """Read the entries for the given days since the Unix epoch, including their `batch` column."""
        partitions = [
            name
            for name in list_names(self.spark, self.path, "day_number=")
            if int(name.split("=")[1]) in epoch_days
        ]
        if not partitions:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in partitions))

    def days_of(self, df: DataFrame) -> set[int]:
        """Return the distinct dates in `df` as days since the Unix epoch."""
        return {day for (day,) in df.select(self.day_number).distinct().collect()}


def create_event_ledger(spark: SparkSession, path: str) -> Ledger:
    """Create a ledger of raw events partitioned by arrival date, which is the same for an event and its redeliveries."""
    return Ledger(spark, path, "event_id bigint", ["event_id"], "received_at")
