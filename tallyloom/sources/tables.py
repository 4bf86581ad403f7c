"""Batch readers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom.functions.times import TimeLike, in_time_range
from tallyloom.session import configure_session
from tallyloom.sources.folders import exists
from tallyloom.sources.schemas import TABLE_SCHEMAS, Schema, to_struct_type
from tallyloom.sources.text import parse_lines


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read Parquet data with columns in schema order. Timestamps without a time zone are read as UTC."""
    df = configure_session(spark).read.schema(schema).parquet(path)
    return df.select(*to_struct_type(schema).names)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    )
    return spark.range(0).select(*columns).limit(0)


def read_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if it has not been written yet."""
    return (
        read_parquet(spark, path, schema)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table using its schema from `TABLE_SCHEMAS`."""
    return read_parquet(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def extract(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: Schema | None = None,
    columns: Sequence[str] = ("*",),
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """Read `columns` from Parquet, JSON Lines or CSV files, filtered to `time_col` in [start, end).

    Text formats require a schema and add a `malformed` column. Malformed lines have a null timestamp,
    so they are returned only when no time range is given.
    """
    configure_session(spark)
    if file_format != "parquet":
        df = parse_lines(
            spark.read.text(path).withColumnRenamed("value", "raw_line"),
            file_format,
            schema,
        )
        df = df.drop("raw_line")
    elif schema is None:
        df = spark.read.parquet(path)
    else:
        df = read_parquet(spark, path, schema)
    if start is not None or end is not None:
        df = df.filter(in_time_range(time_col, start, end))
    return df.select(*columns)
