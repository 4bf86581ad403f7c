"""Helpers for building test inputs and comparing results."""

import hashlib
import math
import os
import re
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tallyloom.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<struct<arm: string, weight: int>>": pa.list_(
        pa.struct({"arm": pa.string(), "weight": pa.int32()})
    ),
}


def at(text):
    """Parse an ISO 8601 string into a datetime. Naive values represent UTC."""
    return datetime.fromisoformat(text)


def hour(number):
    """Return the timestamp `number` hours after 00:00 on Monday, 2024-03-04."""
    return at("2024-03-04") + timedelta(hours=number)


def _to_arrow_table(schema, rows):
    fields = [field.split(" ", 1) for field in re.split(r", (?=\w+ )", schema)]
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
        for i, (name, data_type) in enumerate(fields)
    }
    return pa.table(columns)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, treating timestamps as UTC regardless of the local time zone."""
    return spark.createDataFrame(_to_arrow_table(schema, list(rows)), schema)


def append_table_file(data_dir, table, rows):
    """Append a Parquet file with a later modification time than existing files and return the table path."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_draft"
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS[table], rows), staging_path)
    os.utime(staging_path, (1.7e9 + file_index, 1.7e9 + file_index))
    staging_path.rename(table_dir / f"part-{file_index:04d}.parquet")
    return str(table_dir)


def write_tables(data_dir, **tables):
    """Write all input tables from tuples and return the data directory. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        append_table_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def _to_naive_arrow_table(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def to_pandas(result):
    """Convert a Spark DataFrame or Arrow table to pandas with timezone-naive UTC timestamps."""
    return _to_naive_arrow_table(result).to_pandas()


def _row_sort_key(row):
    non_float_values = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    return repr(non_float_values), [
        repr(round(value, 6) + 0.0 if isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted_rows(result):
    """Return the rows of a DataFrame, Arrow table or list of tuples as deterministically sorted tuples."""
    if not isinstance(result, list):
        result = zip(
            *(column.to_pylist() for column in _to_naive_arrow_table(result).columns)
        )
    return sorted(result, key=_row_sort_key)


def _close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that rows are equal, ignoring order and comparing floats within `tolerance`."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            _close(left, right, tolerance)
            for left, right in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, data_dir, sql):
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def load_finite_series(data_dir):
    """Return the distinct finite (bucket, value) points for each (metric, segment), sorted by time."""
    sql = "SELECT DISTINCT metric, segment, bucket, value FROM metric_points WHERE isfinite(value)"
    series = defaultdict(list)
    for metric, segment, bucket, value in sorted(
        collect_sorted_rows(run_sql(data_dir, sql))
    ):
        series[metric, segment].append((bucket, value))
    return series


def md5_bucket(salt, unit):
    """Compute a unit's MD5 hash bucket the same way a client would."""
    return int(hashlib.md5(f"{salt}:{unit}".encode()).hexdigest()[:8], 16) % 10_000


def compute_roc_auc(labels, scores):
    """Compute ROC AUC: the probability that a positive outranks a negative, counting ties as half."""
    labels = np.asarray(labels, dtype=bool)
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def list_parquet_files(directory):
    """Return the relative paths of all Parquet files under a directory."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
