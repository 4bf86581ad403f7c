"""Deterministic hash bucketing."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

from tallyloom.functions.values import ColumnOrName, as_column

NUM_BUCKETS = 10_000


def hash_bucket(
    salt: Column, unit: ColumnOrName, num_buckets: int = NUM_BUCKETS
) -> Column:
    """Return the first 8 hex digits of the MD5 of '<salt>:<unit>' modulo `num_buckets`, or null for a null unit.

    The bucket is independent of other rows, and any client can reproduce it.
    """
    digest = md5(concat(salt, lit(":"), as_column(unit).cast("string")))
    # Hex digits are single bytes, so slice the digest as binary to avoid Spark counting its characters.
    hex_prefix = substring(digest.cast("binary"), 1, 8).cast("string")
    return (conv(hex_prefix, 16, 10).cast("bigint") % num_buckets).cast("int")
