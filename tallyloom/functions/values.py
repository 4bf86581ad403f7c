"""Helpers for normalizing labels, numbers and monetary amounts."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, trim, when

ColumnOrName = Column | str

MONEY_TYPE = "decimal(18,2)"
UNKNOWN = "unknown"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return reduce(and_, (as_column(column).isNotNull() for column in columns))


def normalize_label(label: ColumnOrName) -> Column:
    """Lowercase the label and trim leading and trailing spaces."""
    return lower(trim(label))


def or_unknown(label: ColumnOrName) -> Column:
    """Replace a null label with 'unknown'."""
    return coalesce(label, lit(UNKNOWN))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), as_column(number))


def to_money(number: ColumnOrName) -> Column:
    """Round a number half-up to cents, returning null if it is not finite or overflows `MONEY_TYPE`."""
    return as_column(number).try_cast(MONEY_TYPE)


def sum_money(amount: ColumnOrName) -> Column:
    """Return an aggregate for the exact sum of monetary amounts, defaulting to 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TYPE)
