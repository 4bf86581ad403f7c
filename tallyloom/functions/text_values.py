"""Strict parsing of typed values from text. Malformed values return null."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from tallyloom.functions.values import finite_or_null

# Accepted format for each type. Spark's built-in casts would also accept '12d', 'NaN' or '2024-3'.
_PATTERNS_BY_TYPE = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "boolean": r"true|false",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    "timestamp": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?",
}


def parse_value(text: Column, data_type: str) -> Column:
    """Parse the text as a string, bigint, finite double, boolean, valid date or valid UTC timestamp."""
    if data_type == "string":
        return text
    if data_type not in _PATTERNS_BY_TYPE:
        raise ValueError(
            f"a text field must be string, {', '.join(_PATTERNS_BY_TYPE)}, not {data_type}"
        )
    value = regexp_extract(text, rf"\A({_PATTERNS_BY_TYPE[data_type]})\z", 0).try_cast(
        data_type
    )
    return finite_or_null(value) if data_type == "double" else value
