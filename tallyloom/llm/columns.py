"""Column expressions for text processing that run natively in the JVM."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from tallyloom.functions.values import ColumnOrName

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def passthrough_columns(
    df: DataFrame, keep: Sequence[str] | None, added_columns: Sequence[str]
) -> list[str]:
    """Return the columns in `keep` (all if None), excluding any that the operator replaces with `added_columns`."""
    replaced = {name.lower() for name in added_columns}
    return [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in replaced
    ]


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: ColumnOrName, separators: str = WHITESPACE_CHARS) -> Column:
    """Split text into non-empty words on `separators`, the body of a regex character class."""
    return array_remove(split(or_empty(text), f"[{separators}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    An expression referenced directly inside a higher-order array function would be re-evaluated for each element.
    """
    return transform(array(value), lambda x: body(x))[0]


def document_key() -> Column:
    """Build a composite key from `doc_id` and a hash of `text`, since IDs may be null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def hash_fraction(*cols: ColumnOrName) -> Column:
    """Hash the columns to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)
