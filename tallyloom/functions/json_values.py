"""Strict JSON parsing and field extraction. Type mismatches return null instead of being coerced."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallyloom.functions.values import ColumnOrName, as_column, finite_or_null

# Maps Spark variant type names to JSON types. Any type not listed is a number.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is the second element only
    if the object spans the entire text.
    """
    text = as_column(text)
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_single_object = (
        try_variant_get(wrapped, "$[1]", "bigint") == sentinel
    ) & text.rlike(r"\A\s*\{")
    # Select by index rather than with a conditional, so Spark can reuse one parse for the check and the value.
    return get(
        array(try_variant_get(wrapped, "$[0]", "variant")), when(is_single_object, 0)
    )


def variant_kind(value: Column) -> Column:
    """Return the top-level Spark type name of a variant, without nested types."""
    return substring_index(schema_of_variant(value), "<", 1)


def json_type(kind: Column) -> Column:
    """Map a `variant_kind` to 'string', 'number', 'boolean', 'null', 'array' or 'object', preserving nulls."""
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    return when(
        kind.isNotNull(), coalesce(try_element_at(type_map, kind), lit("number"))
    )


def json_field(variant: ColumnOrName, path: str, data_type: str) -> Column:
    """Extract the value at a JSON path of a variant, or null if its JSON type does not match `data_type`.

    A bigint must be an integer literal that fits in 64 bits, a double must be a finite number, and a
    string or boolean must have exactly that JSON type.
    """
    actual_type = schema_of_variant(try_variant_get(variant, path, "variant"))
    value = try_variant_get(variant, path, data_type)
    if data_type == "double":
        return when(~actual_type.isin("STRING", "BOOLEAN"), finite_or_null(value))
    if data_type in ("bigint", "string", "boolean"):
        return when(actual_type == data_type.upper(), value)
    raise ValueError(
        f"JSON field {path} must be bigint, double, string or boolean, not {data_type}"
    )
