"""JSON and CSV lines, parsed strictly against a declared schema.

A broken line never fails the job: it is marked `malformed` and all its fields are null. In a
well-formed line, a field that does not fit its type is null and leaves the others intact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructField, StructType

from tallyloom.functions.json_values import json_field, parse_json_object
from tallyloom.functions.text_values import parse_value
from tallyloom.sources.schemas import Schema, to_struct_type

TEXT_FORMATS = ("json", "csv")

# One RFC 4180 field, quoted or unquoted. Possessive quantifiers keep matching linear on very long lines.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'


def is_empty_or_header(line: Column, file_format: Column, schema: Schema) -> Column:
    """Return whether a line is empty or a CSV header."""
    header = ",".join(to_struct_type(schema).names)
    return (line == "") | ((file_format == "csv") & (line == header))


def parse_lines(
    lines_df: DataFrame, file_format: str, schema: Schema | None, line: str = "raw_line"
) -> DataFrame:
    """Parse each line into the schema's fields and a `malformed` flag. Drop empty lines and CSV headers."""
    if file_format not in TEXT_FORMATS:
        raise ValueError(f"unsupported file format {file_format!r}")
    if not schema:
        raise ValueError(f"reading {file_format} needs a declared schema")
    records = lines_df.filter(~is_empty_or_header(col(line), lit(file_format), schema))
    parse = _parse_json if file_format == "json" else _parse_csv
    return parse(records, col(line), to_struct_type(schema))


def _parse_json(records: DataFrame, line: Column, schema: StructType) -> DataFrame:
    def parse_field(field: StructField) -> Column:
        json_path = f'$["{field.name}"]'
        data_type = field.dataType.simpleString()
        if data_type in ("date", "timestamp"):
            return parse_value(json_field("_object", json_path, "string"), data_type)
        return json_field("_object", json_path, data_type)

    return records.withColumn("_object", parse_json_object(line)).select(
        *records.columns,
        col("_object").isNull().alias("malformed"),
        *(parse_field(field).alias(field.name) for field in schema),
    )


def _parse_csv(records: DataFrame, line: Column, schema: StructType) -> DataFrame:
    def parse_field(index: int, field: StructField) -> Column:
        unquoted = regexp_replace(col("_fields")[index], r'\A"|"\z|"(")', "$1")
        return parse_value(nullif(unquoted, lit("")), field.dataType.simpleString())

    terminated_line = concat(line, lit(","))
    is_well_formed = terminated_line.rlike(
        rf"\A(?:(?:{_CSV_FIELD_PATTERN}),){{{len(schema)}}}\z"
    )
    fields = when(
        is_well_formed,
        regexp_extract_all(terminated_line, lit(f"({_CSV_FIELD_PATTERN}),")),
    )
    return records.withColumn("_fields", fields).select(
        *records.columns,
        col("_fields").isNull().alias("malformed"),
        *(
            parse_field(index, field).alias(field.name)
            for index, field in enumerate(schema)
        ),
    )
