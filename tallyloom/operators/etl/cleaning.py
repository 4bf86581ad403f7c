"""Normalization of raw rows and validation into valid and rejected rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, col, lit, nullif, to_date, when

from tallyloom.functions.json_values import json_field, parse_json_object
from tallyloom.functions.values import normalize_label
from tallyloom.operators.joins import join_group_summary


def normalize(
    df: DataFrame,
    casts: Mapping[str, str] | None = None,
    labels: Sequence[str] = (),
    properties: Mapping[str, tuple[str, str]] | None = None,
    time_col: str = "ts",
    props_col: str = "props",
) -> DataFrame:
    """Cast columns, normalize labels, derive `day` and extract JSON properties. No rows are dropped.

    `casts` maps columns to types, and `properties` maps new columns to a JSON path in `props_col` and a
    type. Blank labels and values that cannot be cast become null.
    """
    cast_cols = {
        name: col(name).try_cast(data_type) for name, data_type in (casts or {}).items()
    }
    label_cols = {name: nullif(normalize_label(name), lit("")) for name in labels}
    property_cols = {
        name: json_field("_props", *field_spec)
        for name, field_spec in (properties or {}).items()
    }
    df = df.withColumns(cast_cols | label_cols).withColumn("day", to_date(time_col))
    if not property_cols:
        return df
    return (
        df.withColumn("_props", parse_json_object(props_col))
        .withColumns(property_cols)
        .drop("_props")
    )


@dataclass(frozen=True)
class ValidationResult:
    """The result of `validate`. `checked` holds every input row with `is_valid` and `failed_rules`."""

    checked: DataFrame

    @property
    def valid(self) -> DataFrame:
        """The rows that pass every rule, with the input columns."""
        return self.checked.filter("is_valid").drop("is_valid", "failed_rules")

    @property
    def rejected(self) -> DataFrame:
        """The rows that fail at least one rule, with the input columns and `failed_rules`."""
        return self.checked.filter("NOT is_valid").drop("is_valid")


def validate(
    df: DataFrame,
    rules: Mapping[str, Column],
    foreign_keys: Mapping[str, DataFrame] | None = None,
) -> ValidationResult:
    """Validate each row against named rules, listing its failed rules alphabetically.

    A rule passes only if it evaluates to true, so a null result is a failure. Each foreign key is a
    reference table of allowed values whose column names match those in `df`.
    """
    conditions, joined = dict(rules), df
    for index, (name, reference) in enumerate((foreign_keys or {}).items()):
        match_col = f"_found_{index}"
        joined = join_group_summary(
            joined,
            reference.distinct().withColumn(match_col, lit(True)),
            reference.columns,
            "left",
        )
        conditions[name] = col(match_col)
    is_valid = reduce(and_, conditions.values(), lit(True)).eqNullSafe(True)
    rule_results = array(
        *(when(conditions[name], "").otherwise(name) for name in sorted(conditions))
    )
    failed_rules = array_remove(rule_results.cast("array<string>"), "")
    return ValidationResult(
        joined.select(
            *df.columns, is_valid.alias("is_valid"), failed_rules.alias("failed_rules")
        )
    )
