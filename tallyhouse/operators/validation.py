"""Validation of raw lines and typed rows against a table spec.

Parquet does not enforce not-null, string length or unique key constraints, so they are checked here
during ingestion.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.declarations import TableSpec, Field
from tallyhouse.functions.csv_fields import field_text, split_fields, strict_cast
from tallyhouse.operators.merge import deduplicate_with_counts


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the table spec."""


class ValidationResult(NamedTuple):
    """The valid and invalid rows of a DataFrame. Each input row is in exactly one of the two."""

    passing: DataFrame
    failing: DataFrame


def _violations(fields: Sequence[Field]) -> list[Column]:
    """Return one column per constraint, null checks first: its name if violated, else null."""
    null_checks = [
        F.when(F.col(field.name).isNull(), f"null:{field.name}")
        for field in fields
        if field.required
    ]
    length_checks = [
        F.when(F.length(field.name) > field.max_length, f"too_long:{field.name}")
        for field in fields
        if field.max_length is not None
    ]
    return null_checks + length_checks


def require_schema(df: DataFrame, spec: TableSpec, extra: Sequence[str] = ()) -> None:
    """Raise if the column names or types differ from ``spec``, ignoring ``extra`` columns."""
    expected = sorted(field.simpleString() for field in spec.schema)
    actual = sorted(
        field.simpleString() for field in df.schema if field.name not in extra
    )
    if actual != expected:
        missing = [column for column in expected if column not in actual]
        unexpected = [column for column in actual if column not in expected]
        raise SchemaMismatchError(
            f"not rows of {spec.name}: missing {missing}, unexpected {unexpected}"
        )


def validate_rows(
    df: DataFrame, spec: TableSpec, extra: Sequence[str] = ()
) -> ValidationResult:
    """Split typed rows into valid and invalid rows according to the constraints in ``spec``.

    Invalid rows keep their values and gain ``reason`` (the first violation) and ``n_violations``.
    Columns listed in ``extra`` are passed through without validation.
    """
    require_schema(df, spec, extra)
    violations = _violations(spec.fields)
    reason = F.coalesce(*violations)
    n_violations = sum(violation.isNotNull().cast("int") for violation in violations)
    invalid_df = df.filter(reason.isNotNull())
    return ValidationResult(
        passing=df.filter(reason.isNull()),
        failing=invalid_df.withColumns(
            {"reason": reason, "n_violations": n_violations}
        ),
    )


def split_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Split ``raw_line`` into string columns by position and add ``has_all_fields``."""
    fields = spec.file_fields
    split_df = lines.withColumn("_fields", split_fields(F.col("raw_line")))
    raw_fields_df = split_df.select(
        *lines.columns,
        F.array_size("_fields").eqNullSafe(len(fields)).alias("has_all_fields"),
        *(
            F.get("_fields", index).alias(field.name)
            for index, field in enumerate(fields)
        ),
    )
    return raw_fields_df.withColumns(
        {field.name: field_text(F.col(field.name)) for field in fields}
    )


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse ``raw_line`` into typed columns and add ``reason``, which is null for valid lines.

    The reason is the first of 'malformed', 'null:<column>' and 'too_long:<column>' that applies.
    """
    non_string_fields = [
        field for field in spec.fields if field.data_type != StringType()
    ]
    typed_df = split_lines(lines, spec).withColumns(
        {
            f"_{field.name}": strict_cast(F.col(field.name), field.data_type)
            for field in non_string_fields
        }
    )
    is_malformed = ~F.col("has_all_fields")
    for field in non_string_fields:
        is_malformed |= F.col(field.name).isNotNull() & F.col(f"_{field.name}").isNull()
    reason = F.coalesce(
        F.when(is_malformed, "malformed"), *_violations(spec.file_fields)
    )
    parsed_cols = [
        F.col(f"_{field.name}" if field in non_string_fields else field.name).alias(
            field.name
        )
        for field in spec.fields
    ]
    # The generator blocks predicate pushdown. A pushed-down filter would re-parse each line
    # for every column it references.
    return typed_df.select(
        *lines.columns,
        F.inline(F.array(F.struct(*parsed_cols, reason.alias("reason")))),
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the keys that occur more than once, treating nulls as equal.

    The result includes ``n_rows``, ``n_values`` (the distinct count of ``value_col``, including
    null), ``min_value`` and ``max_value``.
    """
    return (
        deduplicate_with_counts(df.select(*keys, value_col))
        .groupBy(*keys)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count("*").alias("n_values"),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
        )
        .filter(F.col("n_rows") > 1)
    )
