"""Strict parsing of CSV lines and field values.

Spark's CSV parser and casts accept unescaped quotes, padded numbers and partial timestamps. Loads
must reject such lines rather than coerce them, so text is validated by regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

# An RFC 4180 field. Possessive quantifiers ensure malformed input fails in linear time.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

# Accepted text format for each data type.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_PATTERNS_BY_TYPE = {
    LongType(): r"[+-]?\d++",
    DoubleType(): r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN + r" \d{2}:\d{2}:\d{2}(?:\.\d{1,6})?",
}


def matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Return null for invalid RFC 4180 or UTF-8."""
    return (
        F.when(~F.is_valid_utf8(line), None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(
            matches_fully(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
            F.regexp_extract_all(
                F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
            ),
        )
    )


def field_text(field: Column) -> Column:
    """Unquote a ``split_fields`` field without trimming. Return null if empty, quoted or not."""
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null unless it is strictly valid for that type."""
    if data_type == StringType():
        return text
    value = text.try_cast(data_type)
    is_valid = matches_fully(text, _PATTERNS_BY_TYPE[data_type])
    if data_type == DoubleType():
        is_valid &= is_finite(value)
    return F.when(is_valid, value)


def is_finite(number: Column) -> Column:
    """Return false for +/-infinity and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")
