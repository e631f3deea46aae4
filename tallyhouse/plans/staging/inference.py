"""Schema inference for landing files, used to detect upstream schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from tallyhouse.declarations import TRANSACTIONS
from tallyhouse.functions.csv_fields import matches_fully, strict_cast
from tallyhouse.operators.validation import split_lines

_TYPE_NAMES = {LongType(): "bigint", TimestampNTZType(): "timestamp"}


def build_type_checks(text: Column) -> dict[str, Column]:
    """Return predicates testing whether ``text`` parses as each type, narrowest type first."""
    return {
        "bigint": strict_cast(text, LongType()).isNotNull(),
        "double": matches_fully(text, r"[+-]?\d++(?:\.\d++)?"),
        "timestamp": strict_cast(text, TimestampNTZType()).isNotNull(),
    }


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each transaction file and column.

    Uses every line with the expected field count, without sampling. ``differs`` flags columns whose
    inferred type does not match the declared type, such as string codes that look numeric.
    """
    fields = TRANSACTIONS.file_fields
    raw_fields = F.when(
        F.col("has_all_fields"), F.array(*(field.name for field in fields))
    )
    values = split_lines(lines, TRANSACTIONS).select(
        "source_file", F.posexplode(raw_fields).alias("position", "text")
    )
    text = F.col("text")
    type_checks = build_type_checks(text)
    column_stats = values.groupBy("source_file", "position").agg(
        F.count(text).alias("n_values"),
        F.count_if(text.isNull()).alias("n_empty"),
        *(
            F.bool_and(text.isNull() | check).alias(name)
            for name, check in type_checks.items()
        ),
    )
    inferred_type = F.coalesce(
        F.when(F.col("n_values") == 0, "empty"),
        *(F.when(F.col(name), name) for name in type_checks),
        F.lit("string"),
    )
    column_names = F.lit([field.name for field in fields])
    declared_types = F.lit(
        [_TYPE_NAMES.get(field.data_type, "string") for field in fields]
    )
    return column_stats.select(
        "source_file",
        F.get(column_names, "position").alias("column_name"),
        inferred_type.alias("inferred_type"),
        "n_values",
        "n_empty",
        (~inferred_type.isin("empty", F.get(declared_types, "position"))).alias(
            "differs"
        ),
    )
