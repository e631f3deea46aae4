"""Consistency checks for rows that load successfully but conflict with the rest of the table."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.declarations import TRANSACTIONS
from tallyhouse.functions.payments import DONE, has_status
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

_CATEGORICAL_COLUMNS = ["currency_code", "country", "status", "transaction_type"]


def _normalize_label(text: Column) -> Column:
    """Lowercase text and strip accents, spaces and underscores.

    Leading zeros and a trailing '.0' are also removed from numeric codes.
    """

    @F.arrow_udf("string")
    def strip_accents(values: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_normalize(values, "NFD"), r"\pM", "")

    normalized = F.translate(strip_accents(F.lower(F.make_valid_utf8(text))), " _", "")
    return F.regexp_replace(normalized, r"\A0*(\d+)(?:\.0+)?\z", "$1")


def audit_spellings(transactions: DataFrame) -> DataFrame:
    """Find spelling variants of more common codes and labels, such as 'DONE', '430.0' or '8'.

    Strings are compared exactly everywhere else, so these rows are excluded from the metrics or
    grouped separately. Each variant is returned with the most frequent spelling and the row counts
    of both.
    """
    spellings = materialize(
        transactions.unpivot([], _CATEGORICAL_COLUMNS, "column_name", "spelling")
        .filter(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("plain", _normalize_label(F.col("spelling")))
    )
    most_frequent = spellings.groupBy("column_name", "plain").agg(
        F.max(F.struct("n_rows", "spelling")).alias("usual")
    )
    return (
        lookup_join(spellings, most_frequent, ["column_name", "plain"])
        .filter(F.col("spelling") != F.col("usual.spelling"))
        .select(
            "column_name",
            "spelling",
            "n_rows",
            F.col("usual.spelling").alias("usual_spelling"),
            F.col("usual.n_rows").alias("n_usual_rows"),
        )
    )


def audit_operation_conflicts(transactions: DataFrame) -> DataFrame:
    """Find operations with a conflicting sender, receiver or amount, or differing 'done' rows.

    The metrics count every distinct 'done' row, so these operations may be double-counted.
    A null does not conflict with other values, but it does make two 'done' rows distinct.
    """
    value_cols = [
        name for name in TRANSACTIONS.columns if name not in ("operation_id", "status")
    ]
    invariants = {
        "senders_differ": F.col("account_number_from"),
        "receivers_differ": F.col("account_number_to"),
        "amounts_differ": F.col("amount"),
        "done_twice": F.when(has_status(DONE), F.struct(*value_cols)),
    }
    conflict_flags = [
        (~F.min(expr).eqNullSafe(F.max(expr))).alias(name)
        for name, expr in invariants.items()
    ]
    return (
        transactions.filter(F.col("operation_id").isNotNull())
        .groupBy("operation_id")
        .agg(F.count("*").alias("n_rows"), *conflict_flags)
        .filter(F.greatest(*invariants))
    )
