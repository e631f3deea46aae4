"""Insert-only merges: identify incoming rows that are not yet in the target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts as ``n_copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))


def filter_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing_df``.

    Incoming rows are not deduplicated. A key containing a null is always treated as new unless
    ``null_safe`` is set.
    """
    return lookup_join(
        incoming_df, existing_df.select(*keys).distinct(), keys, "left_anti", null_safe
    )


def flag_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    batch_col: str = "batch_no",
    null_safe: bool = False,
) -> DataFrame:
    """Deduplicate the incoming rows and add ``n_copies`` and ``is_new``.

    A row is new if its key is in neither ``existing_df`` nor a lower-numbered batch. This is
    equivalent to merging the batches sequentially, but takes a single pass. All rows for a new key
    in its first batch are flagged as new. A key containing a null is always treated as new unless
    ``null_safe`` is set. Every incoming row must have a batch number.
    """
    key_occurrences = incoming_df.select(*keys, batch_col).unionByName(
        existing_df.select(*keys), allowMissingColumns=True
    )
    # Most keys occur only in one batch or only in the table. Excluding them keeps the lookup small.
    conflicting_keys = (
        key_occurrences.groupBy(*keys)
        .agg(
            F.bool_or(F.col(batch_col).isNull()).alias("_is_stored"),
            F.min(batch_col).alias("_first"),
            F.max(batch_col).alias("_last"),
        )
        .filter(F.col("_first").isNotNull())
        .filter(F.col("_is_stored") | (F.col("_first") < F.col("_last")))
        .drop("_last")
    )
    is_first_insert = ~F.col("_is_stored") & (F.col(batch_col) == F.col("_first"))
    return lookup_join(
        deduplicate_with_counts(incoming_df), conflicting_keys, keys, "left", null_safe
    ).select(
        *incoming_df.columns,
        "n_copies",
        F.coalesce(is_first_insert, F.lit(True)).alias("is_new")
    )
