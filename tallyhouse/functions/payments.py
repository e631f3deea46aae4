"""Business rules for transactions, defined as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUEUED = "queued"
PROCESSING = "processing"
BLOCKED = "blocked"
DONE = "done"
REVERSED = "reversed"

# Operation statuses, in the order used to break ties between events with the same timestamp.
STATUSES = (QUEUED, PROCESSING, BLOCKED, DONE, REVERSED)


def has_status(*statuses: str) -> Column:
    """Match any of ``statuses`` exactly: 'DONE' and 'done ' do not match 'done'."""
    return F.col("status").isin(*statuses)


def is_customer(account_col: str) -> Column:
    """Match customer accounts. Zero and negative account numbers are internal accounts."""
    return F.col(account_col) > 0


def is_completed() -> Column:
    """Match completed payments sent by customers, which are the rows included in the metrics."""
    return has_status(DONE) & is_customer("account_number_from")


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports Parquet pushdown."""
    predicate = F.lit(True)
    for column in columns:
        predicate &= F.col(column).isNotNull()
    return predicate


def transaction_day() -> Column:
    return F.col("transaction_dt").cast("date").alias("transaction_date")


def status_rank(status: Column) -> Column:
    """Return the 1-based position of ``status`` in ``STATUSES``, or 0 if it is unrecognized."""
    return F.array_position(F.lit(list(STATUSES)), status).cast("int")


def status_name(rank: Column) -> Column:
    """Return the status for ``rank``; the inverse of ``status_rank``."""
    return F.get(F.lit(list(STATUSES)), rank - 1)


def amount_in_base() -> Column:
    """Convert to the base currency. Despite its name, ``currency_with_div`` is a multiplier."""
    return (F.col("amount") * F.col("currency_with_div")).alias("amount_base")
