"""Transaction filters shared by most plans."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.declarations import TRANSACTIONS
from tallyhouse.functions.payments import (
    DONE,
    all_not_null,
    has_status,
    is_customer,
    transaction_day,
)
from tallyhouse.functions.times import as_date
from tallyhouse.operators.joins import lookup_join

SENDER = "account_number_from"
RECEIVER = "account_number_to"
CURRENCY_DAY_KEY = ["currency_code", "transaction_date"]


def filter_date_range(
    transactions: DataFrame, start_date: date | str | None, end_date: date | str | None
) -> DataFrame:
    """Filter to rows from ``start_date`` to ``end_date`` inclusive; None means unbounded.

    Date-partitioned tables use partition pruning. Otherwise the range is pushed down to the scan
    as a timestamp filter.
    """
    is_date_partitioned = "transaction_date" in transactions.columns
    date_col = F.col("transaction_date") if is_date_partitioned else transaction_day()
    if start_date is not None:
        transactions = transactions.filter(date_col >= as_date(start_date))
    if end_date is not None:
        transactions = transactions.filter(date_col <= as_date(end_date))
    return transactions


def distinct_done_transactions(
    transactions: DataFrame, *required_cols: str
) -> DataFrame:
    """Return distinct 'done' rows with non-null ``required_cols``, adding ``transaction_date``.

    Deduplication hash-partitions on the whole row after a partial aggregation, so neither a
    high-volume account nor a heavily duplicated row causes skew.
    """
    dedup_cols = [column for column in TRANSACTIONS.columns if column != "status"]
    return (
        transactions.filter(has_status(DONE) & all_not_null(*required_cols))
        .select(dedup_cols)
        .distinct()
        .withColumn("status", F.lit(DONE))
        .select(*TRANSACTIONS.columns, transaction_day())
    )


def completed_payments(transactions: DataFrame, *required_cols: str) -> DataFrame:
    """Return the ``distinct_done_transactions`` whose sender is a customer."""
    return distinct_done_transactions(
        transactions.filter(is_customer(SENDER)), *required_cols
    )


def completed_payments_for_currency_days(
    transactions: DataFrame, currency_days: DataFrame
) -> DataFrame:
    """Return ``completed_payments`` for ``currency_days``, filtering before any shuffle."""
    with_date = transactions.withColumn("transaction_date", transaction_day())
    return completed_payments(
        lookup_join(
            with_date,
            currency_days.select(CURRENCY_DAY_KEY),
            CURRENCY_DAY_KEY,
            "left_semi",
        )
    )


def filter_customer_to_customer(transactions: DataFrame) -> DataFrame:
    """Filter to rows whose sender and receiver are two different customers."""
    return transactions.filter(
        is_customer(SENDER) & is_customer(RECEIVER) & (F.col(SENDER) != F.col(RECEIVER))
    )
