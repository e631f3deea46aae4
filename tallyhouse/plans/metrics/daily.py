"""Convert completed payments to the base currency and aggregate them by day and currency.

A payment is counted once per distinct same-day rate from its currency to the base, and is excluded
if there is none. Rates depend only on currency and day, so payments are aggregated in their
original currency first and joined to the rates afterwards, when few rows remain.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.declarations import BASE_CURRENCY, TRANSACTIONS
from tallyhouse.functions.payments import amount_in_base
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.payments import (
    CURRENCY_DAY_KEY,
    SENDER,
    completed_payments,
    filter_date_range,
)


def converts_to(base: str) -> Column:
    """Return a predicate for quotes usable for conversion: those to or from ``base``."""
    return (F.col("currency_code") == base) | (F.col("currency_code_with") == base)


def effective_rate(base: str) -> Column:
    """Return the rate of a quote matching ``converts_to``, using 1 for the base currency."""
    is_base = F.col("currency_code") == base
    return (
        F.when(is_base, 1.0)
        .otherwise(F.col("currency_with_div"))
        .alias("currency_with_div")
    )


def effective_rates(rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Return the distinct rates to ``base`` by ``currency_code`` and ``transaction_date``.

    Missing quotes do not fall back to an inverse, cross or earlier rate. Even the base currency
    has a rate only on days when it has a quote of its own.
    """
    day = F.col("date_update").alias("transaction_date")
    usable_rates = rates.filter(converts_to(base))
    return usable_rates.select("currency_code", day, effective_rate(base)).distinct()


def quoted_days(rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Return the distinct (currency, day) pairs that have an effective rate."""
    return effective_rates(rates, base).select(CURRENCY_DAY_KEY).distinct()


def rate_factors(rates: DataFrame) -> DataFrame:
    """Aggregate effective rates to their sum and count per currency and day."""
    keys = [column for column in rates.columns if column != "currency_with_div"]
    return rates.groupBy(keys).agg(
        F.sum("currency_with_div").alias("rate_sum"), F.count("*").alias("n_rates")
    )


def filter_convertible_payments(transactions: DataFrame) -> DataFrame:
    """Return completed payments with the non-null currency and timestamp a rate lookup needs."""
    return completed_payments(transactions, "currency_code", "transaction_dt")


def convert_transactions(
    transactions: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY
) -> DataFrame:
    """Return the completed payments underlying the metrics, with their rate and ``amount_base``."""
    converted = lookup_join(
        filter_convertible_payments(transactions),
        effective_rates(rates, base),
        CURRENCY_DAY_KEY,
    )
    return converted.select(
        *TRANSACTIONS.columns, "currency_with_div", amount_in_base()
    )


def sender_totals(
    payments: DataFrame, keys: Sequence[str], amount_col: str = "amount"
) -> DataFrame:
    """Sum amounts and count non-null operation ids per ``keys`` and sender.

    Amounts are summed as doubles, which is exact up to 2**53 and avoids overflow beyond that.
    """
    return payments.groupBy(*keys, SENDER).agg(
        F.sum(F.col(amount_col).cast("double")).alias("amount_total"),
        F.count("operation_id").alias("cnt_transactions"),
    )


def total_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up ``sender_totals`` rows."""
    return [F.sum(name).alias(name) for name in ("amount_total", "cnt_transactions")]


def aggregate_sender_totals(per_sender: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum totals and count senders by ``keys``. Expects one row per ``keys`` and sender."""
    n_senders = F.count("*").alias("cnt_accounts_make_transactions")
    return per_sender.groupBy(*keys).agg(*total_aggregates(), n_senders)


def currency_day_totals(transactions: DataFrame) -> DataFrame:
    """Compute the unconverted total, completed payments and sender count per currency and day."""
    return aggregate_sender_totals(
        sender_totals(filter_convertible_payments(transactions), CURRENCY_DAY_KEY),
        CURRENCY_DAY_KEY,
    )


def apply_rate_factors(totals_with_factors: DataFrame) -> DataFrame:
    """Convert totals that have been joined with their ``rate_factors``."""
    return totals_with_factors.withColumns(
        {
            # Adding zero normalizes -0.0 (a refund at a zero rate) to 0.0.
            "amount_total": F.col("amount_total") * F.col("rate_sum") + 0.0,
            "cnt_transactions": F.col("cnt_transactions") * F.col("n_rates"),
        }
    )


def metric_key() -> list[Column]:
    """Return the day and currency columns, aliased to match the metrics table."""
    return [
        F.col("transaction_date").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
    ]


def metric_values() -> list[Column]:
    """Return the four metric columns in table order, from ``aggregate_sender_totals`` output."""
    n_transactions = F.col("cnt_transactions")
    n_senders = F.col("cnt_accounts_make_transactions")
    return [
        F.col("amount_total"),
        n_transactions,
        (n_transactions / n_senders).alias("avg_transactions_per_account"),
        n_senders,
    ]


def totals_to_metrics(totals: DataFrame, rates: DataFrame, base: str) -> DataFrame:
    """Build metrics table rows from unconverted totals per currency and day."""
    factors = rate_factors(effective_rates(rates, base))
    return apply_rate_factors(totals.join(factors, CURRENCY_DAY_KEY)).select(
        *metric_key(), *metric_values()
    )


def account_day_totals(
    transactions: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY
) -> DataFrame:
    """Compute the total in ``base`` and the payment count per currency, day and sender."""
    totals = sender_totals(filter_convertible_payments(transactions), CURRENCY_DAY_KEY)
    factors = rate_factors(effective_rates(rates, base))
    converted = apply_rate_factors(lookup_join(totals, factors, CURRENCY_DAY_KEY))
    n_transactions = F.col("cnt_transactions").alias("cnt_transactions_per_acc")
    return converted.select(*CURRENCY_DAY_KEY, SENDER, "amount_total", n_transactions)


def global_metrics(
    transactions: DataFrame,
    rates: DataFrame,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
    base: str = BASE_CURRENCY,
) -> DataFrame:
    """Compute the metrics for each day and currency.

    These are the total in ``base``, payment count, average payments per sender and sender count.
    Values are not rounded, and totals are net of refunds. Rows with a null operation id are
    excluded from the payment count but still contribute to the total and the sender count.
    """
    return totals_to_metrics(
        currency_day_totals(filter_date_range(transactions, first_day, last_day)),
        rates,
        base,
    )
