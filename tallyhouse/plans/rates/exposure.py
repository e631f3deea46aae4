"""Turnover exposure to missing, revised and fluctuating exchange rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.declarations import BASE_CURRENCY
from tallyhouse.functions.payments import transaction_day
from tallyhouse.functions.times import month_start
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.metrics.daily import filter_convertible_payments, quoted_days
from tallyhouse.plans.payments import (
    CURRENCY_DAY_KEY,
    SENDER,
    completed_payments,
    completed_payments_for_currency_days,
)
from tallyhouse.plans.rates.quotes import daily_rates, with_latest_quote
from tallyhouse.sources.scratch import materialize


def missing_rate_exposure(
    transactions: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY
) -> DataFrame:
    """Summarize completed payments excluded from metrics by a missing rate, per day and currency.

    ``last_quoted`` and ``has_inverse`` show whether an earlier or an inverse quote is available as
    a fallback.
    """
    days_with_rate = quoted_days(rates, base)
    with_date = transactions.withColumn("transaction_date", transaction_day())
    unmatched = (
        filter_convertible_payments(
            lookup_join(with_date, days_with_rate, CURRENCY_DAY_KEY, "left_anti")
        )
        .groupBy(CURRENCY_DAY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(SENDER).alias("n_senders"),
            F.sum("amount").alias("amount_sum"),
        )
    )
    days_with_inverse = (
        rates.filter(F.col("currency_code") == base)
        .select(
            F.col("currency_code_with").alias("currency_code"),
            F.col("date_update").alias("transaction_date"),
            F.lit(True).alias("has_inverse"),
        )
        .distinct()
    )
    return with_latest_quote(
        unmatched.join(days_with_inverse, CURRENCY_DAY_KEY, "left"), days_with_rate
    ).select(
        "transaction_date",
        "currency_code",
        "n_rows",
        "n_senders",
        "amount_sum",
        F.col("quote.transaction_date").alias("last_quoted"),
        F.col("has_inverse").isNotNull().alias("has_inverse"),
    )


def rate_correction_impact(
    transactions: DataFrame,
    rates: DataFrame,
    delivered_rates: DataFrame,
    base: str = BASE_CURRENCY,
) -> DataFrame:
    """Compute the change in each daily total if ``delivered_rates`` replaced the stored rates.

    The load is insert-only and ignores revisions. This reports their impact without applying them.
    """
    stored_rate = F.col("stored_rate")
    delivered_rate = F.col("delivered_rate")
    stored = daily_rates(rates, base).withColumnRenamed("rate", "stored_rate")
    delivered = daily_rates(delivered_rates, base).withColumnRenamed(
        "rate", "delivered_rate"
    )
    revised = materialize(
        stored.join(delivered, CURRENCY_DAY_KEY).filter(stored_rate != delivered_rate)
    )
    totals = (
        completed_payments_for_currency_days(transactions, revised)
        .groupBy(CURRENCY_DAY_KEY)
        .agg(F.count("*").alias("n_rows"), F.sum("amount").alias("amount_sum"))
    )
    amount_sum = F.coalesce("amount_sum", F.lit(0))
    return revised.join(totals, CURRENCY_DAY_KEY, "left").select(
        "currency_code",
        F.col("transaction_date").alias("date_update"),
        stored_rate,
        delivered_rate,
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        amount_sum.alias("amount_sum"),
        (amount_sum * (delivered_rate - stored_rate) + 0.0).alias("amount_change"),
    )


def revalue_at_month_end(
    transactions: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY
) -> DataFrame:
    """Value each foreign currency's monthly turnover at daily rates and at the closing rate."""
    foreign_transactions = transactions.filter(F.col("currency_code") != base)
    turnover = (
        completed_payments(foreign_transactions, "amount", "transaction_dt")
        .groupBy(CURRENCY_DAY_KEY)
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        daily_rates(rates, base)
        .join(turnover, CURRENCY_DAY_KEY, "left")
        .groupBy(
            month_start(F.col("transaction_date")).alias("month_start"), "currency_code"
        )
        .agg(
            F.sum("amount").alias("amount_sum"),
            F.sum(F.col("amount") * F.col("rate")).alias("at_daily_rates"),
            F.max("transaction_date").alias("closing_date"),
            F.max_by("rate", "transaction_date").alias("closing_rate"),
        )
        .filter(F.col("amount_sum").isNotNull())
        .withColumn("at_closing_rate", F.col("amount_sum") * F.col("closing_rate"))
    )
