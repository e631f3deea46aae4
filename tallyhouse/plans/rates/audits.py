"""Data quality checks for the exchange rate history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.declarations import BASE_CURRENCY, RATES
from tallyhouse.functions.csv_fields import is_finite
from tallyhouse.operators.validation import find_duplicate_keys
from tallyhouse.plans.payments import (
    CURRENCY_DAY_KEY,
    completed_payments_for_currency_days,
)


def find_duplicate_rate_keys(rates: DataFrame) -> DataFrame:
    """Find (currency pair, date) keys that violate the declared uniqueness constraint."""
    renames = {"n_values": "n_rates", "min_value": "min_rate", "max_value": "max_rate"}
    return find_duplicate_keys(
        rates, RATES.key, "currency_with_div"
    ).withColumnsRenamed(renames)


def audit_rate_keys(
    transactions: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY
) -> DataFrame:
    """Return ``find_duplicate_rate_keys`` with the number of payments overcounted for each key."""
    duplicates = find_duplicate_rate_keys(rates)
    with_date = duplicates.withColumn("transaction_date", F.col("date_update"))
    causes_overcount = (
        (F.col("n_rates") > 1)
        & (F.col("currency_code_with") == base)
        & (F.col("currency_code") != base)
    )
    payment_counts = (
        completed_payments_for_currency_days(
            transactions, with_date.filter(causes_overcount)
        )
        .groupBy(CURRENCY_DAY_KEY)
        .count()
    )
    n_overcounted = F.coalesce(F.when(causes_overcount, F.col("count")), F.lit(0))
    return with_date.join(payment_counts, CURRENCY_DAY_KEY, "left").select(
        *duplicates.columns, n_overcounted.alias("n_overcounted")
    )


def audit_rate_moves(
    rates: DataFrame, min_ratio: float = 0.8, max_ratio: float = 1.25
) -> DataFrame:
    """Compare each quote with the pair's previous positive quote and its same-day inverse quote.

    A quote is flagged as suspect if it is not positive, or if either ratio is outside ``min_ratio``
    to ``max_ratio``. If a pair has several quotes on one day, the highest finite one is used.
    """
    from_code = F.col("currency_code")
    to_code = F.col("currency_code_with")
    rate = F.col("rate")
    quotes = (
        rates.filter(is_finite(F.col("currency_with_div")))
        .groupBy(*RATES.key)
        .agg(F.max("currency_with_div").alias("rate"))
    )
    inverse_quotes = quotes.select(
        to_code.alias("currency_code"),
        from_code.alias("currency_code_with"),
        "date_update",
        rate.alias("opposite_rate"),
    )
    prior_days = (
        Window.partitionBy(from_code, to_code)
        .orderBy("date_update")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_quote = F.last(
        F.when(rate > 0, F.struct("date_update", "rate")), ignorenulls=True
    )
    with_ratios = (
        quotes.join(inverse_quotes, list(RATES.key), "left")
        .withColumn("previous", previous_quote.over(prior_days))
        .select(
            *RATES.key,
            rate,
            F.col("previous.date_update").alias("previous_date"),
            (rate / F.col("previous.rate")).alias("move_ratio"),
            (rate * F.col("opposite_rate")).alias("round_trip"),
        )
    )

    def is_out_of_range(ratio_col: str) -> Column:
        return F.coalesce(~F.col(ratio_col).between(min_ratio, max_ratio), F.lit(False))

    return with_ratios.withColumn(
        "is_suspect",
        (rate <= 0) | is_out_of_range("move_ratio") | is_out_of_range("round_trip"),
    )
