"""Variants of the daily metrics with alternative handling of exchange rates and reversals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.declarations import BASE_CURRENCY
from tallyhouse.functions.payments import REVERSED, all_not_null, has_status
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.metrics import daily
from tallyhouse.plans.payments import CURRENCY_DAY_KEY
from tallyhouse.plans.rates.quotes import daily_rates, with_latest_quote
from tallyhouse.sources.scratch import materialize


def metrics_with_forward_filled_rates(
    transactions: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY
) -> DataFrame:
    """Compute metrics with forward-filled rates, so weekends and rate gaps do not drop payments.

    ``rate_date`` is the date of the rate used. The base currency always has rate 1.
    """
    totals = with_latest_quote(
        daily.currency_day_totals(transactions), daily_rates(rates, base)
    )
    is_base = F.col("currency_code") == base
    rate = F.when(is_base, 1.0).otherwise(F.col("quote.rate"))
    day = F.col("transaction_date")
    rate_date = F.when(is_base, day).otherwise(F.col("quote.transaction_date"))
    return (
        totals.filter(rate.isNotNull())
        .withColumn("amount_total", F.col("amount_total") * rate)
        .select(
            *daily.metric_key(), *daily.metric_values(), rate_date.alias("rate_date")
        )
    )


def metrics_every_base(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute metrics with each quote currency as the base, in one pass over the payments."""
    from_code = F.col("currency_code")
    to_code = F.col("currency_code_with")
    day = F.col("date_update").alias("transaction_date")
    base_currencies = rates.select(to_code.alias("base_currency")).distinct()
    direct_rates = rates.filter(from_code != to_code).select(
        to_code.alias("base_currency"), from_code, day, "currency_with_div"
    )
    identity_rates = rates.select(
        from_code.alias("base_currency"),
        from_code,
        day,
        F.lit(1.0).alias("currency_with_div"),
    ).join(base_currencies, "base_currency", "left_semi")
    factors = daily.rate_factors(direct_rates.unionByName(identity_rates).distinct())
    totals = daily.currency_day_totals(transactions).join(factors, CURRENCY_DAY_KEY)
    return daily.apply_rate_factors(totals).select(
        "base_currency", *daily.metric_key(), *daily.metric_values()
    )


def metrics_net_of_reversals(
    transactions: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY
) -> DataFrame:
    """Compute daily totals in ``base``, split into subsequently reversed and net amounts.

    A reversed payment is attributed to its original payment date.
    """
    reversals = materialize(
        transactions.filter(has_status(REVERSED) & all_not_null("operation_id"))
        .groupBy("operation_id")
        .agg(F.max("transaction_dt").alias("reversed_at"))
    )
    is_reversed = F.coalesce(
        F.col("reversed_at") >= F.col("transaction_dt"), F.lit(False)
    )
    amount = F.col("amount").cast("double")
    totals = (
        lookup_join(
            daily.filter_convertible_payments(transactions),
            reversals,
            ["operation_id"],
            "left",
        )
        .groupBy(CURRENCY_DAY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_reversed).alias("n_reversed"),
            F.sum(F.when(is_reversed, amount)).alias("amount_reversed"),
            F.sum(F.when(~is_reversed, amount)).alias("amount_net"),
        )
    )
    counts = [
        (F.col(name) * F.col("n_rates")).alias(name)
        for name in ("n_rows", "n_reversed")
    ]
    amounts = [
        F.coalesce(F.col(name) * F.col("rate_sum"), F.lit(0.0)).alias(name)
        for name in ("amount_reversed", "amount_net")
    ]
    factors = daily.rate_factors(daily.effective_rates(rates, base))
    return totals.join(factors, CURRENCY_DAY_KEY).select(
        *daily.metric_key(), *counts, *amounts
    )
