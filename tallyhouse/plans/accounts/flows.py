"""Money flows between accounts, without currency conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.payments import is_customer
from tallyhouse.functions.times import month_start
from tallyhouse.plans.payments import (
    CURRENCY_DAY_KEY,
    RECEIVER,
    SENDER,
    filter_customer_to_customer,
    completed_payments,
    distinct_done_transactions,
)

_REQUIRED_COLUMNS = ("currency_code", "amount", "transaction_dt")


def top_senders(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top senders by total amount per day and currency, with their share of turnover.

    Turnover is a separate aggregate rather than a second window, so that each task can limit its
    senders to ``top_n`` before the shuffle.
    """
    sender_totals = (
        completed_payments(transactions, *_REQUIRED_COLUMNS)
        .groupBy(*CURRENCY_DAY_KEY, SENDER)
        .agg(F.sum("amount").alias("amount_sum"), F.count("*").alias("n_rows"))
    )
    turnover = (
        completed_payments(transactions, *_REQUIRED_COLUMNS)
        .groupBy(CURRENCY_DAY_KEY)
        .agg(F.sum(F.col("amount").cast("double")).alias("turnover"))
    )
    rank_window = Window.partitionBy(CURRENCY_DAY_KEY).orderBy(
        F.desc("amount_sum"), SENDER
    )
    return (
        sender_totals.withColumn("sender_rank", F.row_number().over(rank_window))
        .filter(F.col("sender_rank") <= top_n)
        .join(turnover, CURRENCY_DAY_KEY)
        .select(
            "transaction_date",
            "currency_code",
            "sender_rank",
            SENDER,
            "amount_sum",
            "n_rows",
            F.try_divide("amount_sum", "turnover").alias("amount_share"),
        )
    )


def account_running_flows(transactions: DataFrame) -> DataFrame:
    """Compute daily inflow, outflow and cumulative net flow per customer and currency."""
    zero = F.lit(0).cast("long")
    legs = F.stack(F.lit(2), RECEIVER, "amount", zero, SENDER, zero, "amount")
    # The window runs after aggregation, on one row per day regardless of payment volume.
    running_window = Window.partitionBy("account_number", "currency_code").orderBy(
        "transaction_date"
    )
    return (
        distinct_done_transactions(transactions, *_REQUIRED_COLUMNS)
        .select(*CURRENCY_DAY_KEY, legs.alias("account_number", "paid_in", "paid_out"))
        .filter(is_customer("account_number"))
        .groupBy("account_number", *CURRENCY_DAY_KEY)
        .agg(F.sum("paid_in").alias("paid_in"), F.sum("paid_out").alias("paid_out"))
        .withColumn(
            "running_net",
            F.sum(F.col("paid_in") - F.col("paid_out")).over(running_window),
        )
    )


def bilateral_netting(transactions: DataFrame) -> DataFrame:
    """Compute the total in each direction and the net per month, currency and customer pair."""
    is_low_to_high = F.col(SENDER) < F.col(RECEIVER)
    low_to_high = F.sum(F.when(is_low_to_high, F.col("amount")).otherwise(0))
    high_to_low = F.sum(F.when(~is_low_to_high, F.col("amount")).otherwise(0))
    return (
        distinct_done_transactions(
            filter_customer_to_customer(transactions), *_REQUIRED_COLUMNS
        )
        .groupBy(
            month_start(F.col("transaction_date")).alias("month_start"),
            "currency_code",
            F.least(SENDER, RECEIVER).alias("account_low"),
            F.greatest(SENDER, RECEIVER).alias("account_high"),
        )
        .agg(
            low_to_high.alias("low_to_high"),
            high_to_low.alias("high_to_low"),
            (low_to_high - high_to_low).alias("net_amount"),
            F.count("*").alias("n_rows"),
        )
    )
