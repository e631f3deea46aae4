"""Exchange rate lookups shared by several reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.payments import CURRENCY_DAY_KEY


def daily_rates(rates: DataFrame, base: str) -> DataFrame:
    """Return the highest ``rate`` to ``base`` per foreign currency and ``transaction_date``."""
    return (
        rates.filter(
            (F.col("currency_code_with") == base) & (F.col("currency_code") != base)
        )
        .groupBy("currency_code", F.col("date_update").alias("transaction_date"))
        .agg(F.max("currency_with_div").alias("rate"))
    )


def with_latest_quote(currency_days: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join ``quotes``, adding the currency's latest row on or before each date as ``quote``.

    Both inputs have one row per currency and day, so the number of days bounds the size of each
    window partition.
    """
    timeline = currency_days.withColumn("_is_day", F.lit(True)).join(
        quotes.select(*CURRENCY_DAY_KEY, F.struct("*").alias("quote")),
        CURRENCY_DAY_KEY,
        "full",
    )
    window = Window.partitionBy("currency_code").orderBy("transaction_date")
    forward_filled = timeline.withColumn(
        "quote", F.last("quote", ignorenulls=True).over(window)
    )
    return forward_filled.filter("_is_day").drop("_is_day")
