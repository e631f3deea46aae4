"""Individual steps of the daily metrics pipeline, for tracing how a value is derived.

Each step takes ``(spark, data_dir)`` and uses the same expressions as the full pipeline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.declarations import BASE_CURRENCY, TRANSACTIONS
from tallyhouse.functions.payments import (
    DONE,
    amount_in_base,
    has_status,
    is_customer,
    transaction_day,
)
from tallyhouse.functions.times import report_day
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.metrics import daily, queries
from tallyhouse.plans.payments import CURRENCY_DAY_KEY, SENDER, filter_date_range
from tallyhouse.sources import dataset


def filter_positive_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions sent by a customer."""
    return dataset.transactions(spark, data_dir).filter(is_customer(SENDER))


def filter_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose status is exactly 'done'."""
    return dataset.transactions(spark, data_dir).filter(has_status(DONE))


def filter_report_day(
    spark: SparkSession, data_dir: str, run_date: str = queries.LAST_RUN
) -> DataFrame:
    """Return the transactions processed by the daily run on ``run_date``."""
    report_date = report_day(run_date)
    return filter_date_range(
        dataset.transactions(spark, data_dir), report_date, report_date
    )


def timestamp_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``transaction_date`` to each transaction."""
    return dataset.transactions(spark, data_dir).select("*", transaction_day())


def previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct transaction date as a run date with its report date, as ISO strings."""
    dates = (
        timestamp_to_day(spark, data_dir).select("transaction_date").dropna().distinct()
    )
    return dates.select(
        F.col("transaction_date").cast("string").alias("run_date"),
        F.date_sub("transaction_date", 1).cast("string").alias("report_date"),
    )


def join_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to all quotes for its currency and date."""
    quotes = dataset.rates(spark, data_dir).withColumnRenamed(
        "date_update", "transaction_date"
    )
    return lookup_join(timestamp_to_day(spark, data_dir), quotes, CURRENCY_DAY_KEY)


def filter_base_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ``join_daily_rate`` to rows in the base currency or quoted against it."""
    return join_daily_rate(spark, data_dir).filter(daily.converts_to(BASE_CURRENCY))


def project_effective_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to every distinct rate that converts it to the base currency."""
    effective_rates = daily.effective_rates(dataset.rates(spark, data_dir))
    with_rates = lookup_join(
        timestamp_to_day(spark, data_dir), effective_rates, CURRENCY_DAY_KEY
    )
    return with_rates.select(*TRANSACTIONS.columns, "currency_with_div")


def convert_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the base-currency amount to each ``project_effective_rate`` row, regardless of status."""
    return project_effective_rate(spark, data_dir).select("*", amount_in_base())


def distinct_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed payments with their conversion rates, deduplicated by row and rate."""
    return queries.convert_transactions(spark, data_dir).drop("amount_base")


def currency_day_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base-currency total per day and currency."""
    return _select_metric(spark, data_dir, "amount_total")


def currency_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count per day and currency."""
    return _select_metric(spark, data_dir, "cnt_transactions")


def currency_day_avg_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean payment count per sender for each day and currency."""
    return _select_metric(spark, data_dir, "avg_transactions_per_account")


def currency_day_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sender count per day and currency."""
    return _select_metric(spark, data_dir, "cnt_accounts_make_transactions")


def project_metrics_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics table columns by aggregating individually converted rows.

    The main pipeline converts after aggregating and must produce the same result.
    """
    converted = queries.convert_transactions(spark, data_dir).select(
        "*", transaction_day()
    )
    per_sender = daily.sender_totals(converted, CURRENCY_DAY_KEY, "amount_base")
    totals = daily.aggregate_sender_totals(per_sender, CURRENCY_DAY_KEY)
    return totals.select(*daily.metric_key(), *daily.metric_values())


def _select_metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return queries.global_metrics(spark, data_dir).select(
        "date_update", "currency_from", metric
    )
