"""Query entry points for account reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.accounts import activity, flows, patterns
from tallyhouse.sources import dataset


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten senders by total amount per day and currency."""
    return flows.top_senders(dataset.transactions(spark, data_dir))


def account_running_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inflow, outflow and cumulative net flow per account and currency."""
    return flows.account_running_flows(dataset.transactions(spark, data_dir))


def bilateral_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly net amount for each pair of accounts."""
    return flows.bilateral_netting(dataset.transactions(spark, data_dir))


def rolling_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active senders per currency over rolling 1-, 7- and 28-day windows."""
    return activity.rolling_active_accounts(dataset.transactions(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention by week of first payment."""
    return activity.retention_cohorts(dataset.transactions(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments repeated under a different operation id within a minute."""
    return patterns.double_charges(dataset.transactions(spark, data_dir))


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's peak payment count in a one-hour sliding window."""
    return patterns.sender_velocity(dataset.transactions(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose amount is an outlier for their sender and currency."""
    return patterns.amount_outliers(dataset.transactions(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring payments and their next due dates."""
    return patterns.recurring_payments(dataset.transactions(spark, data_dir))
