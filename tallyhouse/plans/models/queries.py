"""Queries that train and apply the models on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.models import anomalies, blocking, churn, forecast, segments
from tallyhouse.sources import dataset

# Default start dates of the holdout periods, which are excluded from training.
CUTOFF = "2022-10-24"
FORECAST_FROM = "2022-10-31"


def forecast_daily_counts(
    spark: SparkSession, data_dir: str, start_date: str = FORECAST_FROM
) -> DataFrame:
    """Forecast one week of daily payment counts per currency."""
    return forecast.forecast_daily_counts(
        dataset.transactions(spark, data_dir), start_date
    )


def predict_blocked_payments(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the probability that each payment on or after ``cutoff`` is blocked."""
    return blocking.predict_blocked_payments(
        dataset.transactions(spark, data_dir), cutoff
    )


def predict_account_churn(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict each sender's probability of making no payments for two weeks from ``cutoff``."""
    return churn.predict_account_churn(dataset.transactions(spark, data_dir), cutoff)


def segment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into five segments."""
    return segments.segment_accounts(dataset.transactions(spark, data_dir))


def score_unusual_account_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all account-days by their deviation from the sender's baseline."""
    account_days = anomalies.aggregate_account_days(*dataset.staged(spark, data_dir))
    return anomalies.rank_anomalies(anomalies.score_account_days(account_days))
