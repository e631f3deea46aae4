"""Query entry points for approximate aggregations and sampling."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.estimates import sampling, sketches
from tallyhouse.sources import dataset
from tallyhouse.sources.scratch import create_scratch_folder


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders per period from stored daily sketches."""
    sketch_store = sketches.SenderSketches(spark, create_scratch_folder(spark))
    sketch_store.add(dataset.transactions(spark, data_dir))
    return sketch_store.active_accounts()


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per currency and transaction type."""
    return sketches.amount_quantiles(dataset.transactions(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent senders and receivers by approximate row count."""
    return sketches.heavy_accounts(dataset.transactions(spark, data_dir))


def approx_currency_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of senders shared by each pair of currencies."""
    return sketches.currency_overlap(dataset.transactions(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to twenty payments per day and currency."""
    return sampling.audit_sample(dataset.transactions(spark, data_dir))
