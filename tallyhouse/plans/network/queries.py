"""Queries that run the payment graph analyses on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.network import analysis
from tallyhouse.sources import dataset


def account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the payment graph."""
    return analysis.account_components(dataset.transactions(spark, data_dir))


def account_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank centrality."""
    return analysis.account_rank(dataset.transactions(spark, data_dir))


def trace_reversed_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reachable by funds from reversed payments."""
    return analysis.trace_reversed_funds(dataset.transactions(spark, data_dir))


def payment_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payment cycles of length two and three per account."""
    return analysis.payment_cycles(dataset.transactions(spark, data_dir))


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly pay each other."""
    return analysis.account_communities(dataset.transactions(spark, data_dir))
