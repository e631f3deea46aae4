"""Query entry points for the operation reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.operations import lifecycle
from tallyhouse.sources import dataset


def operation_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's status history with validity intervals."""
    return lifecycle.operation_status_history(dataset.transactions(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of each status transition."""
    return lifecycle.status_transitions(dataset.transactions(spark, data_dir))


def settlement_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily percentiles of queued-to-done latency."""
    return lifecycle.settlement_times(dataset.transactions(spark, data_dir))


def open_operations_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of open operations at the end of each day."""
    return lifecycle.open_operations_backlog(dataset.transactions(spark, data_dir))
