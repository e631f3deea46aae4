"""Query entry points for the data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.quality import audits, consistency
from tallyhouse.sources import dataset


def audit_transaction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate merge keys in the staged transactions."""
    return audits.audit_transaction_keys(dataset.transactions(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's rows by number of days late."""
    return audits.late_arrivals(dataset.batches(spark, data_dir))


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged transaction column by day."""
    return audits.profile_transactions(dataset.transactions(spark, data_dir))


def reconcile_metrics_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged row counts with the metrics inputs, by exclusion reason."""
    return audits.reconcile_metrics_inputs(*dataset.staged(spark, data_dir))


def audit_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of more common codes and labels."""
    return consistency.audit_spellings(dataset.transactions(spark, data_dir))


def audit_operation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations with conflicting rows."""
    return consistency.audit_operation_conflicts(dataset.transactions(spark, data_dir))
