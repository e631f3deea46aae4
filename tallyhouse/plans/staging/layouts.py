"""Aggregations over transactions bucketed by sender."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sketching import MIN_SUPPORTED_SHARE, find_frequent_values
from tallyhouse.plans.payments import SENDER


def summarize_senders(transactions: DataFrame) -> DataFrame:
    """Return each sender's row count, distinct operation count and first and last timestamps."""
    return transactions.groupBy(SENDER).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("operation_id").alias("n_operations"),
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
    )


def summarize_bucketed_senders(
    bucketed_scan: DataFrame, unbucketed_scan: DataFrame, n_buckets: int
) -> DataFrame:
    """Apply ``summarize_senders`` to a bucketed table, shuffling only hot and null senders.

    Reading one bucket per task avoids a shuffle, but a hot sender would skew that task. Senders
    with more rows than an average bucket (at most ``n_buckets`` of them) are therefore read from
    ``unbucketed_scan``, a plain scan of the same files. The files are sorted by sender, so each
    scan skips most of the row groups that the other reads.
    """
    frequent_senders = find_frequent_values(
        unbucketed_scan, [SENDER], min_share=max(1 / n_buckets, MIN_SUPPORTED_SHARE)
    )
    hot_keys = [row["value"] for row in frequent_senders.collect()]
    sender = F.col(SENDER)
    bucketed_summary = summarize_senders(
        bucketed_scan.filter(sender.isNotNull() & ~sender.isin(hot_keys))
    )
    skewed_summary = summarize_senders(
        unbucketed_scan.filter(sender.isNull() | sender.isin(hot_keys))
    )
    return bucketed_summary.unionByName(skewed_summary)
