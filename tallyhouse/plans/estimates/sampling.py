"""Stratified sampling for manual audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.declarations import TRANSACTIONS
from tallyhouse.plans.payments import CURRENCY_DAY_KEY, completed_payments


def audit_sample(
    transactions: DataFrame, rows_per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample completed payments uniformly within each day and currency, with sample weights.

    The rows with the lowest hashes are selected, so the sample is deterministic for the same data
    and ``seed`` regardless of row order, and each task shuffles only its lowest-hash rows.
    """
    payments = completed_payments(transactions, "currency_code", "transaction_dt")
    stratum_counts = payments.groupBy(CURRENCY_DAY_KEY).agg(
        F.count("*").alias("stratum_rows")
    )
    hash_window = Window.partitionBy(CURRENCY_DAY_KEY).orderBy(
        "lot", *TRANSACTIONS.columns
    )
    stratum_size = F.col("stratum_rows")
    return (
        payments.withColumn("lot", F.xxhash64(F.lit(seed), *TRANSACTIONS.columns))
        .withColumn("draw", F.row_number().over(hash_window))
        .filter(F.col("draw") <= rows_per_stratum)
        .join(stratum_counts, CURRENCY_DAY_KEY)
        .select(
            *TRANSACTIONS.columns,
            stratum_size,
            (stratum_size / F.least(stratum_size, F.lit(rows_per_stratum))).alias(
                "sample_weight"
            ),
        )
    )
