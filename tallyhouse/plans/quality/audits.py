"""Audits that explain metric anomalies: duplicates, late-arriving data, nulls and dropped rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

from tallyhouse.declarations import BASE_CURRENCY, TRANSACTIONS, Field
from tallyhouse.functions.payments import (
    DONE,
    all_not_null,
    has_status,
    is_completed,
    transaction_day,
)
from tallyhouse.functions.times import epoch_micros
from tallyhouse.operators.merge import deduplicate_with_counts
from tallyhouse.operators.validation import find_duplicate_keys
from tallyhouse.plans.metrics.daily import quoted_days
from tallyhouse.plans.payments import CURRENCY_DAY_KEY


def audit_transaction_keys(transactions: DataFrame) -> DataFrame:
    """Find duplicate merge keys.

    One distinct amount indicates plain duplicates; several indicate a conflict. Keys containing a
    null gain a duplicate on every reload that is not null-safe.
    """
    renames = {
        "n_values": "n_amounts",
        "min_value": "min_amount",
        "max_value": "max_amount",
    }
    key = TRANSACTIONS.key
    duplicates = find_duplicate_keys(transactions, key, "amount")
    return duplicates.withColumnsRenamed(renames).withColumn(
        "has_null_key", ~all_not_null(*key)
    )


def late_arrivals(batches: DataFrame) -> DataFrame:
    """Count each batch's rows by how many days they lag the high-water mark of earlier batches.

    This shows how long to wait for late data before persisting a day's metrics.
    """
    daily_counts = batches.groupBy("batch_no", transaction_day()).agg(
        F.count("*").alias("n_rows"), F.count_if(is_completed()).alias("n_completed")
    )
    # The running maximum processes only one row per batch, regardless of batch size.
    prior_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_watermark = (
        daily_counts.groupBy("batch_no")
        .agg(
            F.collect_list(F.struct("transaction_date", "n_rows", "n_completed")).alias(
                "days"
            )
        )
        .withColumn(
            "frontier", F.max(F.array_max("days.transaction_date")).over(prior_batches)
        )
        .select("batch_no", "frontier", F.inline("days"))
    )
    day = F.col("transaction_date")
    days_late = F.when(
        day.isNotNull(), F.greatest(F.datediff("frontier", day), F.lit(0))
    )
    return with_watermark.groupBy("batch_no", days_late.alias("days_late")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_completed").alias("n_completed")
    )


def _profile_value(field: Field) -> Column:
    """Wrap any transaction column in a (text, number) struct without formatting its value."""
    value = F.col(field.name)
    text = F.lit(None).cast("string")
    number = F.lit(None).cast("long")
    if field.data_type == StringType():
        text = value
    else:
        number = epoch_micros(value) if field.data_type == TimestampNTZType() else value
    return F.struct(text.alias("text"), number.alias("number"))


def profile_transactions(transactions: DataFrame) -> DataFrame:
    """Profile each column by day: null and exact distinct counts, top frequency and max length."""
    cells = F.posexplode(F.array(*map(_profile_value, TRANSACTIONS.fields))).alias(
        "position", "cell"
    )
    unpivoted = transactions.select(transaction_day(), cells)
    frequencies = deduplicate_with_counts(
        unpivoted.select("transaction_date", "position", "cell.*")
    )
    is_null = F.col("text").isNull() & F.col("number").isNull()
    value_count = F.col("n_copies")
    agg_exprs = {
        "n_rows": F.sum(value_count),
        "n_null": F.sum(F.when(is_null, value_count).otherwise(0)),
        "n_distinct": F.count_if(~is_null),
        "top_count": F.max(F.when(is_null, 0).otherwise(value_count)),
        "max_length": F.max(F.length("text")),
    }
    column_name = F.get(F.lit(TRANSACTIONS.columns), "position").alias("column_name")
    return (
        frequencies.groupBy("transaction_date", "position")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select("transaction_date", column_name, *agg_exprs)
    )


def reconcile_metrics_inputs(
    transactions: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY
) -> DataFrame:
    """Count staged rows dropped by each metrics filter, and those remaining, per day and currency.

    Each row is attributed to the first filter that drops it, so the counts sum to ``n_staged``.
    """
    funnel = (
        deduplicate_with_counts(transactions.select(TRANSACTIONS.columns))
        .groupBy("currency_code", transaction_day())
        .agg(
            F.sum("n_copies").alias("n_staged"),
            F.count("*").alias("n_distinct"),
            F.count_if(has_status(DONE)).alias("n_done"),
            F.count_if(is_completed()).alias("n_completed"),
        )
    )
    days_with_rate = quoted_days(rates, base).withColumn("has_rate", F.lit(True))
    n_counted = F.when(F.col("has_rate"), F.col("n_completed")).otherwise(0)
    return funnel.join(days_with_rate, CURRENCY_DAY_KEY, "left").select(
        "transaction_date",
        "currency_code",
        "n_staged",
        (F.col("n_staged") - F.col("n_distinct")).alias("n_repeated"),
        (F.col("n_distinct") - F.col("n_done")).alias("n_not_done"),
        (F.col("n_done") - F.col("n_completed")).alias("n_bad_sender"),
        (F.col("n_completed") - n_counted).alias("n_no_rate"),
        n_counted.alias("n_counted"),
    )
