"""Payment pattern detection: double charges, velocity, outliers and recurring payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.declarations import TRANSACTIONS
from tallyhouse.functions.payments import all_not_null, is_completed, transaction_day
from tallyhouse.functions.times import minutes_interval
from tallyhouse.operators.hot_keys import apply_with_skew_handling
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import (
    Timeline,
    apply_over_timelines,
    with_previous,
    with_previous_by_range,
)
from tallyhouse.operators.quantiles import compute_medians
from tallyhouse.operators.time_windows import trailing_counts
from tallyhouse.plans.payments import RECEIVER, SENDER, completed_payments
from tallyhouse.sources.scratch import materialize

_PAYMENT_MATCH_KEY = [SENDER, RECEIVER, "currency_code", "amount"]
_WALLET_KEY = [SENDER, "currency_code"]


def double_charges(transactions: DataFrame, within_minutes: int = 1) -> DataFrame:
    """Find completed payments repeated under a different operation id within ``within_minutes``.

    Exact-row deduplication misses these. An operation completed twice uses its earliest timestamp.
    """
    dedup_key = ["operation_id", *_PAYMENT_MATCH_KEY]
    order_by = ["transaction_dt", "operation_id"]

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(dedup_key).agg(
            F.min("transaction_dt").alias("transaction_dt")
        )

    lagged = apply_with_skew_handling(
        transactions.filter(
            is_completed() & all_not_null(*dedup_key, "transaction_dt")
        ),
        _PAYMENT_MATCH_KEY,
        together=lambda df: with_previous(
            deduplicate(df), _PAYMENT_MATCH_KEY, order_by
        ),
        spread_out=lambda df: with_previous_by_range(
            deduplicate(df), _PAYMENT_MATCH_KEY, order_by
        ),
    )
    previous_dt = F.col("previous.transaction_dt")
    is_within_interval = F.col("transaction_dt") <= previous_dt + minutes_interval(
        within_minutes
    )
    return lagged.filter(is_within_interval).select(
        *dedup_key,
        "transaction_dt",
        F.col("previous.operation_id").alias("previous_operation_id"),
        previous_dt.alias("previous_dt"),
    )


def sender_velocity(transactions: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Return each sender's peak payment count in a sliding window and when it was first reached."""
    peak = F.min(F.struct((-F.col("n_trailing")).alias("negated"), "transaction_dt"))

    def compute_peaks(df: DataFrame, timeline: Timeline) -> DataFrame:
        counts = trailing_counts(completed_payments(df), timeline, window_minutes)
        return counts.groupBy(SENDER).agg(
            F.sum("n_rows").alias("n_rows"),
            (-peak["negated"]).alias("peak_velocity"),
            peak["transaction_dt"].alias("peak_at"),
        )

    payments = transactions.filter(is_completed() & all_not_null("transaction_dt"))
    return apply_over_timelines(payments, [SENDER], ["transaction_dt"], compute_peaks)


def recurring_payments(
    transactions: DataFrame, min_days: int = 4, tolerance_days: int = 3
) -> DataFrame:
    """Find regular payments of the same amount to the same receiver, with their next due date.

    Payments are regular if their longest and shortest gaps differ by at most ``tolerance_days``.
    """
    n_days = F.size("days")
    gaps = F.zip_with(
        F.slice("days", 2, n_days - 1), F.slice("days", 1, n_days - 1), F.datediff
    )
    median_gap = F.get("gaps", ((F.size("gaps") - 1) / 2).cast("int"))
    return (
        transactions.filter(
            is_completed() & all_not_null(*_PAYMENT_MATCH_KEY, "transaction_dt")
        )
        .groupBy(_PAYMENT_MATCH_KEY)
        # The collected set is bounded by the date range, not by the number of payments.
        .agg(F.sort_array(F.collect_set(transaction_day())).alias("days"))
        .filter(n_days >= min_days)
        .withColumn("gaps", F.sort_array(gaps))
        .filter(F.array_max("gaps") - F.array_min("gaps") <= tolerance_days)
        .select(
            *_PAYMENT_MATCH_KEY,
            n_days.cast("long").alias("n_days"),
            F.array_min("days").alias("first_date"),
            F.array_max("days").alias("last_date"),
            median_gap.alias("period_days"),
            F.date_add(F.array_max("days"), median_gap).alias("next_date"),
        )
    )


def amount_outliers(
    transactions: DataFrame, min_rows: int = 10, max_deviations: float = 10
) -> DataFrame:
    """Find payments more than ``max_deviations`` MADs from the sender's median in that currency.

    Both the median and the median absolute deviation (MAD) are exact.
    """
    with_mad = apply_with_skew_handling(
        transactions.filter(is_completed() & all_not_null("currency_code", "amount")),
        _WALLET_KEY,
        together=lambda df: _compute_mad_with_windows(completed_payments(df)),
        spread_out=lambda df: _compute_mad_with_joins(completed_payments(df)),
    )
    mad = F.col("median_deviation")
    return with_mad.filter(
        (F.col("n_values") >= min_rows)
        & (mad > 0)
        & (F.col("deviation") > max_deviations * mad)
    ).select(*TRANSACTIONS.columns, "median_amount", "median_deviation")


def _with_deviation(payments: DataFrame) -> DataFrame:
    return payments.withColumn(
        "deviation", F.abs(F.col("amount") - F.col("median_amount"))
    )


def _compute_mad_with_windows(payments: DataFrame) -> DataFrame:
    window = Window.partitionBy(_WALLET_KEY)
    with_median = payments.withColumns(
        {
            "n_values": F.count("*").over(window),
            "median_amount": F.median("amount").over(window),
        }
    )
    mad = F.median("deviation").over(window)
    return _with_deviation(with_median).withColumn("median_deviation", mad)


def _compute_mad_with_joins(payments: DataFrame) -> DataFrame:
    payments = materialize(payments)
    medians = materialize(
        compute_medians(payments, _WALLET_KEY, "amount", "median_amount")
    )
    deviations = _with_deviation(lookup_join(payments, medians, _WALLET_KEY))
    mads = materialize(
        compute_medians(deviations, _WALLET_KEY, "deviation", "median_deviation")
    )
    return lookup_join(deviations, mads.drop("n_values"), _WALLET_KEY)
