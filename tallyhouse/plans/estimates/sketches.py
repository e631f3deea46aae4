"""Approximate distinct counts, overlaps, quantiles and heavy hitters from bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.payments import all_not_null, is_completed, transaction_day
from tallyhouse.functions.times import month_start, week_start
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.operators.sketching import (
    MergeableAggregate,
    find_frequent_values,
    tree_aggregate,
)
from tallyhouse.plans.payments import CURRENCY_DAY_KEY, RECEIVER, SENDER
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table

# Sketches keep 2**14 entries, for a standard error of 0.8%.
_LOG_ENTRIES = 14

# At this size, a KLL sketch's rank error is within 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384


class SenderSketches:
    """Persisted HyperLogLog sketches of senders per day and currency, at most 16 kB each."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "currency_code string, transaction_date date, senders binary"
        self.table = Table(spark, path, schema)

    def add(self, transactions: DataFrame) -> None:
        """Merge transactions into the sketches. Idempotent and safe for late-arriving rows."""
        self.table.recover()
        is_eligible = is_completed() & all_not_null("currency_code", "transaction_dt")
        payments = transactions.filter(is_eligible).select(
            SENDER, "currency_code", transaction_day()
        )
        sender_agg = MergeableAggregate(
            F.hll_sketch_agg(SENDER, _LOG_ENTRIES), F.hll_union_agg
        )
        sketches = tree_aggregate(payments, CURRENCY_DAY_KEY, {"senders": sender_agg})
        grouped = sketches.unionByName(self.table.read()).groupBy(CURRENCY_DAY_KEY)
        self.table.replace(grouped.agg(F.hll_union_agg("senders").alias("senders")))

    def active_accounts(self) -> DataFrame:
        """Estimate distinct senders by day, week, month and all time, per currency (null = all)."""
        day = F.col("transaction_date")
        period_starts = F.create_map(
            *(F.lit("day"), day),
            *(F.lit("week"), week_start(day)),
            *(F.lit("month"), month_start(day)),
            *(F.lit("all"), F.lit(None)),
        )
        period_key = ["period_kind", "period_start"]
        return (
            self.table.read()
            .select(
                F.explode(period_starts).alias(*period_key), "currency_code", "senders"
            )
            .groupingSets(
                [[*period_key, "currency_code"], period_key],
                *period_key,
                "currency_code",
            )
            .agg(
                F.hll_sketch_estimate(F.hll_union_agg("senders")).alias(
                    "approx_accounts"
                )
            )
        )

    def accounts_where(self, condition: Column) -> int:
        """Estimate distinct senders across the days and currencies matching ``condition``."""
        selected = self.table.read().filter(condition)
        return selected.agg(F.hll_sketch_estimate(F.hll_union_agg("senders"))).first()[
            0
        ]


def currency_overlap(transactions: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of senders for each pair of currencies.

    Payments are first aggregated to one theta sketch per currency, so the self-join runs on a few
    sketches rather than on each sender's rows.
    """
    payments = transactions.filter(is_completed() & all_not_null("currency_code"))
    sender_agg = MergeableAggregate(
        F.theta_sketch_agg(SENDER, _LOG_ENTRIES),
        lambda name: F.theta_union_agg(name, _LOG_ENTRIES),
    )
    sketches = materialize(
        tree_aggregate(payments, ["currency_code"], {"senders": sender_agg})
    )
    ranks = with_global_row_number(
        sketches.select("currency_code"), ["currency_code"], "place"
    )
    sketches = sketches.join(ranks, "currency_code")
    left = sketches.toDF("currency_a", "senders_a", "place")
    right = (
        sketches.toDF("currency_b", "senders_b", "place")
        .filter(F.col("place") > 1)
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.col("place") - 1)))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("senders_a", "senders_b", _LOG_ENTRIES)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("senders_a", "senders_b")
    )
    return left.join(right, "place").select(
        "currency_a",
        "currency_b",
        union_size.alias("approx_either"),
        F.least(intersection_size, union_size).alias("approx_both"),
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of completed payment amounts per currency and type."""
    group_keys = ["currency_code", "transaction_type"]
    aggregates = {
        "n_rows": MergeableAggregate(F.count("*"), F.sum),
        "amounts": MergeableAggregate(
            F.kll_sketch_agg_bigint("amount", _QUANTILE_SKETCH_SIZE),
            lambda name: F.kll_merge_agg_bigint(name, _QUANTILE_SKETCH_SIZE),
        ),
    }
    quantiles = [
        F.kll_sketch_get_quantile_bigint("amounts", F.lit(percent / 100)).alias(
            f"p{percent}"
        )
        for percent in (50, 90, 99)
    ]
    payments = transactions.filter(is_completed() & all_not_null("amount"))
    return tree_aggregate(payments, group_keys, aggregates).select(
        *group_keys, "n_rows", *quantiles
    )


def heavy_accounts(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the heavy-hitter senders and receivers that skew storage and shuffles.

    Includes every account with at least ``min_share`` of the sender or receiver rows, and none
    with less than 80% of that threshold.
    """
    frequent = find_frequent_values(
        transactions, [SENDER, RECEIVER], min_share=0.9 * min_share
    )
    return frequent.select(
        F.when(F.col("column") == SENDER, "sender")
        .otherwise("receiver")
        .alias("account_side"),
        F.col("value").alias("account_number"),
        "approx_rows",
        "n_total",
    )
