"""Rollups of the metrics to other grains for dashboards.

Distinct sender counts are not additive across days or currencies. The rollups therefore include
the sender in every grouping set, which also reduces skew, and drop it in a small final aggregation.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.declarations import BASE_CURRENCY
from tallyhouse.functions.payments import transaction_day
from tallyhouse.functions.times import month_start, week_start
from tallyhouse.plans.metrics import daily
from tallyhouse.plans.payments import SENDER


def metrics_by_period(
    transactions: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY
) -> DataFrame:
    """Compute weekly, monthly and all-time metrics, per currency and overall (null currency)."""
    converted = daily.convert_transactions(transactions, rates, base).withColumns(
        {"week": week_start(transaction_day()), "month": month_start(transaction_day())}
    )
    keys = ["week", "month", "currency_code"]
    grouping_sets = [
        [*period, *currency, SENDER]
        for period in (["week"], ["month"], [])
        for currency in (["currency_code"], [])
    ]
    per_sender = (
        daily.sender_totals(converted, keys, "amount_base")
        .groupingSets(grouping_sets, *keys, SENDER)
        .agg(*daily.total_aggregates())
    )
    period_kind = (
        F.when(F.col("week").isNotNull(), "week")
        .when(F.col("month").isNotNull(), "month")
        .otherwise("all")
    )
    return daily.aggregate_sender_totals(per_sender, keys).select(
        period_kind.alias("period_kind"),
        F.coalesce("week", "month").alias("period_start"),
        F.col("currency_code").alias("currency_from"),
        *daily.metric_values(),
    )


def metrics_cube(
    transactions: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY
) -> DataFrame:
    """Compute a cube of all-time metrics over currency, country and transaction type.

    The ``by_`` flags distinguish subtotals from groups whose country or type is null.
    """
    flags = {
        "currency_code": "by_currency",
        "country": "by_country",
        "transaction_type": "by_type",
    }
    dimensions = list(flags)
    grouping_sets = [
        [*subset, SENDER]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    converted = daily.convert_transactions(transactions, rates, base)
    per_sender = (
        daily.sender_totals(converted, dimensions, "amount_base")
        .groupingSets(grouping_sets, *dimensions, SENDER)
        .agg(
            *(
                (F.grouping(dimension) == 0).alias(flag)
                for dimension, flag in flags.items()
            ),
            *daily.total_aggregates(),
        )
    )
    keys = [*flags.values(), *dimensions]
    return daily.aggregate_sender_totals(per_sender, keys).select(
        *keys, *daily.metric_values()
    )


def metrics_trends(metrics: DataFrame) -> DataFrame:
    """Return daily totals with 1- and 7-day lags, a 7-day rolling sum and a month-to-date sum.

    Window frames use calendar days, including days without a row. The windows run over the
    aggregated metrics, which have one row per day and currency.
    """
    total = F.sum("amount_total")
    epoch_day = F.unix_date("date_update")
    currency_window = Window.partitionBy("currency_from").orderBy(epoch_day)
    month_window = Window.partitionBy(
        "currency_from", month_start(F.col("date_update"))
    ).orderBy(epoch_day)
    day_total = total.over(Window.partitionBy("date_update"))
    return metrics.select(
        "date_update",
        "currency_from",
        "amount_total",
        total.over(currency_window.rangeBetween(-1, -1)).alias("total_day_before"),
        total.over(currency_window.rangeBetween(-7, -7)).alias("total_week_before"),
        total.over(currency_window.rangeBetween(-6, 0)).alias("total_7_days"),
        total.over(month_window).alias("total_month_to_date"),
        F.try_divide("amount_total", day_total).alias("share_of_day"),
    )
