"""Seven-day forecast of daily payment counts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import as_date
from tallyhouse.plans.payments import completed_payments, filter_date_range
from tallyhouse.sources.scratch import materialize_and_aggregate

# Exponential decay factor: the weight of each week relative to the following week.
_WEEKLY_DECAY = 0.6

# Weekly payment count at which a currency's own seasonality and the global one have equal weight.
_SEASONALITY_PRIOR = 2000


def forecast_daily_counts(transactions: DataFrame, start_date: date | str) -> DataFrame:
    """Forecast each currency's completed payment counts for seven days from ``start_date``.

    The forecast distributes the currency's exponentially weighted weekly volume by its day-of-week
    seasonality, shrunk toward that of all currencies. It only uses data before ``start_date``. The
    output also includes a baseline (the four-week mean for the same weekday) and the actual count.
    """
    start_date = as_date(start_date)
    end_date = start_date + timedelta(days=6)
    payments = completed_payments(
        filter_date_range(transactions, None, end_date), "currency_code"
    )
    offset = F.datediff("transaction_date", F.lit(start_date))
    counts, min_offset = materialize_and_aggregate(
        payments.groupBy("currency_code", offset.alias("offset")).count(),
        F.min("offset"),
    )

    # Build a date spine so that every previously seen currency gets all seven forecast days.
    date_spine = (
        counts.filter(F.col("offset") < 0)
        .select("currency_code")
        .distinct()
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    )
    weeks_ago = -F.floor(F.col("offset") / 7)
    count = F.col("count")
    weight = F.pow(F.lit(_WEEKLY_DECAY), weeks_ago - 1)
    weekday_totals = counts.groupBy(
        "currency_code", F.pmod("offset", F.lit(7)).alias("weekday")
    ).agg(
        F.sum(F.when(weeks_ago > 0, count * weight)).alias("weighted"),
        (F.sum(F.when(weeks_ago.between(1, 4), count)) / 4).alias("baseline_count"),
        F.sum(F.when(weeks_ago == 0, count)).alias("actual_count"),
    )
    history_weeks = F.greatest(
        F.floor((F.col("weekday") - (min_offset or 0)) / 7), F.lit(1)
    )
    weight_sum = (1 - F.pow(F.lit(_WEEKLY_DECAY), history_weeks)) / (1 - _WEEKLY_DECAY)

    currency_window = Window.partitionBy("currency_code")
    volume = F.sum("usual").over(currency_window)
    global_share = F.coalesce(
        F.try_divide("common", F.sum("common").over(currency_window)), F.lit(0.0)
    )
    share = (F.col("usual") + _SEASONALITY_PRIOR * global_share) / (
        volume + _SEASONALITY_PRIOR
    )
    return (
        date_spine.join(weekday_totals, ["currency_code", "weekday"], "left")
        .fillna(0)
        .withColumn("usual", F.col("weighted") / weight_sum)
        .withColumn("common", F.sum("usual").over(Window.partitionBy("weekday")))
        .select(
            "currency_code",
            F.date_add(F.lit(start_date), "weekday").alias("forecast_date"),
            (volume * share).alias("forecast_count"),
            "baseline_count",
            "actual_count",
        )
    )
