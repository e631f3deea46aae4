"""Active account and cohort retention metrics.

Window functions run over one row per account per day or week, so partition size is bounded by the
date range regardless of an account's transaction volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.payments import all_not_null, is_completed, transaction_day
from tallyhouse.functions.times import week_start
from tallyhouse.plans.payments import CURRENCY_DAY_KEY, SENDER

_ACTIVITY_WINDOW_DAYS = {"active_1_day": 1, "active_7_days": 7, "active_28_days": 28}


def rolling_active_accounts(transactions: DataFrame) -> DataFrame:
    """Return exact 1-, 7- and 28-day active, new and cumulative sender counts per currency and day.

    A sender is counted from each active day until its next one or the end of the window, whichever
    comes first. These intervals do not overlap, so a running sum of starts minus ends gives the
    distinct count without replicating each sender into every window.
    """
    sender_window = Window.partitionBy("currency_code", SENDER).orderBy(
        "transaction_date"
    )
    day = F.col("transaction_date")
    gap_days = F.least(
        F.datediff(F.lead(day).over(sender_window), day),
        F.lit(max(_ACTIVITY_WINDOW_DAYS.values())),
    )
    daily_activity = (
        transactions.filter(
            is_completed() & all_not_null("currency_code", "transaction_dt")
        )
        .select("currency_code", SENDER, transaction_day())
        .distinct()
        .withColumns(
            {"pause": gap_days, "is_new": F.lag(day).over(sender_window).isNull()}
        )
        .groupBy(*CURRENCY_DAY_KEY, "pause", "is_new")
        .agg(F.count("*").alias("senders"))
    )

    # Explode each row into a start event (span 0) and one end event per window length.
    span = F.col("span")
    events = daily_activity.withColumn(
        "span", F.explode(F.lit([0, *_ACTIVITY_WINDOW_DAYS.values()]))
    ).withColumn("transaction_date", F.date_add(day, F.least("pause", span)))

    def count_senders(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("senders")).otherwise(0))

    cumulative_window = Window.partitionBy("currency_code").orderBy(day)
    return (
        events.groupBy(CURRENCY_DAY_KEY)
        .agg(
            *(
                (count_senders(span == 0) - count_senders(span == days)).alias(name)
                for name, days in _ACTIVITY_WINDOW_DAYS.items()
            ),
            count_senders((span == 0) & F.col("is_new")).alias("new_accounts"),
        )
        .select(
            *CURRENCY_DAY_KEY,
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in _ACTIVITY_WINDOW_DAYS
            ),
            "new_accounts",
            F.sum("new_accounts").over(cumulative_window).alias("accounts_to_date"),
        )
        .filter(F.col("active_1_day") > 0)
    )


def retention_cohorts(transactions: DataFrame) -> DataFrame:
    """Return weekly sender retention by week of first payment, including weeks with no activity."""
    week = F.col("week")
    weekly_activity = (
        transactions.filter(is_completed() & all_not_null("transaction_dt"))
        .select(SENDER, week_start(transaction_day()).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min(week).over(Window.partitionBy(SENDER)))
        .groupBy("cohort_week", "week")
        .count()
    )
    age_weeks = (F.datediff(week, "cohort_week") / 7).cast("int")
    cohorts = weekly_activity.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct(age_weeks, "count"))).alias(
            "by_age"
        ),
        F.max(week).alias("week"),
    )
    cohort_size = F.col("by_age")[0]
    n_active = F.coalesce(F.try_element_at("by_age", "weeks_since"), F.lit(0))
    # Extend every cohort to the latest week. The unpartitioned window sees only one row per cohort.
    return (
        cohorts.withColumn("week", F.max(week).over(Window.partitionBy()))
        .withColumn("weeks_since", F.explode(F.sequence(F.lit(0), age_weeks)))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            n_active.alias("n_active"),
            (n_active / cohort_size).alias("retention"),
        )
    )
