"""Streaming jobs that deduplicate redelivered transactions and compute metrics and sessions."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.declarations import BASE_CURRENCY, METRICS, TRANSACTIONS
from tallyhouse.functions.payments import (
    BLOCKED,
    DONE,
    all_not_null,
    has_status,
    is_completed,
    transaction_day,
)
from tallyhouse.functions.times import minutes_interval
from tallyhouse.operators.joins import lookup_join, split_by_bloom_filter
from tallyhouse.operators.merge import filter_new_rows
from tallyhouse.operators.time_windows import merge_sessions
from tallyhouse.plans.metrics import daily
from tallyhouse.plans.payments import CURRENCY_DAY_KEY, SENDER
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import DailyTable, Table
from tallyhouse.streaming.runner import FeedJob


class DistinctTransactions(FeedJob):
    """Deduplicates transaction rows within and across micro-batches."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rows = DailyTable(spark, f"{folder}/transactions", TRANSACTIONS.schema)

    def update(self, batch: DataFrame, write_id: str) -> None:
        self.rows.recover()
        existing = self.rows.read_matching(batch, TRANSACTIONS.columns)
        self.rows.append(
            filter_new_rows(
                batch.distinct(), existing, TRANSACTIONS.columns, null_safe=True
            )
        )

    def result(self) -> DataFrame:
        return self.rows.read().select(TRANSACTIONS.columns)


class DeduplicatingJob(FeedJob):
    """Base class for jobs that add each distinct row to their result exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = DailyTable(spark, f"{folder}/seen", TRANSACTIONS.schema)

    def update(self, batch: DataFrame, write_id: str) -> None:
        self.seen.recover()
        existing = self.seen.read_matching(batch, TRANSACTIONS.columns)
        unseen = filter_new_rows(
            batch.distinct(), existing, TRANSACTIONS.columns, null_safe=True
        )
        new_rows = materialize(unseen, self.spark)
        if not new_rows.isEmpty():
            # Mark rows as seen last, so a retry after an earlier failure finds the same new rows.
            self.add(new_rows, write_id)
            self.seen.append(new_rows, write_id)

    @abstractmethod
    def add(self, new_rows: DataFrame, write_id: str) -> None:
        """Add rows that are not in ``seen`` to the result, at most once per ``write_id``."""


class DailyMetrics(DeduplicatingJob):
    """Updates daily metrics incrementally from running totals, without recomputing whole days.

    Totals are kept in each payment's original currency. ``senders`` tracks who is already counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rates: DataFrame,
        base: str = BASE_CURRENCY,
    ):
        super().__init__(spark, folder)
        self.rates = rates
        self.base = base
        self.metrics = Table(spark, f"{folder}/metrics", METRICS.schema)
        key_schema = "currency_code string, transaction_date date"
        measure_schema = "amount_total double, cnt_transactions bigint, cnt_accounts_make_transactions bigint"
        self.totals = Table(
            spark, f"{folder}/totals", f"{key_schema}, {measure_schema}"
        )
        self.senders = DailyTable(
            spark,
            f"{folder}/senders",
            f"{SENDER} bigint, {key_schema}",
            "transaction_date",
        )

    def select(self, feed: DataFrame) -> DataFrame:
        return feed.filter(
            is_completed() & all_not_null("currency_code", "transaction_dt")
        )

    def add(self, new_rows: DataFrame, write_id: str) -> None:
        self.totals.recover()
        self.senders.recover()
        payments = new_rows.select("*", transaction_day())
        join_keys = self.senders.schema.names
        counted_senders = self.senders.read_matching(payments, join_keys).withColumn(
            "is_counted", F.lit(True)
        )
        per_sender = lookup_join(
            daily.sender_totals(payments, CURRENCY_DAY_KEY),
            counted_senders,
            join_keys,
            "left",
        )
        per_sender, is_new_sender = (
            materialize(per_sender),
            F.col("is_counted").isNull(),
        )
        account_count_col = "cnt_accounts_make_transactions"
        totals = (
            per_sender.withColumn(account_count_col, is_new_sender.cast("long"))
            .unionByName(self.totals.read(), allowMissingColumns=True)
            .groupBy(CURRENCY_DAY_KEY)
            .agg(
                *daily.total_aggregates(),
                F.sum(account_count_col).alias(account_count_col),
            )
        )
        # Record senders only after the totals that include them have been written.
        self.totals.replace(totals, write_id)
        metrics = daily.totals_to_metrics(self.totals.read(), self.rates, self.base)
        run_concurrently(
            self.spark,
            lambda: self.senders.append(per_sender.filter(is_new_sender)),
            lambda: self.metrics.replace(metrics),
        )

    def result(self) -> DataFrame:
        return self.metrics.read()


class BlockedShare(DeduplicatingJob):
    """Counts done and blocked payments per currency in 1-hour windows sliding by 15 minutes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "window_start timestamp_ntz, currency_code string, n_done bigint, n_blocked bigint"
        self.windows = DailyTable(
            spark, f"{folder}/windows", schema, "window_start", "start_date"
        )

    def select(self, feed: DataFrame) -> DataFrame:
        return feed.filter(has_status(DONE, BLOCKED) & all_not_null("transaction_dt"))

    def add(self, new_rows: DataFrame, write_id: str) -> None:
        group_keys = ["window_start", "currency_code"]
        sums = [F.sum(name).alias(name) for name in ("n_done", "n_blocked")]
        windowed = new_rows.select(
            F.window("transaction_dt", "1 hour", "15 minutes")["start"].alias(
                "window_start"
            ),
            "currency_code",
            has_status(DONE).cast("long").alias("n_done"),
            has_status(BLOCKED).cast("long").alias("n_blocked"),
        )
        increments = materialize(windowed.groupBy(group_keys).agg(*sums))
        existing = self.windows.locate(increments, group_keys)
        counts = (
            increments.unionByName(existing.select(increments.columns))
            .groupBy(group_keys)
            .agg(*sums)
        )
        self.windows.revise(existing, counts, write_id)

    def result(self) -> DataFrame:
        share = F.col("n_blocked") / (F.col("n_done") + F.col("n_blocked"))
        return self.windows.read().drop("start_date").withColumn("blocked_share", share)


class SenderSessions(DeduplicatingJob):
    """Sessionizes payments by sender. A late-arriving row can extend a session or merge two."""

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        schema = (
            f"{SENDER} bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
            "n_rows bigint"
        )
        self.sessions = DailyTable(
            spark, f"{folder}/sessions", schema, "session_end", "end_date"
        )

    def select(self, feed: DataFrame) -> DataFrame:
        return feed.filter(is_completed() & all_not_null("transaction_dt"))

    def add(self, new_rows: DataFrame, write_id: str) -> None:
        self.sessions.recover()
        events = new_rows.select(
            SENDER,
            F.col("transaction_dt").alias("session_start"),
            F.col("transaction_dt").alias("session_end"),
            F.lit(1).alias("n_rows"),
        )
        existing = materialize(self._sessions_within_reach(events))
        intervals = events.unionByName(existing.select(events.columns))
        self.sessions.revise(
            existing, merge_sessions(intervals, [SENDER], self.gap_minutes), write_id
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("end_date")

    def _sessions_within_reach(self, events: DataFrame) -> DataFrame:
        """Return these senders' stored sessions that are within the gap of a day in ``events``."""
        counts_by_day = self.sessions.days_of(events)
        gap = minutes_interval(self.gap_minutes)
        event_dates = F.lit(list(counts_by_day)).cast("array<date>")
        padded_session_dates = F.sequence(
            (F.col("session_start") - gap).cast("date"),
            (F.col("session_end") + gap).cast("date"),
        )
        overlapping = (
            self.sessions.read_days(self.sessions.days(), with_file=True)
            .filter(F.col("end_date") >= F.date_sub(F.array_min(event_dates), 1))
            .filter(F.arrays_overlap(padded_session_dates, event_dates))
        )
        candidates = split_by_bloom_filter(
            overlapping, events, sum(counts_by_day.values()), [SENDER]
        ).candidates
        return lookup_join(
            candidates, events.select(SENDER).distinct(), [SENDER], "left_semi"
        )
