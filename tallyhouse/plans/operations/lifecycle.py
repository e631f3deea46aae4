"""Operation status history, status transitions, settlement times and backlog.

An operation normally has only a few rows, but a placeholder ID can cause severe key skew, so no
step collects all rows of an operation in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.payments import (
    BLOCKED,
    DONE,
    PROCESSING,
    QUEUED,
    REVERSED,
    STATUSES,
    all_not_null,
    has_status,
    status_name,
    status_rank,
)
from tallyhouse.functions.times import SECOND, epoch_micros
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.operators.ordering import apply_over_timelines
from tallyhouse.operators.quantiles import percentile_position, select_order_statistics
from tallyhouse.sources.scratch import materialize, materialize_and_aggregate


def select_status_events(
    transactions: DataFrame, statuses: Sequence[str] = STATUSES
) -> DataFrame:
    """Select ID, timestamp and status for rows in ``statuses`` with a non-null ID and timestamp."""
    return transactions.filter(
        all_not_null("operation_id", "transaction_dt") & has_status(*statuses)
    ).select("operation_id", "transaction_dt", "status")


def _event_sequence(transactions: DataFrame) -> DataFrame:
    events = select_status_events(transactions).select(
        "operation_id", "transaction_dt", status_rank(F.col("status")).alias("rank")
    )
    return apply_over_timelines(
        events,
        ["operation_id"],
        ["transaction_dt", "rank"],
        lambda df, timeline: timeline.numbered(df.distinct()),
    )


def operation_status_history(transactions: DataFrame) -> DataFrame:
    """Return each operation's status history as numbered steps with validity intervals."""
    return _event_sequence(transactions).select(
        "operation_id",
        F.col("position").alias("step_no"),
        status_name(F.col("rank")).alias("status"),
        F.col("transaction_dt").alias("valid_from"),
        F.col("next.transaction_dt").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def status_transitions(transactions: DataFrame) -> DataFrame:
    """Compute the frequency and duration of each status transition.

    ``to_status`` is null for an operation's last event.
    """
    gap_micros = epoch_micros(F.col("next.transaction_dt")) - epoch_micros(
        F.col("transaction_dt")
    )
    n_events = F.col("n_events")
    return (
        _event_sequence(transactions)
        .select(
            "rank",
            F.col("next.rank").alias("next_rank"),
            (gap_micros / SECOND).alias("seconds"),
        )
        .groupBy("rank", "next_rank")
        .agg(
            F.count("*").alias("n_events"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
        .select(
            status_name(F.col("rank")).alias("from_status"),
            status_name(F.col("next_rank")).alias("to_status"),
            n_events,
            (n_events / F.sum(n_events).over(Window.partitionBy("rank"))).alias(
                "share_of_status"
            ),
            "mean_seconds",
            "max_seconds",
        )
    )


def operation_spans(
    transactions: DataFrame,
    opening_statuses: Sequence[str],
    closing_statuses: Sequence[str],
) -> DataFrame:
    """Return ``opened_at`` and ``closed_at`` for each operation that has an opening event.

    ``closed_at`` is the time of the first closing event at or after ``opened_at``, or null.
    A single aggregation resolves operations whose closing events are all before or all after
    ``opened_at``. Only the few with closing events on both sides require a second scan.
    """
    event_time = F.col("transaction_dt")
    opened_at = F.col("opened_at")
    closing_time = F.when(has_status(*closing_statuses), event_time)
    first_closing = F.col("first_closing")
    is_ambiguous = (first_closing < opened_at) & (F.col("last_closing") >= opened_at)
    spans, n_ambiguous = materialize_and_aggregate(
        select_status_events(transactions, [*opening_statuses, *closing_statuses])
        .groupBy("operation_id")
        .agg(
            F.min(F.when(has_status(*opening_statuses), event_time)).alias("opened_at"),
            F.min(closing_time).alias("first_closing"),
            F.max(closing_time).alias("last_closing"),
        )
        .filter(opened_at.isNotNull())
        .select(
            opened_at,
            F.when(first_closing >= opened_at, first_closing).alias("closed_at"),
            F.when(is_ambiguous, F.col("operation_id")).alias("unclear_id"),
        ),
        F.count("unclear_id"),
    )
    unambiguous = spans.filter(F.col("unclear_id").isNull()).drop("unclear_id")
    if n_ambiguous == 0:
        return unambiguous
    ambiguous = spans.select(
        F.col("unclear_id").alias("operation_id"), opened_at
    ).dropna()
    closing_events = select_status_events(transactions, closing_statuses)
    resolved = (
        lookup_join(
            closing_events, broadcast_if_small(ambiguous, n_ambiguous), ["operation_id"]
        )
        .filter(event_time >= opened_at)
        .groupBy("operation_id", "opened_at")
        .agg(F.min(event_time).alias("closed_at"))
    )
    return unambiguous.unionByName(resolved.drop("operation_id"))


def settlement_times(transactions: DataFrame) -> DataFrame:
    """Compute operation counts and exact queued-to-done latency percentiles per queued date."""
    durations = materialize(
        operation_spans(transactions, [QUEUED], [DONE]).select(
            F.col("opened_at").cast("date").alias("queued_date"),
            (epoch_micros(F.col("closed_at")) - epoch_micros(F.col("opened_at"))).alias(
                "micros"
            ),
        )
    )
    positions = {
        f"p{percent}_micros": percentile_position(percent) for percent in (50, 95, 99)
    }
    return (
        durations.groupBy("queued_date")
        .agg(
            F.count("*").alias("n_queued"),
            F.count("micros").alias("n_settled"),
            F.max("micros").alias("max_micros"),
        )
        .join(
            select_order_statistics(durations, ["queued_date"], "micros", positions),
            "queued_date",
            "left",
        )
        .select("queued_date", "n_queued", "n_settled", *positions, "max_micros")
    )


def open_operations_backlog(transactions: DataFrame) -> DataFrame:
    """Return daily opened and closed counts, and the end-of-day backlog's size and oldest entry."""
    spans = operation_spans(
        transactions, [QUEUED, PROCESSING], [DONE, BLOCKED, REVERSED]
    )
    is_opening = F.col("opens")
    span_events = F.stack(F.lit(2), "opened_at", F.lit(True), "closed_at", F.lit(False))
    # Operations that never close get a null closing date, which is treated as the latest date.
    daily_counts = (
        spans.select("opened_at", span_events.alias("time", "opens"))
        .groupBy(F.col("time").cast("date").alias("day"))
        .agg(
            F.count_if(is_opening).alias("n_opened"),
            F.count_if(~is_opening).alias("n_closed"),
            F.min(F.when(~is_opening, F.col("opened_at"))).alias("oldest_closed"),
        )
    )

    # Derive each day's backlog from later days. The unpartitioned window has only one row per day.
    day = F.col("day")
    later_days = Window.orderBy(day.desc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_open = F.coalesce(
        F.sum(F.col("n_closed") - F.col("n_opened")).over(later_days), F.lit(0)
    )
    backlog = daily_counts.withColumns(
        {
            "n_open": n_open,
            "oldest_open_at": F.when(
                n_open > 0, F.min("oldest_closed").over(later_days)
            ),
            "quiet_until": F.coalesce(F.date_sub(F.min(day).over(later_days), 1), day),
        }
    )
    has_events = F.col("report_date") == day
    return backlog.withColumn(
        "report_date", F.explode(F.sequence(day, "quiet_until"))
    ).select(
        "report_date",
        F.when(has_events, F.col("n_opened")).otherwise(0).alias("n_opened"),
        F.when(has_events, F.col("n_closed")).otherwise(0).alias("n_closed"),
        "n_open",
        "oldest_open_at",
    )
