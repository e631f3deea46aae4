"""Feed jobs that track operations whose status events arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.payments import (
    BLOCKED,
    DONE,
    QUEUED,
    has_status,
    status_name,
    status_rank,
)
from tallyhouse.functions.times import minutes_interval
from tallyhouse.operators.joins import lookup_join, split_by_bloom_filter
from tallyhouse.operators.merge import filter_new_rows
from tallyhouse.operators.time_windows import first_match_within
from tallyhouse.plans.operations.lifecycle import select_status_events
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import DailyTable
from tallyhouse.streaming.runner import FeedJob

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class OperationState(FeedJob):
    """Track each operation's latest status by event time rather than arrival order.

    An operation's events can be arbitrarily far apart, so it is looked up in Spark's state store
    rather than by day. It stays permanently in the date partition of its first received event, and
    a micro-batch rewrites only the files that contain a changed operation.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "operation_id string, current_status string, status_dt timestamp_ntz, "
            "first_dt timestamp_ntz, was_blocked boolean, filed_at timestamp_ntz"
        )
        path = f"{folder}/operations"
        self.operations = DailyTable(spark, path, schema, "filed_at", "filed_date")

    def settings(self) -> dict[str, str]:
        # State is never evicted, so keep it on disk in RocksDB rather than on the heap.
        settings = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
        # The first run permanently fixes the number of state stores. A cluster may grow, so keep
        # its shuffle partition count; local mode performs best with one store per core.
        if self.spark.sparkContext.master.startswith("local"):
            n_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(n_cores)
        return settings

    def select(self, feed: DataFrame) -> DataFrame:
        latest_event = F.max(
            F.struct("transaction_dt", status_rank(F.col("status")).alias("rank"))
        )
        first_arrival = F.min(F.struct("arrived_at", "transaction_dt"))
        return (
            select_status_events(feed)
            # In a stream, current_timestamp() is the micro-batch time and is stable across replays.
            .withColumn("arrived_at", F.current_timestamp())
            .groupBy("operation_id")
            .agg(
                status_name(latest_event["rank"]).alias("current_status"),
                latest_event["transaction_dt"].alias("status_dt"),
                F.min("transaction_dt").alias("first_dt"),
                F.bool_or(has_status(BLOCKED)).alias("was_blocked"),
                first_arrival["transaction_dt"].alias("filed_at"),
            )
        )

    def update(self, batch: DataFrame, write_id: str) -> None:
        self.operations.upsert(materialize(batch, self.spark), ["operation_id"])

    def result(self) -> DataFrame:
        return self.operations.read().drop("filed_at", "filed_date")


class SettlementTimeouts(FeedJob):
    """Match each queued event to its first outcome within the time limit, or mark it 'timed_out'.

    An event counts as timed out until its outcome arrives, and is corrected however late that is.
    """

    def __init__(self, spark: SparkSession, folder: str, limit_minutes: int = 60):
        super().__init__(spark, folder)
        if not 0 <= limit_minutes <= 24 * 60:
            raise ValueError(
                "the limit must be within a day, as only neighbouring days are read"
            )
        self.limit_minutes = limit_minutes
        self.outcomes = DailyTable(
            spark,
            f"{folder}/outcomes",
            "operation_id string, transaction_dt timestamp_ntz, status string",
        )
        self.settlements = DailyTable(
            spark,
            f"{folder}/settlements",
            "operation_id string, queued_at timestamp_ntz, "
            "outcome string, outcome_at timestamp_ntz",
            "queued_at",
            "queued_date",
        )

    def select(self, feed: DataFrame) -> DataFrame:
        return select_status_events(feed, [QUEUED, DONE, BLOCKED])

    def update(self, batch: DataFrame, write_id: str) -> None:
        self.outcomes.recover()
        self.settlements.recover()
        events = materialize(batch.distinct(), self.spark)
        n_events = events.count()
        operation_ids = events.select("operation_id").distinct()
        queued_days, outcome_days = self._days_around(events)

        def filter_to_batch_operations(df: DataFrame) -> DataFrame:
            candidates = split_by_bloom_filter(
                df, events, n_events, operation_ids.columns
            ).candidates
            return materialize(
                lookup_join(
                    candidates, operation_ids, operation_ids.columns, "left_semi"
                )
            )

        existing_settlements, existing_outcomes = run_concurrently(
            self.spark,
            lambda: filter_to_batch_operations(
                self.settlements.read_days(queued_days, with_file=True)
            ),
            lambda: filter_to_batch_operations(
                self.outcomes.read_days(outcome_days).select(events.columns)
            ),
        )
        new_queued = events.filter(has_status(QUEUED)).drop("status")
        queued = new_queued.union(
            existing_settlements.select("operation_id", "queued_at")
        )
        batch_outcomes = events.filter(has_status(DONE, BLOCKED))
        updated_settlements = self._settle(
            queued, existing_outcomes.unionByName(batch_outcomes)
        )
        run_concurrently(
            self.spark,
            lambda: self.settlements.revise(
                existing_settlements, updated_settlements, write_id
            ),
            lambda: self.outcomes.append(
                filter_new_rows(
                    batch_outcomes, existing_outcomes, existing_outcomes.columns
                ),
                write_id,
            ),
        )

    def result(self) -> DataFrame:
        return self.settlements.read().drop("queued_date")

    def _days_around(self, events: DataFrame) -> tuple[set[str], set[str]]:
        """Return the days of the queued rows that ``events`` may affect, and of their outcomes."""
        event_time = F.col("transaction_dt")
        day = F.col("day")
        lookback_dates = F.array(
            event_time, event_time - minutes_interval(self.limit_minutes)
        ).cast("array<date>")
        days = events.select(F.explode(lookback_dates).alias("day")).distinct()
        day_pairs = days.select(
            day.cast("string"), F.date_add(day, 1).cast("string")
        ).collect()
        return {day for day, _ in day_pairs}, {
            day for pair in day_pairs for day in pair
        }

    def _settle(self, queued: DataFrame, outcomes: DataFrame) -> DataFrame:
        flagged_outcomes = outcomes.withColumn("is_blocked", has_status(BLOCKED))
        matched = first_match_within(
            queued,
            flagged_outcomes,
            ["operation_id"],
            ["transaction_dt", "is_blocked"],
            self.limit_minutes,
        )
        outcome = (
            F.when(F.col("match").isNull(), "timed_out")
            .when(F.col("match.is_blocked"), BLOCKED)
            .otherwise(DONE)
        )
        return matched.select(
            "operation_id",
            F.col("transaction_dt").alias("queued_at"),
            outcome.alias("outcome"),
            F.col("match.transaction_dt").alias("outcome_at"),
        )
