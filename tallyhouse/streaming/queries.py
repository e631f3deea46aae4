"""Queries that replay the streaming jobs on a sandbox copy of a dataset."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.declarations import TRANSACTIONS
from tallyhouse.plans.staging.merges import BATCH_COLUMNS
from tallyhouse.session import run_concurrently
from tallyhouse.sources import dataset
from tallyhouse.sources.landing import RATES_FILE, batch_number
from tallyhouse.sources.sandbox import Sandbox, unpack_files
from tallyhouse.streaming import ingest, warehouse
from tallyhouse.streaming.operations import OperationState, SettlementTimeouts
from tallyhouse.streaming.payments import (
    BlockedShare,
    DailyMetrics,
    DistinctTransactions,
    SenderSessions,
)
from tallyhouse.streaming.runner import FeedJob, read_feed


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new files from the landing folder and return the rows added to staging."""
    sandbox = Sandbox(spark, data_dir)
    landing, _ = run_concurrently(
        spark, sandbox.land_transaction_files, sandbox.restore_transactions
    )
    ingest.ingest_new_files(landing, sandbox.staging, f"{sandbox.folder}/checkpoint")
    staged = sandbox.staging.transactions.read()
    return staged.filter(F.col("batch_no").isNotNull()).select(BATCH_COLUMNS)


def keep_warehouse_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics after three incremental loads: each half of the batches, then rates."""
    sandbox = Sandbox(spark, data_dir)
    run_concurrently(spark, sandbox.restore_transactions, sandbox.restore_rates)
    lines = dataset.transaction_lines(spark, data_dir)
    batch_no = batch_number(F.col("source_file"))
    midpoint = (
        lines.select("source_file").distinct().agg(F.max(batch_no)).first()[0] or 0
    ) // 2
    rate_lines = dataset.rate_lines(spark, data_dir).filter(
        F.col("source_file") == RATES_FILE
    )
    for delivery in (
        lines.filter(batch_no <= midpoint),
        lines.filter(batch_no > midpoint),
        rate_lines,
    ):
        landing = unpack_files(delivery, f"{sandbox.folder}/landing")
        warehouse.keep_current(landing, sandbox.staging, sandbox.mart)
    return sandbox.mart.current.read()


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics for the streamed batches."""
    return _replay_batches(
        spark, data_dir, partial(DailyMetrics, rates=dataset.rates(spark, data_dir))
    )


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rows from the streamed batches."""
    return _replay_batches(spark, data_dir, DistinctTransactions)


def stream_blocked_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of blocked payments over a 1-hour sliding window."""
    return _replay_batches(spark, data_dir, BlockedShare)


def stream_operation_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of each operation."""
    return _replay_batches(spark, data_dir, OperationState)


def stream_settlement_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued row with its settlement outcome, timing out after one hour."""
    return _replay_batches(spark, data_dir, SettlementTimeouts)


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment sessions for each sender."""
    return _replay_batches(spark, data_dir, SenderSessions)


def _replay_batches(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[SparkSession, str], FeedJob],
    micro_batches: int = 2,
) -> DataFrame:
    """Stream the dataset's batches through a new job and return its final result."""
    sandbox = Sandbox(spark, data_dir)
    feed_dir = sandbox.land_batches()
    n_files = len(spark.read.schema(TRANSACTIONS.schema).parquet(feed_dir).inputFiles())
    job = job_factory(spark, f"{sandbox.folder}/job")
    job.run(
        read_feed(
            spark, feed_dir, files_per_batch=max(1, math.ceil(n_files / micro_batches))
        )
    )
    return job.result()
