"""Read a stream of transaction batches and run jobs on it with exactly-once semantics."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.declarations import TRANSACTIONS
from tallyhouse.sources.scratch import scratch_scope

_QUERY_START_LOCK = threading.Lock()


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream of transactions from the Parquet files arriving under ``folder``."""
    # By default, Spark ignores files modified more than a week before the latest file.
    reader = spark.readStream.schema(TRANSACTIONS.schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, str], None],
    conf_defaults: Mapping[str, str] | None = None,
) -> None:
    """Pass all data that has arrived since the last run to ``process_batch``, then stop.

    Each micro-batch gets a write ID. An interrupted micro-batch is replayed with the same rows
    and ID, so tables that already committed the write skip it. ``conf_defaults`` apply to this
    query for any keys that are not already set on the session.
    """
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            process_batch(batch, f"{query_id}-{batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(on_batch)
    # A query copies the session config at startup, so the config can be restored right after.
    with _QUERY_START_LOCK, _temporary_conf_defaults(spark, conf_defaults or {}):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, conf_defaults: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in conf_defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf_defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class FeedJob(ABC):
    """Base class for streaming jobs that store their result, state and checkpoint in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def run(self, feed: DataFrame) -> None:
        """Update the result with all unprocessed data in ``feed``."""
        run_available(
            self.select(feed), f"{self.folder}/checkpoint", self.update, self.settings()
        )

    def settings(self) -> dict[str, str]:
        """Return job-specific overrides for Spark's default config."""
        return {}

    def select(self, feed: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to ``update``."""
        return feed

    @abstractmethod
    def update(self, batch: DataFrame, write_id: str) -> None:
        """Process one micro-batch. Must be idempotent when retried after a failure at any point."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result."""
