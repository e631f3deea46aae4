"""Shuffle partition sizing based on row counts.

Adaptive query execution sizes partitions by compressed bytes, a poor predictor of the memory needed
to sort or group the rows, and it never exceeds the session's configured partition count.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Approximate maximum number of rows per task. Configurable per session.
TASK_ROWS_SETTING = "spark.tallyhouse.taskRows"
_TASK_ROWS = 250_000

# Approximate size of that many wide rows in a file or shuffle.
_TASK_BYTES = 16 * 2**20
_BYTE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Maps each session to its number of active ``bounded_tasks`` contexts and its original settings.
_active_contexts: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}
_lock = Lock()


def estimate_task_count(spark: SparkSession, n_rows: float) -> int:
    """Estimate the task count for ``n_rows``, allowing up to 10x more tasks to use idle cores."""
    n_full_tasks = n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(_TASK_ROWS)))
    return math.ceil(
        max(
            2,
            n_full_tasks,
            min(10 * n_full_tasks, spark.sparkContext.defaultParallelism),
        )
    )


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: float = 0) -> Iterator[None]:
    """Temporarily configure more, smaller tasks for scans and for shuffles of ``n_rows`` rows.

    By default a task reads up to 128 MB of Parquet, which takes gigabytes once sorted or grouped.
    Session settings that already give smaller tasks are preserved. Contexts may overlap, including
    across threads; the original settings are restored when the last one exits.
    """
    conf = spark.conf
    parse_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes
    with _lock:
        current_settings = {
            name: conf.get(name, None)
            for name in (*_BYTE_SETTINGS, _PARTITIONS_SETTING)
        }
        ref_count, original_settings = _active_contexts.get(
            spark, (0, current_settings)
        )
        n_partitions = current_settings[_PARTITIONS_SETTING] or conf.get(
            "spark.sql.shuffle.partitions"
        )
        conf.set(
            _PARTITIONS_SETTING,
            max(int(n_partitions), estimate_task_count(spark, n_rows)),
        )
        for name in _BYTE_SETTINGS:
            if (
                current_settings[name] is None
                or parse_bytes(current_settings[name]) > _TASK_BYTES
            ):
                conf.set(name, _TASK_BYTES)
        _active_contexts[spark] = ref_count + 1, original_settings
    try:
        yield
    finally:
        with _lock:
            ref_count, original_settings = _active_contexts.pop(spark)
            if ref_count > 1:
                _active_contexts[spark] = ref_count - 1, original_settings
            else:
                _restore_settings(spark, original_settings)


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
