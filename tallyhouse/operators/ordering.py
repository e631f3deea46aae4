"""Skew-tolerant running totals, lag/lead and row numbers.

A plain window sends all rows of a key to one task. Hot keys are instead split into consecutive
buckets. The window runs within each bucket, and the results are combined using one summary row per
bucket.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.times import time_slot
from tallyhouse.operators.hot_keys import apply_with_skew_handling
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Timeline:
    """Window functions partitioned by ``keys`` and sorted by ``order``, for keys that fit one task.

    ``order`` must start with a time column. Key and order columns must not be null.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add a 1-based ``position`` and ``next``, a struct of the next row's order columns."""
        return rows.withColumns(
            {
                "position": F.row_number().over(self._forwards()).cast("long"),
                "next": F.lead(F.struct(*self.order)).over(self._forwards()),
            }
        )

    def sum_so_far(self, rows: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the running sum of ``value_col``, including ties. Values must not be null."""
        return rows.withColumn(output_col, F.sum(value_col).over(self._forwards()))

    def least_from_here(
        self, rows: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the minimum of ``value_col`` over the current row, its ties and all later rows."""
        desc_window = Window.partitionBy(*self.keys).orderBy(*map(F.desc, self.order))
        return rows.withColumn(output_col, F.min(value_col).over(desc_window))

    def _forwards(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)


class TimelineByMinute(Timeline):
    """A ``Timeline`` for hot keys that computes the same results using one-minute buckets.

    A task processes either one minute of a key or one summary row per minute. This suits data that
    has been reduced to a few rows per key and timestamp.
    """

    def numbered(self, rows: DataFrame) -> DataFrame:
        row_count = F.count("*")
        first_row = F.min(F.struct(*self.order))
        minute_window = self._minutes()
        bucketed_df = self._cut(
            rows,
            _before=F.sum(row_count).over(minute_window) - row_count,
            _after=F.lead(first_row).over(minute_window),
        )
        numbered_df = self._piece().numbered(bucketed_df)
        return numbered_df.select(
            *rows.columns,
            (F.col("_before") + F.col("position")).alias("position"),
            F.coalesce("next", "_after").alias("next"),
        )

    def sum_so_far(self, rows: DataFrame, value_col: str, output_col: str) -> DataFrame:
        bucket_total = F.sum(value_col)
        bucketed_df = self._cut(
            rows, _before=F.sum(bucket_total).over(self._minutes()) - bucket_total
        )
        running_sums = self._piece().sum_so_far(bucketed_df, value_col, output_col)
        return running_sums.select(
            *rows.columns, (F.col("_before") + F.col(output_col)).alias(output_col)
        )

    def least_from_here(
        self, rows: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        desc_window = Window.partitionBy(*self.keys).orderBy(F.desc("_minute"))
        later_minutes = desc_window.rowsBetween(Window.unboundedPreceding, -1)
        bucketed_df = self._cut(
            rows, _after=F.min(F.min(value_col)).over(later_minutes)
        )
        suffix_mins = self._piece().least_from_here(bucketed_df, value_col, output_col)
        return suffix_mins.select(
            *rows.columns, F.least(output_col, "_after").alias(output_col)
        )

    def _piece(self) -> Timeline:
        return Timeline([*self.keys, "_minute"], self.order)

    def _minutes(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_minute")

    def _cut(self, rows: DataFrame, **summary_exprs: Column) -> DataFrame:
        """Add a ``_minute`` bucket and window expressions over each key's per-minute aggregates."""
        bucket_keys = [*self.keys, "_minute"]
        # Both uses of ``bucketed_df`` share one shuffle as long as the join adds no null check.
        minute = F.coalesce(time_slot(F.col(self.order[0]), 1), F.lit(0))
        bucketed_df = rows.withColumn("_minute", minute).repartition(*bucket_keys)
        summaries = bucketed_df.groupBy(bucket_keys).agg(
            *(expr.alias(name) for name, expr in summary_exprs.items())
        )
        return bucketed_df.join(summaries, bucket_keys, "left")


def apply_over_timelines(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to ordinary and hot keys, each with the appropriate ``Timeline``."""
    return apply_with_skew_handling(
        rows,
        keys,
        together=lambda ordinary_df: transform(ordinary_df, Timeline(keys, order)),
        spread_out=lambda hot_df: transform(hot_df, TimelineByMinute(keys, order)),
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order`` columns within each key."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("previous", F.lag(F.struct(*order)).over(window))


def with_previous_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute ``with_previous`` for hot keys. Rows must be unique on ``keys`` and ``order``.

    Uses range partitioning, which Spark balances, so any number of rows may share a key and
    timestamp.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries can change on recomputation, and both uses below must see the same ones.
    partitioned_df = materialize(partitioned_df)

    key = F.struct(*keys)
    boundaries = (
        partitioned_df.groupBy("_range")
        .agg(
            F.max(F.struct(key.alias("key"), F.struct(*order).alias("row"))).alias(
                "_last"
            )
        )
        .select(
            "_range", F.lag("_last").over(Window.orderBy("_range")).alias("_before")
        )
    )
    prev_partition_row = F.when(F.col("_before.key") == key, F.col("_before.row"))
    # Safe to broadcast: ``boundaries`` has one row per shuffle partition regardless of data size.
    return (
        with_previous(partitioned_df, [*keys, "_range"], order)
        .join(F.broadcast(boundaries), "_range")
        .select(
            *rows.columns, F.coalesce("previous", prev_partition_row).alias("previous")
        )
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str = "rank"
) -> DataFrame:
    """Add a 1-based row number in global sort order. Ties are broken arbitrarily.

    Rows are numbered within each range partition, then offset by the sizes of earlier partitions.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits hold the partition ID and the lower 33 hold the row index within the partition.
    sorted_df = materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", F.shiftright("_id", 33))
    row_count = F.count("*")
    offset = (
        F.sum(row_count).over(Window.orderBy("_range")) - row_count + 1 - F.min("_id")
    )
    # Safe to broadcast: one row per shuffle partition regardless of data size.
    offsets = sorted_df.groupBy("_range").agg(offset.alias("_shift"))
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        *rows.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )
