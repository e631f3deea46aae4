"""Compute prefix sums over arbitrarily large groups in pseudorandom order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_shuffled_prefix_sum(
    df: DataFrame, group_col: str, key_cols: Sequence[str], value: Column, seed: int = 0
) -> DataFrame:
    """Add ``ahead``, the exclusive prefix sum of ``value`` within each ``group_col`` group.

    Rows are ordered deterministically by a seeded hash of ``key_cols``. The hash also splits each
    group into even buckets, so a task handles one bucket, or one total per bucket, regardless of
    group size. ``df`` is read twice, and ``group_col`` must not contain nulls.
    """
    sort_hash = F.xxhash64(F.lit(seed), *key_cols)
    # Bucketing by the high bits preserves hash order, so the order is the same for any bucket count.
    n_bits = get_shuffle_partitions(df).bit_length()
    bucketed = df.withColumn("stretch", F.shiftright(sort_hash, 64 - n_bits))
    group_window = Window.partitionBy(group_col).orderBy("stretch")
    total = F.sum(value)
    bucket_offsets = bucketed.groupBy(group_col, "stretch").agg(
        (F.sum(total).over(group_window) - total).alias("ahead")
    )
    bucket_window = Window.partitionBy(group_col, "stretch").orderBy(
        sort_hash, *key_cols
    )
    running_total = F.sum(value).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return bucketed.join(bucket_offsets, [group_col, "stretch"]).select(
        *df.columns, (F.col("ahead") + running_total - value).alias("ahead")
    )
