"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import deduplicate_with_counts
from tallyhouse.sources.scratch import materialize

# Maps a group's size to a 1-based position within the group.
Position = Callable[[Column], Column]


def percentile_position(percent: int) -> Position:
    """Return the nearest-rank position function: ``percent`` of the group size, rounded up."""
    return lambda size: F.ceil(size * percent / 100)


def select_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return each group's ``n_values`` and its value at each position in ascending order.

    Two passes avoid a full sort. The first builds a log-scale histogram, with buckets about 0.1% of
    their value wide, to locate the bucket containing each position. The second counts occurrences
    of each distinct value in those buckets only. Both use partial aggregation before the shuffle.
    Rows with a null key or value are excluded.
    """
    value = F.col(value_col)
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value.cast("double"))) * 1000)
    bucketed_df = df.filter(value.isNotNull()).select(
        *keys, bucket.alias("_band"), value_col
    )

    bucket_window = Window.partitionBy(*keys).orderBy("_band")
    bucket_size = F.col("n_copies")
    target_positions = F.array(
        *(position(F.col("n_values")).cast("long") for position in positions.values())
    )
    target_buckets = materialize(
        deduplicate_with_counts(bucketed_df.drop(value_col))
        .withColumn("_before", F.sum(bucket_size).over(bucket_window) - bucket_size)
        .withColumn("n_values", F.sum(bucket_size).over(Window.partitionBy(*keys)))
        .withColumn(
            "_offsets",
            F.transform(target_positions, lambda position: position - F.col("_before")),
        )
        .filter(F.exists("_offsets", lambda offset: offset.between(1, bucket_size)))
        .select(*keys, "_band", "_offsets", "n_values")
    )

    cumulative_count = F.sum("n_copies").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    offset_bounds = F.col("_last") - F.col("n_copies") + 1, F.col("_last")
    agg_exprs = [
        F.max(F.when(F.col("_offsets")[index].between(*offset_bounds), value)).alias(
            name
        )
        for index, name in enumerate(positions)
    ]
    return (
        deduplicate_with_counts(
            lookup_join(bucketed_df, target_buckets, [*keys, "_band"])
        )
        .withColumn("_last", cumulative_count)
        .groupBy(*keys, "n_values")
        .agg(*agg_exprs)
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's ``n_values`` and median, averaging the middle two for even counts."""
    middle_positions = {
        "_low": percentile_position(50),
        "_high": lambda size: F.floor(size / 2) + 1,
    }
    median = F.col("_low") / 2 + F.col("_high") / 2
    return select_order_statistics(df, keys, value_col, middle_positions).select(
        *keys, "n_values", median.alias(output_col)
    )
