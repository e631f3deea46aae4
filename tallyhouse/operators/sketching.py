"""Bounded-size sketches built in a single pass over the data."""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sketch with c counters has an error below 3 / c of the row count. This many counters per
# potentially frequent value keep the error below a tenth of the threshold. Spark allows at most one
# million counters in total.
_COUNTERS_PER_VALUE = 40
MIN_SUPPORTED_SHARE = 1.25 * _COUNTERS_PER_VALUE / 1_000_000


class MergeableAggregate(NamedTuple):
    """A partial aggregate expression and a function that merges a column of its results."""

    build: Column
    merge: Callable[[str], Column]


def tree_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
    fan_in: int = 1000,
) -> DataFrame:
    """Aggregate by ``keys`` using a two-level tree aggregation.

    Each scan task produces one sketch per key. A large table has so many tasks that a plain
    aggregation would shuffle tens of gigabytes of sketches to the single reducer for a common key.
    """
    return (
        df.withColumn("_branch", F.floor(F.spark_partition_id() / fan_in))
        .groupBy(*keys, "_branch")
        .agg(*(aggregate.build.alias(name) for name, aggregate in aggregates.items()))
        .groupBy(*keys)
        .agg(
            *(
                aggregate.merge(name).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return values estimated to make up at least ``min_share`` of a column's non-null values.

    The result has ``column``, ``value``, ``approx_rows`` and the column's exact non-null count,
    ``n_total``. All ``columns`` must have the same type.
    """
    if min_share < MIN_SUPPORTED_SHARE:
        raise ValueError(
            f"a sketch cannot keep its error bound for shares under {MIN_SUPPORTED_SHARE}"
        )
    max_values = math.ceil(1.25 / min_share)
    n_counters = F.lit(max_values * _COUNTERS_PER_VALUE)
    aggregates = {
        "sketch": MergeableAggregate(
            F.call_function("approx_top_k_accumulate", "value", n_counters),
            lambda name: F.call_function("approx_top_k_combine", name, n_counters),
        ),
        "n_total": MergeableAggregate(F.count("*"), F.sum),
    }
    unpivoted_df = df.unpivot([], list(columns), "column", "value").filter(
        F.col("value").isNotNull()
    )
    top_k = F.call_function("approx_top_k_estimate", "sketch", F.lit(max_values))
    return (
        tree_aggregate(unpivoted_df, ["column"], aggregates)
        .select("column", F.inline(top_k).alias("value", "approx_rows"), "n_total")
        .filter(F.col("approx_rows") >= min_share * F.col("n_total"))
    )
