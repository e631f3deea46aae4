"""Skew handling: route keys that are too large for one task to a separate plan."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import split_by_bloom_filter
from tallyhouse.operators.sizing import estimate_task_count
from tallyhouse.sources.scratch import materialize_and_aggregate

# Approximate row count at which a key is considered hot. Configurable per session.
HOT_KEY_SETTING = "spark.tallyhouse.hotKeyRows"
_HOT_KEY_ROWS = 50_000

# Expected number of sampled rows for a key at the threshold. The probability of missing a key three
# times that size is less than one in a hundred billion.
_HOT_KEY_SAMPLE_HITS = 25

Plan = Callable[[DataFrame], DataFrame]


class HotKeySplit(NamedTuple):
    """Rows with ordinary keys, their estimated count, and rows with hot keys, if any."""

    ordinary: DataFrame
    n_ordinary: float
    hot: DataFrame | None


def apply_with_skew_handling(
    df: DataFrame, keys: Sequence[str], together: Plan, spread_out: Plan
) -> DataFrame:
    """Apply a per-key transformation, using separate plans for ordinary and hot keys.

    ``together`` receives the ordinary keys, already partitioned by key so that all its steps reuse
    one shuffle. ``spread_out`` receives the hot keys and must never send an entire key to one task.
    The plans must produce the same result: every row goes to exactly one of them, and sampling for
    hot keys only determines which. The sample also sets the partition count for the ordinary keys,
    so task size stays bounded as the data grows.
    """
    ordinary_df, n_ordinary, hot_df = split_hot_keys(df, keys)
    result = together(
        ordinary_df.repartition(estimate_task_count(df.sparkSession, n_ordinary), *keys)
    )
    return result if hot_df is None else result.unionByName(spread_out(hot_df))


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeySplit:
    """Detect hot keys by sampling and split out their rows. No key appears in both outputs."""
    threshold = int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(_HOT_KEY_ROWS)))
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
    is_hot = F.col("count") >= threshold * fraction
    sample_counts, (n_hot_keys, n_sampled) = materialize_and_aggregate(
        df.sample(fraction, seed=0).groupBy(*keys).count(),
        F.array(
            F.count_if(is_hot), F.zeroifnull(F.sum(F.when(~is_hot, F.col("count"))))
        ),
    )
    if n_hot_keys == 0:
        return HotKeySplit(df, n_sampled / fraction, None)
    hot_df, ordinary_df = split_by_bloom_filter(
        df, sample_counts.filter(is_hot), n_hot_keys, keys
    )
    return HotKeySplit(ordinary_df, n_sampled / fraction, hot_df)
