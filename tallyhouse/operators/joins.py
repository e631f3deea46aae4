"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast table with this many narrow rows takes about 100 MB.
_BROADCAST_ROWS = 1_000_000

# Bloom filter size in 64-bit words. The false positive rate is 3% with eight million keys and 50%
# at the maximum supported key count.
_BLOOM_FILTER_WORDS = 2**20
MAX_SIFTED_KEYS = 32_000_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a lookup table with few rows per key.

    Spark broadcasts ``lookup_df`` if its measured size is small enough. Otherwise adaptive query
    execution splits the skewed partitions of ``df``, but only if both sides read directly from a
    shuffle that nothing else depends on. An aggregation on the same keys before or after the join
    would share that shuffle and silently leave the hot key in one task. Adding a hash of the keys
    to the join condition gives the join its own shuffles, as well as a cheap sort prefix.

    The result has the columns of ``df`` in order, then the non-key columns of ``lookup_df``.
    """
    is_single_bigint = _check_key_types(df, lookup_df, keys) == ["bigint"]

    def build_key_exprs(names: Iterable[str]) -> list[str]:
        quoted = [f"`{name}`" for name in names]
        # Bitwise NOT works as well as a hash and keeps Spark's fast path for a single bigint key.
        return (
            [f"~{quoted[0]}"]
            if is_single_bigint
            else [f"xxhash64({', '.join(quoted)})", *quoted]
        )

    key_aliases = {key: f"_matched_{key}" for key in keys}
    equality_op = " <=> " if null_safe else " = "
    condition = " AND ".join(
        map(
            equality_op.join,
            zip(build_key_exprs(keys), build_key_exprs(key_aliases.values())),
        )
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    )
    return joined_df.drop(*key_aliases.values())


def _check_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return the key types, which must match: equal values of different types hash differently."""
    left_types, right_types = (
        [dict(side.dtypes)[key] for key in keys] for side in (left, right)
    )
    if left_types != right_types:
        raise TypeError(
            f"the types of {list(keys)} differ: {left_types} and {right_types}"
        )
    return left_types


def _can_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether ``n_rows`` is within the limit and the session allows broadcast joins."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return n_rows <= _BROADCAST_ROWS and not threshold.startswith("-")


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count allows, avoiding a shuffle."""
    return F.broadcast(df) if _can_broadcast(df, n_rows) else df


class BloomFilterSplit(NamedTuple):
    """Rows that may match a key in the Bloom filter, and rows that definitely do not."""

    candidates: DataFrame
    others: DataFrame


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, n_keys: int, keys: Sequence[str]
) -> BloomFilterSplit:
    """Split ``df`` into possible matches for ``keys_df`` and non-matches, without shuffling it.

    Uses a fixed-size broadcast Bloom filter, so callers must follow up with an exact check. If
    ``keys_df`` exceeds the filter's capacity, all rows are returned as candidates. Rows with equal
    keys always go to the same output. The filter's size does not depend on an estimate, so it is
    broadcast even when the session has disabled automatic broadcasts.
    """
    _check_key_types(df, keys_df, keys)
    if n_keys > MAX_SIFTED_KEYS:
        return BloomFilterSplit(df, df.limit(0))
    word_index = F.col("_hash").bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    # A shift uses only the lowest six bits of its count, so this sets three bits from the hash.
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, int(_hash >>> {n}))" for n in (40, 48, 56))
    )
    hashed_df, keys_df = (
        side.withColumn("_hash", F.xxhash64(*keys)) for side in (df, keys_df)
    )
    bloom_filter = keys_df.select(word_index.alias("_word"), bitmask.alias("_bits"))
    if n_keys > _BLOOM_FILTER_WORDS:
        bloom_filter = bloom_filter.groupBy("_word").agg(
            F.bit_or("_bits").alias("_bits")
        )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    splits = (
        hashed_df.join(F.broadcast(bloom_filter), may_match, how)
        for how in ("left_semi", "left_anti")
    )
    return BloomFilterSplit(*(split_df.drop("_hash") for split_df in splits))
