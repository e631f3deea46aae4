"""Per-key sliding windows and sessionization without range joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import minutes_interval, time_slot
from tallyhouse.operators.ordering import Timeline, apply_over_timelines


def trailing_counts(
    df: DataFrame, timeline: Timeline, window_minutes: int
) -> DataFrame:
    """Count rows per key at each timestamp (``n_rows``) and in a trailing window (``n_trailing``).

    The window spans ``window_minutes``, excluding its start and including its end. It is computed
    as a running sum that adds rows at their timestamp and subtracts them when they expire.
    """
    [time_col] = timeline.order
    counts = df.groupBy(*timeline.keys, time_col).agg(F.count("*").alias("n_rows"))
    expiry = F.col(time_col) + minutes_interval(window_minutes)
    entry_and_exit = F.stack(F.lit(2), time_col, "n_rows", expiry, -F.col("n_rows"))
    deltas = counts.select(*timeline.keys, entry_and_exit.alias(time_col, "n_rows"))
    return timeline.sum_so_far(deltas, "n_rows", "n_trailing").filter(
        F.col("n_rows") > 0
    )


def first_match_within(
    start_events: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tolerance_minutes: int,
) -> DataFrame:
    """Match each distinct start event to the first candidate with its key (forward as-of join).

    A match must fall between the start time and ``tolerance_minutes`` later, inclusive. ``order``
    ranks the candidates and begins with the time column, which ``start_events`` must also have. The
    result has the keys, the time and ``match``: a struct of the ``order`` columns, or null.
    """
    time_col = order[0]
    candidate_events = candidates.select(
        *keys, time_col, F.struct(*order).alias("_offer")
    )
    matched_df = apply_over_timelines(
        candidate_events.unionByName(
            start_events.select(*keys, time_col), allowMissingColumns=True
        ),
        keys,
        [time_col],
        lambda df, timeline: timeline.least_from_here(df.distinct(), "_offer", "match"),
    )
    is_within_tolerance = F.col("match")[time_col] <= F.col(
        time_col
    ) + minutes_interval(tolerance_minutes)
    match = F.when(is_within_tolerance, F.col("match")).alias("match")
    return matched_df.filter(F.col("_offer").isNull()).select(*keys, time_col, match)


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``gap_minutes`` apart.

    Input and output both have ``session_start``, ``session_end`` and ``n_rows``, so the result can
    be merged incrementally with later sessions. Sessions that start in the same ``gap_minutes``
    bucket always merge and are pre-aggregated, so even a hot key has at most one row per bucket.
    """
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_rows").alias("n_rows"),
    ]
    bucket = time_slot(F.col("session_start"), gap_minutes).alias("_slot")
    window = Window.partitionBy(*keys).orderBy("_slot")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > max_prev_end + minutes_interval(
        gap_minutes
    )
    return (
        sessions.groupBy(*keys, bucket)
        .agg(*agg_exprs)
        .withColumn("_after_gap", is_new_session)
        .withColumn("_session", F.count_if("_after_gap").over(window))
        .groupBy(*keys, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
