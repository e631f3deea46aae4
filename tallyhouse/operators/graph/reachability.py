"""Reachability in a temporal graph, where each edge exists at a single timestamp."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.sources.scratch import materialize, materialize_and_aggregate, release


def earliest_arrivals(
    edges: DataFrame, seeds: DataFrame, sweep_after: int = 12
) -> DataFrame:
    """Return the earliest arrival time, ``reached_at``, for each reachable ``node``.

    ``seeds`` has the same two columns. An edge is traversable if its source is reached at or before
    its ``time``. Each pass advances one hop from the nodes whose arrival time just improved, until
    none improves. Single-hop passes are cheap but converge slowly on long paths, so after
    ``sweep_after`` passes, each pass follows multi-hop paths over the edges that can still improve
    an arrival time. ``edges`` is read in every pass, so it should be materialized.
    """
    state = seeds.groupBy("node").agg(
        F.min("reached_at").alias("reached_at"), F.lit(True).alias("improved")
    )
    edges = edges.select("source", "target", "time")
    stale_dfs = []
    for n_passes in count(1):
        state, n_improved = materialize_and_aggregate(state, F.count_if("improved"))
        release(*stale_dfs)
        if n_improved == 0:
            release(edges)
            return state.drop("improved")
        stale_dfs = [state]
        is_sweep = n_passes > sweep_after
        if is_sweep:
            stale_dfs.append(edges)
            edges = materialize(_prune_edges(edges, state))
        frontier = state.filter("improved").select(
            F.col("node").alias("source"), "reached_at"
        )
        flagged_edges = lookup_join(
            edges, broadcast_if_small(frontier, n_improved), ["source"], "left"
        ).select(
            *edges.columns, (F.col("reached_at") <= F.col("time")).alias("is_open")
        )
        traversed_edges = (
            _propagate_within_blocks(flagged_edges)
            if is_sweep
            else flagged_edges.filter("is_open")
        )
        candidate_arrivals = traversed_edges.select(
            F.col("target").alias("node"), "time"
        )
        current_arrival = F.min("reached_at")
        best_arrival = F.least(current_arrival, F.min("time"))
        state = (
            state.unionByName(candidate_arrivals, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                best_arrival.alias("reached_at"),
                (~best_arrival.eqNullSafe(current_arrival)).alias("improved"),
            )
        )


def _prune_edges(edges: DataFrame, state: DataFrame) -> DataFrame:
    arrivals = state.select(F.col("node").alias("target"), "reached_at")
    is_earlier = F.col("reached_at").isNull() | (F.col("time") < F.col("reached_at"))
    candidate_edges = lookup_join(edges, arrivals, ["target"], "left").filter(
        is_earlier
    )
    return candidate_edges.drop("reached_at").distinct()


def _propagate_within_blocks(
    edges: DataFrame, block_size: int = 2_000_000
) -> DataFrame:
    """Return the edges reachable from ``is_open`` edges within each time-ordered block."""

    def traverse_block(block: pa.Table) -> list[pa.RecordBatch]:
        endpoints = np.concatenate(
            [block["source"].to_numpy(), block["target"].to_numpy()]
        )
        source, target = np.unique(endpoints, return_inverse=True)[1].reshape(2, -1)
        time_rank = np.unique(block["time"].to_numpy(), return_inverse=True)[1]
        # Sorted by (source, time), an edge's successors are a suffix of its target's out-edges.
        order = np.lexsort((time_rank, source))
        source = source[order]
        target = target[order]
        time_rank = time_rank[order]
        first_successor = np.searchsorted(
            source * len(block) + time_rank, target * len(block) + time_rank
        )
        suffix_start = np.searchsorted(source, np.arange(len(endpoints)), side="right")

        is_traversed = block["is_open"].fill_null(False).to_numpy()[order]
        frontier = np.flatnonzero(is_traversed)
        while len(frontier):
            nodes = np.unique(target[frontier])
            prev_start = suffix_start[nodes]
            np.minimum.at(suffix_start, target[frontier], first_successor[frontier])
            n_new_edges = prev_start - suffix_start[nodes]
            frontier = np.repeat(
                prev_start - n_new_edges.cumsum(), n_new_edges
            ) + np.arange(n_new_edges.sum())
            is_traversed[frontier] = True
        return block.take(order[is_traversed]).to_batches()

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_size:
                yield from traverse_block(pa.Table.from_batches(block))
                block = []
        if block:
            yield from traverse_block(pa.Table.from_batches(block))

    partitioned_edges = edges.repartitionByRange("time", "source", "target")
    return partitioned_edges.sortWithinPartitions("time").mapInArrow(
        traverse_partition, edges.schema
    )
