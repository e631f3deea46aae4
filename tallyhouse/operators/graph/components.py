"""Connected components."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph.edges import assign_group_ids, relabel
from tallyhouse.sources.scratch import advance_state, materialize


def connected_components(edges: DataFrame, block_size: int = 2_000_000) -> DataFrame:
    """Return each ``node`` with its component's ``group_id`` (minimum node id) and ``group_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with the
    lowest-hash node in its local component, and nodes sharing a label are merged until no edges
    remain. Each iteration shrinks the graph by a constant factor on average, so even a long chain
    needs only O(log n) iterations. Local components are computed within blocks of about
    ``block_size`` edges, and a task holds only one block in memory at a time.
    """
    edges = materialize(edges.select("source", "target"))
    levels = []
    for seed in count():
        levels.append(materialize(_label_local_components(edges, seed, block_size)))
        edges = advance_state(
            edges, lambda current: _contract_edges(current, levels[-1])
        )
        if edges.isEmpty():
            return assign_group_ids(levels)


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    source = F.least("source", "target")
    target = F.greatest("source", "target")
    cross_edges = relabel(edges, labels).filter(source != target)
    return cross_edges.select(source.alias("source"), target.alias("target")).distinct()


def _label_local_components(edges: DataFrame, seed: int, block_size: int) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_roots(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        source, target, *hashes = (
            col.to_numpy() for col in pa.Table.from_batches(block).columns
        )
        # Bigint hashes never collide, so sorting them indexes the nodes in ascending hash order.
        hashes = np.concatenate(hashes)
        _, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([source, target])[first_indices]
        endpoints = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
        return pa.record_batch({"node": nodes, "label": nodes[root]})

    def find_roots_by_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_size:
                yield find_roots(block)
                block = []
        if block:
            yield find_roots(block)

    hashes = [F.xxhash64(F.lit(seed), name) for name in ("source", "target")]
    return (
        edges.select("source", "target", *hashes)
        .mapInArrow(find_roots_by_block, "node bigint, label bigint")
        .groupBy("node")
        .agg(F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label"))
    )
