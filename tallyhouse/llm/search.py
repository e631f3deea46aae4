"""Exact top-k maximum inner product search, based on Li, Chan, Yiu and Mamoulis (2017).

Items are scanned in descending norm order, so a query terminates early once the product of the two
norms falls below its k-th best score. Vectors are rotated onto the items' singular vectors, which
concentrates most of an inner product in the leading components. That partial sum plus the product
of the residual norms is an upper bound on the score (Cauchy-Schwarz). Exact scores are computed
only for pairs that this bound does not prune.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.sources.scratch import materialize

# Fraction of the items' total squared norm captured by the leading components.
_LEADING_ENERGY = 0.9
# Slack added to bounds, relative to the product of the norms. Far exceeds any rounding error.
_TOLERANCE = 1e-9
# A task compares this many queries with at most this many items at a time.
_TILE_SIZE = 1024
_PAIR_BATCH_SIZE = 2**14


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if it is null or not finite."""
    return F.transform(
        vector, lambda x: F.when(_is_finite(x), F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip_own_id: bool = True,
    max_block_values: int = 2**22,
) -> DataFrame:
    """Return the top ``k`` items by inner product for each query.

    Both inputs need ``vec_id`` and ``vector``; other columns are ignored. The result has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, and is empty if either input is.

    Integer vectors get exact scores, which must fit in 64 bits; other vectors get doubles. Ties go
    to the smaller ``vec_id``. Rows are dropped if the id, the vector or any component is null or
    not finite. Short vectors are zero-padded. Duplicate items are preserved, while queries are
    deduplicated by id, keeping the greatest vector.

    Each task holds one query block and one item block, each of at most ``max_block_values`` values.
    Every query searches the block of highest-norm items first, and is then sent only to the blocks
    that could still improve its results.
    """
    element_types = (
        df.schema["vector"].dataType.elementType for df in (queries, items)
    )
    sql_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    items = with_global_row_number(
        _filter_valid_vectors(items, sql_type), [F.desc("norm"), "vec_id"]
    )
    max_vector = F.max(F.struct("vector", "norm")).alias("query")
    queries = _filter_valid_vectors(queries, sql_type).groupBy("vec_id").agg(max_vector)
    queries = materialize(queries.select(F.col("vec_id").alias("query_id"), "query.*"))

    shape_aggs = F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    n_items, item_dim = items.agg(*shape_aggs).first()
    n_queries, query_dim = queries.agg(*shape_aggs).first()
    dim = max(item_dim, query_dim)
    max_rows = max(1, max_block_values // dim)
    n_cores = items.sparkSession.sparkContext.defaultParallelism
    block_rows = min(max_rows, max(_TILE_SIZE, math.ceil(n_items / n_cores)))
    n_blocks = math.ceil(n_items / block_rows)
    n_query_blocks = n_queries // max_rows + 1
    items = items.withColumn("block", F.expr(f"(rank - 1) div {block_rows}"))
    queries = queries.withColumn(
        "query_block", F.pmod(F.xxhash64("query_id"), n_query_blocks)
    )
    search_cell = partial(
        _search_cell, *_compute_svd_rotation(items, dim), k, skip_own_id
    )

    def search_blocks(probes: DataFrame, item_blocks: DataFrame) -> DataFrame:
        replicated_items = item_blocks.withColumn(
            "query_block", _explode_range(0, n_query_blocks)
        )
        left, right = (
            df.groupBy("block", "query_block") for df in (probes, replicated_items)
        )
        return left.cogroup(right).applyInArrow(
            lambda query_table, item_table: search_cell(query_table, item_table),
            f"query_id bigint, vec_id bigint, score {sql_type}",
        )

    first_probes = queries.withColumns(
        {"block": F.lit(0).cast("long"), "bar": F.lit(-math.inf)}
    )
    matches = search_blocks(first_probes, items.filter(F.col("block") == 0))
    if n_blocks > 1:
        matches = materialize(matches)
        threshold = F.when(F.count("*") == k, F.min("score").cast("double")).alias(
            "bar"
        )
        max_norms = items.groupBy("block").agg(F.max("norm").alias("longest"))
        probes = (
            queries.join(matches.groupBy("query_id").agg(threshold), "query_id", "left")
            .fillna(-math.inf, ["bar"])
            .withColumn("block", _explode_range(1, n_blocks))
            .join(broadcast_if_small(materialize(max_norms), n_blocks), "block")
            .filter(F.col("norm") * F.col("longest") * (1 + _TOLERANCE) >= F.col("bar"))
        )
        matches = matches.unionByName(
            search_blocks(probes, items.filter(F.col("block") > 0))
        )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _is_finite(x: Column) -> Column:
    # Spark sorts NaN above infinity.
    return F.abs(x.cast("double")) < math.inf


def _explode_range(start: int, stop: int) -> Column:
    return F.explode(
        F.sequence(F.lit(start).cast("long"), F.lit(stop - 1).cast("long"))
    )


def _filter_valid_vectors(df: DataFrame, sql_type: str) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", _is_finite)
    ).select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast(f"array<{sql_type}>"),
        F.sqrt(squared_norm).alias("norm"),
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _compute_svd_rotation(items: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the items' right singular vectors and the number of leading components.

    The vectors are ordered by descending singular value.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(np.float64)
            gram += matrix.T @ matrix
        if gram.any():
            yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    entries = items.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    indices, values = entries.groupBy("cell").sum("value").toArrow().columns
    gram = np.zeros(dim * dim)
    gram[indices.to_numpy()] = values.to_numpy()
    axes, energy, _ = np.linalg.svd(gram.reshape(dim, dim), hermitian=True)
    return (
        axes,
        int(np.searchsorted(np.cumsum(energy), _LEADING_ENERGY * energy.sum())) + 1,
    )


def _search_cell(
    axes: np.ndarray,
    n_leading: int,
    k: int,
    skip_own_id: bool,
    queries: pa.Table,
    items: pa.Table,
) -> pa.Table:
    """Return each query's top ``k`` items in one block that meet its score threshold, ``bar``."""

    def prepare_arrays(table: pa.Table, id_column: str) -> list[np.ndarray]:
        """Return ids, vectors, norms, and reduced vectors for computing score upper bounds."""
        vectors = _to_matrix(table["vector"].combine_chunks(), len(axes))
        rotated = vectors @ axes
        norms = table["norm"].to_numpy()
        residual = np.linalg.norm(rotated[:, n_leading:], axis=1)
        reduced = np.column_stack(
            [rotated[:, :n_leading], residual, norms * math.sqrt(_TOLERANCE)]
        )
        return [table[id_column].to_numpy(), vectors, norms, reduced]

    item_arrays = prepare_arrays(items.sort_by("rank"), "vec_id")
    query_arrays = [
        *prepare_arrays(queries, "query_id"),
        queries["bar"].to_numpy().copy(),
    ]
    tiles = (
        [arr[i : i + _TILE_SIZE] for arr in query_arrays]
        for i in range(0, len(queries) + 1, _TILE_SIZE)
    )
    matches = [_scan(tile, item_arrays, k, skip_own_id) for tile in tiles]
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*matches)],
        ["query_id", "vec_id", "score"],
    )


def _scan(
    queries: list[np.ndarray], items: list[np.ndarray], k: int, skip_own_id: bool
) -> list[np.ndarray]:
    query_ids, query_vectors, query_norms, query_reduced, thresholds = queries
    item_ids, item_vectors, item_norms, item_reduced = items
    top_k = [np.empty(0, dtype) for dtype in (np.int64, np.int64, item_vectors.dtype)]
    start = 0
    while start < len(item_ids):
        active = np.flatnonzero(
            query_norms * item_norms[start] * (1 + _TOLERANCE) >= thresholds
        )
        if not len(active):
            break
        # Start with small batches, because nothing can be pruned until the thresholds rise.
        stop = start + min(_TILE_SIZE, max(start, 2 * k))
        upper_bounds = query_reduced[active] @ item_reduced[start:stop].T
        rows, cols = np.nonzero(upper_bounds >= thresholds[active, None])
        candidates = [top_k]
        for offset in range(0, len(rows), _PAIR_BATCH_SIZE):
            query_idx = active[rows[offset : offset + _PAIR_BATCH_SIZE]]
            item_idx = start + cols[offset : offset + _PAIR_BATCH_SIZE]
            scores = np.einsum(
                "ij,ij->i", query_vectors[query_idx], item_vectors[item_idx]
            )
            mask = (scores >= thresholds[query_idx]) & ~(
                skip_own_id & (query_ids[query_idx] == item_ids[item_idx])
            )
            candidates.append([query_idx[mask], item_ids[item_idx[mask]], scores[mask]])
        query_idx, candidate_ids, scores = map(np.concatenate, zip(*candidates))
        order = np.lexsort((candidate_ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = [arr[order[ranks < k]] for arr in (query_idx, candidate_ids, scores)]
        kth_idx = order[ranks == k - 1]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
        start = stop
    return [query_ids[top_k[0]], *top_k[1:]]
