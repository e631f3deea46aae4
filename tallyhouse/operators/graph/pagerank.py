"""Weighted PageRank with a guaranteed relative error bound."""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph.edges import in_place, hint_shuffle_join
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import estimate_task_count
from tallyhouse.sources.scratch import materialize, materialize_and_aggregate, release

_STEPS_PER_PASS = 5

# Extrapolation nearly halves the step count, but only plain iteration is guaranteed to converge.
_EXTRAPOLATED_PASSES = 20

# Edges of high-degree nodes are salted into shards of about this size to spread them across tasks.
_PIECE_LINKS = 50_000


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``weight_out``, ``weight_in`` and the PageRank ``score`` for each ``node``.

    Scores sum to 1, and ``edges`` must have a positive ``weight``. Dangling nodes distribute their
    score uniformly. This only scales the solution of ``x = (1 - damping) + damping * inflow(x)``,
    so that system is solved instead and normalized at the end. Once a step changes no x by more
    than ``e * (1 - damping)``, the relative error of every x is at most e. Iteration stops when
    this bound puts every score within ``tolerance``.
    """
    edges = materialize(edges.select("source", "target", "weight"))
    zero_weight = F.col("weight") * 0
    endpoints = F.stack(
        F.lit(2), "source", "weight", zero_weight, "target", zero_weight, "weight"
    )
    n_links = F.count_if(F.col("weight_out") > 0) + 1
    nodes, total_links = materialize_and_aggregate(
        edges.select(endpoints.alias("node", "weight_out", "weight_in"))
        .groupBy("node")
        .agg(
            F.sum("weight_out").alias("weight_out"),
            F.sum("weight_in").alias("weight_in"),
            n_links.alias("n_links"),
        ),
        F.zeroifnull(F.sum("n_links")),
    )
    n_tasks = estimate_task_count(edges.sparkSession, total_links)
    convergence_threshold = (1 - damping) * tolerance / (2 + tolerance)

    state = checkpoint = nodes.select("node", "n_links", F.lit(1.0).alias("x0"))
    with in_place(_build_transitions(edges, nodes), n_tasks, "node", "piece") as links:
        for n_passes in count(1):
            # Every task reports metrics for its entire plan to the driver, so materialize each
            # step to truncate the lineage.
            for _ in range(_STEPS_PER_PASS):
                state = materialize(_add_next_iterate(state, n_tasks, links, damping))
                release(checkpoint)
                checkpoint = state
            iterates = [F.col(name) for name in state.columns[2:]]
            [(stats,)] = state.agg(_convergence_stats(iterates)).collect()
            if (stats["last_change"] or 0.0) <= convergence_threshold:
                break
            next_start = iterates[-1]
            if n_passes <= _EXTRAPOLATED_PASSES:
                next_start = _extrapolate(iterates, stats["products"])
            state = state.select("node", "n_links", next_start.alias("x0"))
    release(edges)
    score = (iterates[-1] / stats["total"]).alias("score")
    return nodes.drop("n_links").join(
        hint_shuffle_join(state.select("node", score)), "node"
    )


def _n_shards() -> Column:
    return F.ceil(F.col("n_links") / _PIECE_LINKS)


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the transition probability (``share``) from each ``node`` to each ``target``.

    Every node also gets a self-loop with a null ``share``. Self-loops retain nodes with no incoming
    edges and carry previous iterates forward without an extra join.
    """
    transitions = lookup_join(
        edges.withColumnRenamed("source", "node"), hint_shuffle_join(nodes), ["node"]
    ).select(
        "node",
        F.pmod(F.xxhash64("target"), _n_shards()).alias("piece"),
        "target",
        (F.col("weight") / F.col("weight_out")).alias("share"),
    )
    self_loops = nodes.select(
        "node", F.lit(0).alias("piece"), F.col("node").alias("target")
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _add_next_iterate(
    state: DataFrame, n_tasks: int, links: DataFrame, damping: float
) -> DataFrame:
    """Append the next iterate as a column after the previous iterates."""
    passthrough_cols = state.columns[1:]
    iterate_cols = state.columns[2:]
    sharded_state = state.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), _n_shards() - 1))
    )
    inflow = F.coalesce(F.sum(F.col(iterate_cols[-1]) * F.col("share")), F.lit(0.0))
    return (
        links.join(
            hint_shuffle_join(sharded_state.repartition(n_tasks, "node", "piece")),
            ["node", "piece"],
        )
        .groupBy(F.col("target").alias("node"))
        .agg(
            *(
                F.expr(f"max({name}) FILTER (WHERE share IS NULL) AS {name}")
                for name in passthrough_cols
            ),
            (1 - damping + damping * inflow).alias(f"x{len(iterate_cols)}"),
        )
    )


def _convergence_stats(iterates: list[Column]) -> Column:
    """Aggregate the last iterate's largest change and sum, and the inner products of all deltas."""
    deltas = [curr - prev for prev, curr in zip(iterates, iterates[1:])]
    return F.struct(
        F.max(F.abs(deltas[-1])).alias("last_change"),
        F.sum(iterates[-1]).alias("total"),
        F.array(*(F.sum(a * b) for a in deltas for b in deltas)).alias("products"),
    )


def _extrapolate(iterates: list[Column], inner_products: list[float]) -> Column:
    """Combine the iterates with weights that minimize the residual (reduced rank extrapolation)."""
    n_steps = len(iterates) - 1
    gram = np.reshape(inner_products, (n_steps, n_steps))
    weights = np.linalg.solve(
        gram / np.trace(gram) + 1e-13 * np.eye(n_steps), np.ones(n_steps)
    )
    return sum(
        x * float(weight) for x, weight in zip(iterates[1:], weights / weights.sum())
    )
