"""Community detection by modularity optimization."""

import math
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph.edges import (
    symmetrize_edges,
    in_place,
    assign_group_ids,
    hint_shuffle_join,
    relabel,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import estimate_task_count
from tallyhouse.sources.scratch import (
    advance_state,
    materialize,
    materialize_and_aggregate,
    release,
)

# A hub's edges are salted into shards of roughly this weight to spread them across tasks.
_PIECE_WEIGHT = 50_000


def louvain(
    edges: DataFrame, resolution: float = 1.0, min_gain: float = 0.002
) -> DataFrame:
    """Return each ``node`` with its community's ``group_id`` (minimum node id) and ``group_size``.

    Runs a parallel Louvain method (Blondel et al., 2008) on ``edges``, which need a ``weight`` and
    are treated as undirected. Nodes move to the neighbouring community with the highest modularity
    gain until the gain drops below ``min_gain``. Communities then become the nodes of the next
    level, until a whole level gains less than that. Modularity discounts edges expected from degree
    alone, so a hub does not merge everything into one community. A higher ``resolution`` produces
    smaller communities.
    """

    def sum_edge_weights(ties: DataFrame) -> DataFrame:
        return ties.groupBy("source", "target").agg(F.sum("weight").alias("weight"))

    ties = materialize(
        sum_edge_weights(symmetrize_edges(edges.select("source", "target", "weight")))
    )
    levels = []
    while True:
        labels, gain = _move_until_converged(ties, resolution, min_gain)
        levels.append(labels)
        if gain < min_gain:
            release(ties)
            return assign_group_ids(levels)
        ties = advance_state(
            ties, lambda current: sum_edge_weights(relabel(current, levels[-1]))
        )


def _move_until_converged(
    ties: DataFrame, resolution: float, min_gain: float
) -> tuple[DataFrame, float]:
    """Run one level's local moving phase and return its labels and approximate modularity gain.

    Stops when either the potential gain of the remaining moves or the actual gain of a full pass
    over the nodes is below ``min_gain``. The second check is needed because simultaneous moves can
    cancel out. Modularity is bounded, so the loop always terminates.
    """
    degrees, (n_edges, total_degree) = materialize_and_aggregate(
        ties.groupBy(F.col("source").alias("node")).agg(
            F.sum("weight").alias("degree"), F.count("*").alias("n_ties")
        ),
        F.array(F.zeroifnull(F.sum("n_ties")), F.coalesce(F.sum("degree"), F.lit(1))),
    )
    n_tasks = estimate_task_count(ties.sparkSession, n_edges)
    state = degrees.select("node", "degree", F.col("node").alias("label"))
    metrics = F.array(F.zeroifnull(F.sum("fit")), 2 * F.zeroifnull(F.sum("gain")))
    # Modularity before each iteration, up to an additive constant.
    history = []
    with in_place(_build_adjacency(ties, degrees), n_tasks, "target", "piece") as links:
        move = partial(
            _move_half, n_tasks=n_tasks, links=links, penalty=resolution / total_degree
        )
        for turn in count():
            state = advance_state(state, partial(move, turn=turn))
            [((total_score, potential_gain),)] = state.agg(metrics).collect()
            history.append(total_score / total_degree)
            recent_gain = (
                history[-1] - history[-3] if turn > 1 and turn % 2 == 0 else math.inf
            )
            if turn > 0 and min(potential_gain / total_degree, recent_gain) < min_gain:
                break
    release(degrees)
    return state.select("node", "label"), history[-1] - history[0]


def _n_shards() -> Column:
    return F.greatest(F.ceil(F.col("degree") / _PIECE_WEIGHT).cast("long"), F.lit(1))


def _piece(hash_col: str) -> Column:
    return F.pmod(F.xxhash64(hash_col), _n_shards())


def _build_adjacency(ties: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return non-loop edges per ``node``, with its ``degree`` and the target shard (``piece``)."""
    degrees = hint_shuffle_join(degrees.select("node", "degree"))
    links = ties.filter(F.col("source") != F.col("target")).withColumnRenamed(
        "source", "node"
    )
    links = lookup_join(links, degrees.withColumnRenamed("node", "target"), ["target"])
    return lookup_join(
        links.withColumn("piece", _piece("node")).drop("degree"), degrees, ["node"]
    )


def _move_half(
    state: DataFrame, n_tasks: int, links: DataFrame, penalty: float, turn: int
) -> DataFrame:
    """Move half of the nodes to their best community.

    Also returns each node's score before the move (``fit``) and potential ``gain``. Moving all
    nodes at once would make neighbours swap labels indefinitely, so the two halves alternate and
    are reassigned by hash every two iterations.
    """
    volumes = state.groupBy("label").agg(F.sum("degree").alias("volume"))
    members = lookup_join(
        state.select("node", "degree", "label"), hint_shuffle_join(volumes), ["label"]
    )
    # Materialize, or each of the many tasks over the edges would also report this join's metrics.
    members = materialize(members)
    shards = F.explode(F.sequence(F.lit(0), _n_shards() - 1)).alias("piece")
    neighbours = members.select(
        F.col("node").alias("target"), shards, "label", "volume"
    )
    neighbours = hint_shuffle_join(neighbours.repartition(n_tasks, "target", "piece"))
    candidates = (
        links.join(neighbours, ["target", "piece"])
        .select(
            "node", "degree", "label", "volume", "weight", F.lit(False).alias("stays")
        )
        .unionByName(members.withColumns({"weight": F.lit(0), "stays": F.lit(True)}))
        # Co-locate a node's candidates so that only the best one goes through the next shuffle.
        .withColumn("piece", _piece("label"))
        .repartition(n_tasks, "node", "piece")
        .groupBy("node", "piece", "degree", "label", "volume")
        .agg(F.sum("weight").alias("weight"), F.bool_or("stays").alias("stays"))
    )

    degree = F.col("degree")
    is_current = F.col("stays")
    volume_without_node = F.col("volume") - F.when(is_current, degree).otherwise(0)
    score = F.col("weight") - penalty * degree * volume_without_node
    # Break ties by label hash so that the result does not depend on row order.
    best = F.max_by("label", score * (1 + F.hash("label") * 1e-16))
    is_active = F.pmod(F.xxhash64("node", F.lit(turn // 2)), F.lit(2)) == turn % 2
    current_score = F.max(F.when(is_current, score))
    return candidates.groupBy("node", "degree").agg(
        F.when(is_active, best)
        .otherwise(F.max(F.when(is_current, F.col("label"))))
        .alias("label"),
        current_score.alias("fit"),
        (F.max(score) - current_score).alias("gain"),
    )
