"""Count directed cycles of length two and three."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


def count_short_cycles(edges: DataFrame) -> DataFrame:
    """Count reciprocal edges (``n_mutual``) and directed triangles (``n_triangles``) per ``node``.

    Nodes with neither are omitted. ``edges`` must be distinct and have no self-loops. Each edge is
    stored at its lower-degree endpoint, and each cycle is found once, from its lowest-ranked node.
    A hub's adjacency list therefore holds only the few higher-degree hubs. No list is longer than
    ``sqrt(2 * n_edges)``, and neighbour pairs are never enumerated.
    """
    oriented_edges = materialize(
        _orient_by_degree(materialize(edges.select("source", "target")))
    )
    neighbours = materialize(
        oriented_edges.groupBy("low").agg(
            F.collect_list(F.when(F.col("goes_up"), F.col("high"))).alias("targets"),
            F.collect_list(F.when(~F.col("goes_up"), F.col("high"))).alias("sources"),
        )
    )
    with_neighbours = lookup_join(
        lookup_join(oriented_edges, neighbours, ["low"]),
        neighbours.toDF("high", "high_targets", "high_sources"),
        ["high"],
        "left",
    )
    third_nodes = F.when(
        F.col("goes_up"), F.array_intersect("high_targets", "sources")
    ).otherwise(F.array_intersect("high_sources", "targets"))
    is_mutual = F.col("goes_up") & F.array_contains("sources", F.col("high"))
    cycles = with_neighbours.select(
        F.concat(F.array("low", "high"), F.coalesce(third_nodes, F.array())).alias(
            "nodes"
        ),
        is_mutual.alias("is_mutual"),
    )
    # Both endpoints belong to all of an edge's triangles; each third node belongs to just one.
    is_endpoint = F.col("index") < 2
    return (
        cycles.select(
            F.posexplode("nodes").alias("index", "node"),
            "is_mutual",
            (F.size("nodes") - 2).alias("n_thirds"),
        )
        .filter(F.col("is_mutual") | (F.col("n_thirds") > 0))
        .groupBy("node")
        .agg(
            F.count_if(is_endpoint & F.col("is_mutual")).alias("n_mutual"),
            F.sum(F.when(is_endpoint, F.col("n_thirds")).otherwise(1)).alias(
                "n_triangles"
            ),
        )
    )


def _orient_by_degree(edges: DataFrame) -> DataFrame:
    """Orient edges by degree as ``low``, ``high`` and ``goes_up`` (true if ``low`` is the source).

    Only nodes with both incoming and outgoing edges are kept.
    """
    endpoints = F.stack(F.lit(2), "source", F.lit(True), "target", F.lit(False))
    degrees = materialize(
        edges.select(endpoints.alias("node", "is_source"))
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.count_if("is_source").alias("n_out"))
        .filter(F.col("n_out").between(1, F.col("degree") - 1))
        .drop("n_out")
    )
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint]
        )
    source, target = F.col("source"), F.col("target")
    source_is_low = F.array("source_degree", source) < F.array("target_degree", target)
    return edges.select(
        F.when(source_is_low, source).otherwise(target).alias("low"),
        F.when(source_is_low, target).otherwise(source).alias("high"),
        source_is_low.alias("goes_up"),
    )
