"""Edge list transformations."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single pass, preserving other columns."""
    endpoints = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    return edges.select(endpoints, *edges.drop("source", "target").columns)


def hint_shuffle_join(nodes: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a per-node DataFrame, regardless of its size.

    Broadcasts go through the driver, and an iterative algorithm would create one per iteration.
    """
    return nodes.hint("shuffle_hash")


@contextmanager
def in_place(links: DataFrame, n_tasks: int, *keys: str) -> Iterator[DataFrame]:
    """Persist ``links`` in ``n_tasks`` partitions by ``keys`` for the duration of the context.

    Spark retains the partitioning of cached data, so joins on ``keys`` do not shuffle it again.
    Lost partitions are recomputed from lineage, so the source data must outlive the context.
    """
    links = links.repartition(n_tasks, *keys).persist(StorageLevel.DISK_ONLY)
    try:
        # The planner only sees a cache's partitioning after it has been materialized.
        links.count()
        yield links
    finally:
        links.unpersist()


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge using the ``node`` to ``label`` mapping in ``labels``."""
    for endpoint in ("source", "target"):
        endpoint_labels = labels.select(F.col("node").alias(endpoint), "label")
        labelled = lookup_join(edges, hint_shuffle_join(endpoint_labels), [endpoint])
        edges = labelled.withColumn(endpoint, F.col("label")).drop("label")
    return edges


def compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Resolve each ``node`` in the first level to its final label.

    Each level's labels are the next level's nodes. A label absent from the next level is kept, and
    ``level`` distinguishes it from a later label with the same id. Resolving from the last level
    backwards keeps all but the final join small.
    """
    resolved = levels[-1].select("node", "label", F.lit(len(levels) - 1).alias("level"))
    for level in reversed(range(len(levels) - 1)):
        parent_labels = hint_shuffle_join(resolved.toDF("label", "above", "level"))
        resolved = lookup_join(levels[level], parent_labels, ["label"], "left").select(
            "node",
            F.coalesce("above", "label").alias("label"),
            F.coalesce("level", F.lit(level)).alias("level"),
        )
    return resolved


def assign_group_ids(levels: list[DataFrame]) -> DataFrame:
    """Group by final label and return ``node``, ``group_id`` (minimum node) and ``group_size``."""
    labelled = materialize(compose_labels(levels))
    groups = labelled.groupBy("level", "label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    with_groups = lookup_join(labelled, hint_shuffle_join(groups), ["level", "label"])
    return with_groups.select("node", "group_id", "group_size")
