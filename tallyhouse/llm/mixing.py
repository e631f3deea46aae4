"""Mixing sources to target weights by weighted fair queueing, in SQL functions alone.

Each source is a queue of its documents in shuffled order, repeated for every epoch. A document's
virtual finish time is the size of its queue up to and including it, divided by the source's target.
Sorted by that time the sources interleave, so that every prefix of the mix has their proportions,
and the mix is the prefix that fills the budget.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import text_hash, sanitize_text, word_count
from tallyhouse.llm.queues import get_shuffle_partitions, with_shuffled_prefix_sum
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.sources.scratch import materialize, materialize_and_aggregate

# Rows that agree in these are copies of one document, and are taken or left together.
_DOC_KEY = ["doc_id", "source", "text_hash"]


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    ``targets`` has each ``source`` with its ``source_size`` and ``target``. ``schedule`` has a row
    for each time that a document is taken, with its ``epoch`` and the size of the mix ``before``
    it, which is the order to train in.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def account(self) -> DataFrame:
        """Per measured row: its ``size``, its source's figures, ``repeats`` and the size taken."""
        counted = lookup_join(
            self.sizes, self._repeats(), _DOC_KEY, "left", null_safe=True
        )
        repeats = F.coalesce("repeats", F.lit(0))
        return lookup_join(counted, self.targets, ["source"], null_safe=True).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (repeats * F.col("size")).alias("taken"),
            "source",
            repeats.alias("repeats"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """The rows of the measured ``docs``, with all their columns, as often as each is taken."""
        repeats = broadcast_if_small(
            *materialize_and_aggregate(self._repeats(), F.count("*"))
        )
        boxed = docs.select("doc_id", "source", text_hash(), F.struct("*").alias("row"))
        taken = lookup_join(boxed, repeats, _DOC_KEY, null_safe=True)
        return taken.select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select(
            "row.*"
        )

    def _repeats(self) -> DataFrame:
        return self.schedule.groupBy(_DOC_KEY).agg(F.count("*").alias("repeats"))


def measure(
    docs: DataFrame, size: Callable[[Column], Column] = word_count
) -> DataFrame:
    """The ``size`` of each row's whole text; null is empty, and other columns are ignored.

    All planning is done on this narrow table.
    """
    sized = size(sanitize_text()).cast("long").alias("size")
    return materialize(docs.select("doc_id", "source", text_hash(), sized))


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give the sources, by code point with null last, the ``weight``s of ``cycle`` in turn."""
    sources = with_global_row_number(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    turn = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return sources.select("source", F.array(*map(F.lit, cycle))[turn].alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Share ``budget_share`` of the total size among the sources by their ``weight``.

    No document is taken more than ``max_epochs`` times; what a source cannot supply is shared among
    the others. Documents are taken whole, so a source may miss its target by about one of them, and
    the last is taken if at least half of it fits. Ties in time go by id and source, and the same
    ``seed`` gives the same mix.

    Null is a source like any other. A source without a positive weight and a document of size 0 are
    never taken. Repeated rows each add their size, and are taken equally often. No rows give an
    empty mix.
    """
    weight = F.coalesce(F.sum(F.col("weight").cast("double")), F.lit(0.0)).alias(
        "weight"
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.filter(F.col("weight") > 0).groupBy("source").agg(weight)
    sources = lookup_join(sources, weights, ["source"], "left", null_safe=True).fillna(
        0.0, ["weight"]
    )
    sources = materialize(sources)
    n_sources, total = sources.agg(F.count("*"), F.sum("source_size")).first()
    budget = budget_share * (total or 0)
    targets = broadcast_if_small(
        _allocate_budget(sources, budget, max_epochs), n_sources
    )
    timed = materialize(_compute_finish_times(sizes, targets, max_epochs, seed))
    return MixPlan(sizes, targets, _take_within_budget(timed, budget))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Raise the size per unit of weight until the sources that are not used up fill the budget."""
    supply = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level, n_open_before = 0.0, None
    while True:
        is_open = supply > weight * level
        sums = (
            F.count_if(is_open),
            F.sum(F.when(is_open, weight)),
            F.sum(F.when(~is_open, supply)),
        )
        n_open, open_weight, supplied = sources.filter(weight > 0).agg(*sums).first()
        if n_open in (0, n_open_before):
            target = F.least(supply.cast("double"), weight * level).alias("target")
            return sources.select("source", "source_size", target)
        level = max(level, (budget - (supplied or 0)) / open_weight)
        n_open_before = n_open


def _compute_finish_times(
    sizes: DataFrame, targets: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    documents = (
        sizes.filter(F.col("size") > 0)
        .groupBy(_DOC_KEY)
        .agg(F.sum("size").alias("size"))
    )
    # Unlike the source itself, a struct that holds it is never null.
    queued = documents.withColumn("queue", F.struct("source"))
    queued = with_shuffled_prefix_sum(
        queued, "queue", ["doc_id", "text_hash"], F.col("size"), seed
    )
    served = F.col("epoch") * F.col("source_size") + F.col("ahead") + F.col("size")
    return (
        lookup_join(
            queued, targets.filter(F.col("target") > 0), ["source"], null_safe=True
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .select(*_DOC_KEY, "size", "epoch", (served / F.col("target")).alias("finish"))
    )


def _take_within_budget(timed: DataFrame, budget: float) -> DataFrame:
    """Sort by ``finish`` in ranges and stop at the budget. Ranges beyond it are never sorted."""
    # The budget is spent at about time 1, and evenly until then. Later times share half the ranges.
    squeezed = 1 - 1 / (1 + F.col("finish"))
    timed = timed.withColumn(
        "range", F.floor(squeezed * 8 * get_shuffle_partitions(timed))
    )
    size = F.sum("size")
    before = F.sum(size).over(Window.orderBy("range")) - size
    # A few rows per shuffle partition, whatever the size of the data.
    ranges = (
        timed.groupBy("range")
        .agg(before.alias("before"))
        .filter(F.col("before") < budget)
    )
    in_order = Window.partitionBy("range").orderBy("finish", *_DOC_KEY, "epoch")
    so_far = size.over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timed.join(F.broadcast(ranges), "range")
        .repartitionByRange("range")
        .withColumn("before", F.col("before") + so_far - F.col("size"))
        .filter(F.col("before") + F.col("size") / 2 <= budget)
        .select(*_DOC_KEY, "size", "epoch", "finish", "before")
    )
