"""Payment graph analysis: connected components, PageRank, cycles, communities and fund tracing.

Edges are built from the distinct 'done' transactions between two different customers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.payments import DONE, REVERSED, all_not_null, has_status
from tallyhouse.operators.graph.communities import louvain
from tallyhouse.operators.graph.components import connected_components
from tallyhouse.operators.graph.cycles import count_short_cycles
from tallyhouse.operators.graph.edges import symmetrize_edges, hint_shuffle_join
from tallyhouse.operators.graph.pagerank import pagerank
from tallyhouse.operators.graph.reachability import earliest_arrivals
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.payments import (
    RECEIVER,
    SENDER,
    filter_customer_to_customer,
    distinct_done_transactions,
)
from tallyhouse.sources.scratch import materialize

_EDGE_COLUMNS = {SENDER: "source", RECEIVER: "target"}


def build_payment_edges(transactions: DataFrame) -> DataFrame:
    """Return one directed edge per distinct sender-receiver pair."""
    payments = filter_customer_to_customer(transactions).filter(has_status(DONE))
    return payments.select(*_EDGE_COLUMNS).withColumnsRenamed(_EDGE_COLUMNS).distinct()


def build_weighted_edges(transactions: DataFrame) -> DataFrame:
    """Return the same edges as ``build_payment_edges``, with the payment count as ``weight``."""
    payments = distinct_done_transactions(
        filter_customer_to_customer(transactions)
    ).withColumnsRenamed(_EDGE_COLUMNS)
    return payments.groupBy("source", "target").agg(F.count("*").alias("weight"))


def account_components(transactions: DataFrame) -> DataFrame:
    """Find each account's connected component. Small components are isolated groups of accounts."""
    components = connected_components(build_payment_edges(transactions))
    return components.toDF("account_number", "component_id", "component_size")


def account_rank(transactions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each account's sent and received payment counts and its PageRank to within 0.1%."""
    ranks = pagerank(build_weighted_edges(transactions), damping)
    return ranks.toDF("account_number", "n_sent", "n_received", "score")


def payment_cycles(transactions: DataFrame) -> DataFrame:
    """Count the cycles of length two and three per account. Such cycles inflate turnover."""
    return count_short_cycles(build_payment_edges(transactions)).withColumnRenamed(
        "node", "account_number"
    )


def account_communities(transactions: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Detect communities with Louvain, identifying each by its lowest account number.

    ``internal_share`` is the fraction of an account's ``n_payments``, sent or received, whose
    counterparty is in the same community.
    """
    edges = materialize(build_weighted_edges(transactions))
    membership = materialize(louvain(edges, resolution))
    source_communities = membership.toDF("source", "community_id", "community_size")
    target_communities = membership.select(
        F.col("node").alias("target"), F.col("group_id").alias("partner_id")
    )
    labeled_edges = lookup_join(
        symmetrize_edges(edges), hint_shuffle_join(target_communities), ["target"]
    )
    labeled_edges = lookup_join(
        labeled_edges, hint_shuffle_join(source_communities), ["source"]
    )
    internal_weight = F.when(
        F.col("partner_id") == F.col("community_id"), F.col("weight")
    ).otherwise(0)
    return labeled_edges.groupBy(
        F.col("source").alias("account_number"), "community_id", "community_size"
    ).agg(
        F.sum("weight").alias("n_payments"),
        (F.sum(internal_weight) / F.sum("weight")).alias("internal_share"),
    )


def trace_reversed_funds(transactions: DataFrame) -> DataFrame:
    """Find accounts reachable by funds from reversed payments, with the earliest arrival time.

    A payment is disputed if its operation was reversed, and tainted if it is disputed or its sender
    received a tainted payment at or before the time it was sent.
    """
    reversed_operations = materialize(
        transactions.filter(has_status(REVERSED) & all_not_null("operation_id"))
        .select("operation_id", F.lit(True).alias("is_disputed"))
        .distinct()
    )
    positive_payments = filter_customer_to_customer(transactions).filter(
        F.col("amount") > 0
    )
    timestamped_payments = distinct_done_transactions(
        positive_payments, "transaction_dt"
    )
    payments = materialize(
        lookup_join(timestamped_payments, reversed_operations, ["operation_id"], "left")
        .withColumnsRenamed({**_EDGE_COLUMNS, "transaction_dt": "time"})
        .select("source", "target", "time", "is_disputed")
    )
    seeds = (
        payments.filter("is_disputed")
        .select("target", "time")
        .toDF("node", "reached_at")
    )
    tainted_senders = earliest_arrivals(payments, seeds).withColumnRenamed(
        "node", "source"
    )
    return (
        lookup_join(payments, tainted_senders, ["source"], "left")
        .filter(F.col("is_disputed") | (F.col("reached_at") <= F.col("time")))
        .groupBy(F.col("target").alias("account_number"))
        .agg(
            F.min("time").alias("reached_at"),
            F.count("*").alias("n_tainted"),
            F.count_if("is_disputed").alias("n_disputed"),
        )
    )
