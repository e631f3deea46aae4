"""Tests for graph algorithms using exact solutions and synthetic graphs with known structure."""

import itertools
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from unittest import mock

import numpy as np
import pytest

from tallyhouse.operators.graph import communities
from tallyhouse.operators.graph.components import connected_components
from tallyhouse.operators.graph.pagerank import pagerank
from tallyhouse.operators.graph.reachability import earliest_arrivals
from tallyhouse.plans.network import analysis, queries
from tallyhouse.plans.network.sql import WEIGHTED_LINKS
from tests.support import (
    assert_same_rows,
    final_plan,
    make_dataframe,
    payment,
    collect_rows,
    run_sql,
    stored_plans,
    transactions,
)


def test_connected_components_handles_chains_spanning_multiple_tasks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    rng = random.Random(0)
    nodes = rng.sample(range(-(2**62), 2**62, 2**20), 1600)
    chain = nodes[:1000]
    star = nodes[1000:1500]
    pairs = nodes[1500:]
    components = [chain, star, *zip(pairs[::2], pairs[1::2])]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *components[2:],
    ]
    rng.shuffle(edges)

    edges_df = make_dataframe(spark, edges, "source bigint, target bigint")
    components_df = connected_components(edges_df, block_size=100)
    assert_same_rows(
        components_df,
        [
            (node, min(members), len(members))
            for members in components
            for node in members
        ],
    )


@pytest.mark.parametrize("data", ["sample_dir", "rough_dir"])
def test_pagerank_matches_exact_solution_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    accounts, n_sent, n_received, scores = zip(
        *collect_rows(queries.account_rank(spark, data_dir))
    )

    n_nodes = len(accounts)
    node_index = {account: n for n, account in enumerate(accounts)}
    adjacency = np.zeros((n_nodes, n_nodes))
    for sender, receiver, count in collect_rows(run_sql(WEIGHTED_LINKS, data_dir)):
        adjacency[node_index[sender], node_index[receiver]] = count
    assert (tuple(adjacency.sum(axis=1)), tuple(adjacency.sum(axis=0))) == (
        n_sent,
        n_received,
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    exact = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition, np.full(n_nodes, 0.15 / n_nodes)
    )

    np.testing.assert_allclose(scores, exact, rtol=1e-3)
    assert sum(scores) == pytest.approx(1)


def test_pagerank_does_not_broadcast(spark):
    ring_df = spark.range(4).selectExpr(
        "id AS source", "(id + 1) % 4 AS target", "1L AS weight"
    )
    with stored_plans() as plans:
        ranks_df = pagerank(ring_df)

    assert not any("Broadcast" in plan for plan in [*plans, final_plan(ranks_df)])
    assert_same_rows(ranks_df, [(node, 1, 1, 0.25) for node in range(4)])


def test_pagerank_iterations_truncate_lineage_and_reuse_cached_edges(spark):
    ring_df = spark.range(4).selectExpr(
        "id AS source", "(id + 1) % 4 AS target", "1L AS weight"
    )
    with stored_plans() as plans:
        pagerank(ring_df)

    inflow_pattern = re.compile(r"partial_sum\(\S*(?: \* )?share")
    iteration_plans = [plan for plan in plans if inflow_pattern.search(plan)]
    assert [len(inflow_pattern.findall(plan)) for plan in iteration_plans] == [1] * 5
    assert all("InMemoryTableScan" in plan for plan in iteration_plans)


def test_pagerank_conserves_rank_when_skewed_source_is_split(spark):
    star = [(0, leaf, 1) for leaf in range(1, 10)]
    with mock.patch("tallyhouse.operators.graph.pagerank._PIECE_LINKS", 2):
        ranks_df = pagerank(
            make_dataframe(spark, star, "source bigint, target bigint, weight bigint")
        )

    expected_leaves = [(leaf, 0, 1, (1 + 0.85 / 9) / 10.85) for leaf in range(1, 10)]
    assert_same_rows(ranks_df, [(0, 9, 0, 1 / 10.85), *expected_leaves])


def test_reversed_funds_are_traced_only_forward_in_time(spark):
    rows = [
        payment(id="disputed", sender=1, receiver=2, at="2022-10-02"),
        payment(id="disputed", status="reversed", at=None),
        payment(id="same instant", sender=2, receiver=3, at="2022-10-02"),
        payment(id="too early", sender=2, receiver=4, at="2022-10-01"),
        payment(id="direct but late", sender=2, receiver=5, at="2022-10-09"),
        payment(id="roundabout but early", sender=3, receiver=5, at="2022-10-03"),
        payment(id="onward", sender=5, receiver=6, at="2022-10-04"),
    ]
    traced_df = analysis.trace_reversed_funds(transactions(spark, rows))
    assert_same_rows(
        [
            (account, reached_at.day, *counts)
            for account, reached_at, *counts in collect_rows(traced_df)
        ],
        [(2, 2, 1, 1), (3, 2, 1, 0), (5, 3, 2, 0), (6, 4, 1, 0)],
    )


def test_earliest_arrivals_converges_on_thousand_hop_chain(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )
    chain = random.Random(0).sample(range(10**6), 1001)
    times = [datetime(2022, 10, 1) + timedelta(seconds=hop // 7) for hop in range(1000)]
    chain_edges = list(zip(chain, chain[1:], times))
    pre_arrival_edges = [
        (node, -node - 1, ts - timedelta(seconds=1)) for _, node, ts in chain_edges
    ]
    edges_df = make_dataframe(
        spark,
        chain_edges + pre_arrival_edges,
        "source bigint, target bigint, time timestamp_ntz",
    )
    seed_row = (chain[0], times[0])

    seeds_df = make_dataframe(
        spark, [seed_row], "node bigint, reached_at timestamp_ntz"
    )
    arrivals_df = earliest_arrivals(edges_df, seeds_df)
    assert_same_rows(arrivals_df, [seed_row, *zip(chain[1:], times)])


def test_community_detection_recovers_cliques_despite_shared_hub(spark):
    cliques = [range(start, start + 8) for start in range(10, 70, 10)]
    edges = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    edges += [(account, 1) for clique in cliques for account in clique]
    edges += [(first[0], second[1]) for first, second in itertools.pairwise(cliques)]
    rows = [payment(sender=sender, receiver=receiver) for sender, receiver in edges]
    rows += [payment(sender=10, receiver=21)] * 50
    rows += [payment(sender=99, receiver=receiver) for receiver in (99, None, -1)]

    members = defaultdict(set)
    for account, community, *_ in collect_rows(
        analysis.account_communities(transactions(spark, rows))
    ):
        members[community].add(account)

    assert all(community == min(accounts) for community, accounts in members.items())
    assert sorted(sorted(accounts - {1}) for accounts in members.values()) == list(
        map(list, cliques)
    )


def test_louvain_converges_when_labels_propagate_slowly(spark):
    # Edge weights increase along the chain, so the last node's label must propagate to the first.
    chain = [(node, node + 1, 100 + node) for node in range(14)]
    edges_df = make_dataframe(
        spark, chain, "source bigint, target bigint, weight bigint"
    )
    with mock.patch.object(
        communities, "_move_half", wraps=communities._move_half
    ) as move_spy:
        communities_df = communities.louvain(edges_df, resolution=1e-6)

    assert_same_rows(communities_df, [(node, 0, 15) for node in range(15)])
    assert move_spy.call_count > 8


@pytest.mark.parametrize("piece_weight", [2, 50_000])
def test_louvain_joins_labels_to_edges_without_broadcast(spark, piece_weight):
    stars = [(hub, hub + leaf, 1) for hub in (0, 10) for leaf in range(1, 7)]
    edges_df = make_dataframe(
        spark, stars, "source bigint, target bigint, weight bigint"
    )
    with mock.patch.object(
        communities, "_PIECE_WEIGHT", piece_weight
    ), stored_plans() as plans:
        communities_df = communities.louvain(edges_df)

    iteration_plans = [plan for plan in plans if "max_by" in plan]
    assert iteration_plans and not any("Broadcast" in plan for plan in iteration_plans)
    assert_same_rows(
        communities_df, [(hub + n, hub, 7) for hub in (0, 10) for n in range(7)]
    )


@pytest.mark.parametrize(
    "group", [analysis.account_communities, analysis.account_components]
)
def test_groups_are_merged_and_labeled_without_broadcast(spark, group):
    stars = [
        payment(sender=hub + leaf, receiver=hub)
        for hub in (10, 20)
        for leaf in range(1, 7)
    ]
    with stored_plans() as plans:
        result_df = group(transactions(spark, stars))

    assert not any("Broadcast" in plan for plan in [*plans, final_plan(result_df)])
    assert not any("max_by" in plan and "sum(degree" in plan for plan in plans)
    expected = [(hub + n, hub, 7) for hub in (10, 20) for n in range(7)]
    assert_same_rows(result_df.select(result_df.columns[:3]), expected)


def test_sample_communities_meet_modularity_threshold(spark, sample_dir):
    rows_by_account = {
        row[0]: row
        for row in collect_rows(queries.account_communities(spark, sample_dir))
    }
    community = {account: row[1] for account, row in rows_by_account.items()}
    degree = Counter()
    internal_degree = Counter()
    volume = Counter()
    for sender, receiver, count in collect_rows(run_sql(WEIGHTED_LINKS, sample_dir)):
        for account in (sender, receiver):
            degree[account] += count
            volume[community[account]] += count
            internal_degree[account] += count * (
                community[sender] == community[receiver]
            )

    sizes = Counter(community.values())
    assert_same_rows(
        rows_by_account.values(),
        [
            (a, community[a], sizes[community[a]], n, internal_degree[a] / n)
            for a, n in degree.items()
        ],
    )
    null_model_share = sum(
        (community_volume / degree.total()) ** 2 for community_volume in volume.values()
    )
    assert internal_degree.total() / degree.total() - null_model_share > 0.55


@pytest.mark.parametrize("query", [queries.account_rank, queries.account_communities])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
