"""Tests of the graph algorithms against Python references, on chains, hubs and random graphs."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from unittest.mock import Mock

import pytest

from callmetrics.operators.graph import components
from callmetrics.operators.graph.components import (
    connected_components,
    cyclic_components,
)
from callmetrics.operators.graph.pagerank import pagerank
from callmetrics.operators.graph.paths import find_nearest_sources
from callmetrics.plans.risk import payment_influence_rank
from tests.support.compare import assert_same_rows, frame, to_tuples
from tests.support.exports import run_sql

EDGES_SCHEMA = "src bigint, dst bigint"

PAYMENTS_SQL = """
    SELECT * FROM (
        SELECT owner_user_id AS payer, provider_user_id AS payee, total_cost_tokens AS tokens
        FROM (SELECT DISTINCT * FROM audio_calls)
        UNION ALL
        SELECT sender_user_id, user_id, tip_amount_tokens
        FROM (SELECT DISTINCT * FROM tips) JOIN providers p ON p.id = provider_id
    )
    WHERE payer != payee AND tokens > 0
"""


def compute_shortest_distances(edges: list[tuple], source: int) -> dict[int, int]:
    successors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for successor in successors[node]:
            if successor not in distances:
                distances[successor] = distances[node] + 1
                queue.append(successor)
    return distances


def add_reverse_edges(edges: list[tuple]) -> list[tuple]:
    return edges + [(dst, src) for src, dst in edges]


def find_strongly_connected_components(edges: list[tuple]) -> list[tuple]:
    reachable = {
        node: compute_shortest_distances(edges, node) for edge in edges for node in edge
    }
    sccs = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    return [
        (n, min(scc), len(scc))
        for n, scc in sccs.items()
        if len(scc) > 1 or (n, n) in edges
    ]


def power_iteration(edges: list[tuple], iterations: int) -> dict[int, float]:
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        new_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for src, dst, weight in edges:
            new_scores[dst] += 0.85 * scores[src] * weight / out_weights[src]
        scores = new_scores
    return scores


def generate_random_edges(num_edges: int, nodes: range) -> list[tuple]:
    rng = random.Random(3)
    return [(rng.choice(nodes), rng.choice(nodes)) for _ in range(num_edges)]


def test_connected_components_on_chain_hub_and_random_graph(spread):
    chain = list(pairwise(range(1000, 2000)))
    hub = [(2**40, leaf) for leaf in range(-60, 0)]
    edges = chain + hub + generate_random_edges(70, range(120))
    result_df = connected_components(frame(spread, EDGES_SCHEMA, edges))
    assert_same_rows(
        result_df, find_strongly_connected_components(add_reverse_edges(edges))
    )


def test_cyclic_components_exclude_paths_between_cycles(spread):
    ring = list(pairwise([*range(1000, 1060), 1000]))
    bridge = list(pairwise([1005, 2000, 2001, 2002, 3000]))
    edges = ring + bridge + [(3000, 3001), (3001, 3000), (2001, 2001), (1010, 1010)]
    edges += generate_random_edges(70, range(50))
    result_df = cyclic_components(frame(spread, EDGES_SCHEMA, edges))
    assert_same_rows(result_df, find_strongly_connected_components(edges))


@pytest.mark.parametrize(
    ("edges", "members", "most_passes"),
    [
        pytest.param(list(pairwise([*range(1000), 0])), 1000, 40, id="ring"),
        pytest.param(
            add_reverse_edges(list(pairwise(range(1000)))), 1000, 40, id="two-way chain"
        ),
        pytest.param(list(pairwise(range(1000))), 0, 40, id="chain"),
    ],
)
def test_long_paths_converge_in_few_iterations(
    spark, monkeypatch, edges, members, most_passes
):
    propagation_spy = Mock(wraps=components._spread)
    monkeypatch.setattr(components, "_spread", propagation_spy)
    result_df = cyclic_components(frame(spark, EDGES_SCHEMA, edges))
    assert_same_rows(result_df, [(node, 0, 1000) for node in range(members)])
    assert propagation_spy.call_count <= most_passes


def test_nearest_source_breaks_ties_by_lowest_id(spread):
    edges = (
        list(pairwise(range(100, 113)))
        + generate_random_edges(60, range(40))
        + [(500, 501)]
    )
    sources = [100, 112, 3, 17, 900]
    distances = {
        source: compute_shortest_distances(add_reverse_edges(edges), source)
        for source in sources
    }
    expected = [
        (
            node,
            *min(
                (hops[node], source)
                for source, hops in distances.items()
                if node in hops
            ),
        )
        for node in set().union(*distances.values())
    ]
    sources_df = frame(spread, "node bigint", [(source,) for source in sources])
    result_df = find_nearest_sources(frame(spread, EDGES_SCHEMA, edges), sources_df)
    assert_same_rows(result_df.select("node", "hops", "source"), expected)


@pytest.mark.parametrize("steps", [0, 1, 6])
def test_pagerank_with_cycles_and_dangling_nodes(spread, steps):
    edges = [
        (src, dst, 1 + n % 7)
        for n, (src, dst) in enumerate(generate_random_edges(60, range(40)))
    ]
    result_df = pagerank(
        frame(spread, f"{EDGES_SCHEMA}, weight int", edges), steps, 0.85
    )
    assert dict(to_tuples(result_df)) == pytest.approx(
        power_iteration(edges, steps), rel=1e-10
    )


def test_payment_influence_matches_twenty_pagerank_iterations(spark, awkward_dir):
    scores = dict(to_tuples(payment_influence_rank(spark, awkward_dir)))
    expected = power_iteration(to_tuples(run_sql(awkward_dir, PAYMENTS_SQL)), 20)
    assert scores == pytest.approx(expected, rel=1e-10)
    assert sum(scores.values()) == pytest.approx(1)
