"""Check graph operators and ticket flow jobs against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starmart.network.markets import airport_hub_scores, airport_market_regions
from starmart.operators import components
from starmart.operators.communities import find_communities
from starmart.operators.pagerank import pagerank
from starmart.operators.paths import find_shortest_paths
from tests.compare import sorted_rows, run_sql

WEIGHTED_EDGES_SCHEMA = "src long, dst long, weight long"
TICKET_FLOWS_SQL = """
    SELECT sourceairportid, destairportid, count(*)
    FROM ticket_transactions JOIN flights USING (flightid) JOIN routes USING (routeid)
    JOIN airports a ON a.airportid = sourceairportid
    JOIN airports b ON b.airportid = destairportid
    WHERE least(routeid, a.airportid, b.airportid) >= 0 AND a.airportid <> b.airportid
    GROUP BY ALL
"""


def reference_pagerank(edges, damping=0.85):
    """Compute PageRank from the dense random-walk transition matrix."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 512)[0]))


def modularity(edges, community):
    total = sum(weight for *_, weight in edges)
    volumes = Counter()
    for src, dst, weight in edges:
        volumes[community[src]] += weight
        volumes[community[dst]] += weight
    internal_weight = sum(
        weight for src, dst, weight in edges if community[src] == community[dst]
    )
    return internal_weight / total - sum(
        (volume / total / 2) ** 2 for volume in volumes.values()
    )


def test_connected_components_spanning_multiple_tasks(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    monkeypatch.setattr(components, "_EDGES_IN_MEMORY", 40)
    chain = list(range(600))
    spokes = [2**62 + spoke for spoke in range(300)]
    edges = [*pairwise(chain), *((spoke, -7) for spoke in spokes), (5, 5), (6, 5)]
    labelled_df = components.label_components(
        spark.createDataFrame(zip([*chain, *spokes, -7, 999]), "id long"),
        "id",
        spark.createDataFrame(edges, "src long, dst long"),
    )
    expected = [(node, 0, 600) for node in chain] + [
        (node, -7, 301) for node in [-7, *spokes]
    ]
    assert sorted_rows(labelled_df) == sorted([*expected, (999, 999, 1)])


def test_connected_components_of_grouped_random_graphs(spark):
    randrange = Random(7).randrange
    edges = [
        (graph, randrange(30), randrange(30))
        for graph in range(60)
        for _ in range(graph)
    ]
    expected = []
    for graph in range(60):
        component_by_node = {node: {node} for node in range(30)}
        for _, src, dst in (edge for edge in edges if edge[0] == graph):
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
        expected += [
            (graph, node, min(members), len(members))
            for node, members in component_by_node.items()
        ]
    labelled_df = components.label_components(
        spark.createDataFrame([row[:2] for row in expected], "graph long, id long"),
        "id",
        spark.createDataFrame(edges, "graph long, src long, dst long"),
        within=["graph"],
    )
    assert sorted_rows(labelled_df) == expected


def test_shortest_paths_prefer_lower_cost_over_fewer_hops(spark):
    randrange = Random(4).randrange
    edges = [(node, node + 1, 1) for node in range(14)]
    edges += [(randrange(20), randrange(20), 9 + randrange(32)) for _ in range(30)]
    expected = {(0, 0): 0, (7, 7): 0}
    for _ in range(20):
        for (origin, node), cost in list(expected.items()):
            for dst, weight in (
                (dst, weight) for src, dst, weight in edges if src == node
            ):
                expected[origin, dst] = min(
                    cost + weight, expected.get((origin, dst), 10**9)
                )
    paths_df = find_shortest_paths(
        spark.createDataFrame(
            [(0, 0, 0), (7, 7, 0)], "origin long, node long, cost long"
        ),
        spark.createDataFrame(edges, WEIGHTED_EDGES_SCHEMA),
        col("cost") + col("weight"),
    )
    assert {
        (origin, node): cost for origin, node, cost in sorted_rows(paths_df)
    } == expected


def test_pagerank_converges_on_long_cycle_with_disconnected_and_dangling_nodes(spark):
    cycle = [(node, (node + 1) % 25, 1) for node in range(25)]
    edges = [*cycle, (30, 0, 5), (30, 31, 1), (40, 41, 1), (41, 40, 1), (42, 40, 3)]
    scores_df = pagerank(
        spark.createDataFrame(edges, WEIGHTED_EDGES_SCHEMA), damping=0.6
    )
    assert dict(sorted_rows(scores_df)) == pytest.approx(
        reference_pagerank(edges, 0.6), rel=1e-7
    )


@pytest.mark.parametrize("sources", ["sample_dir", "awkward_dir"])
def test_hub_scores_match_reference_pagerank(spark, request, sources):
    source_dir = request.getfixturevalue(sources)
    flows = sorted_rows(run_sql(source_dir, TICKET_FLOWS_SQL))
    result = sorted_rows(airport_hub_scores(spark, source_dir))
    scores = {airport: score for airport, _, score in result}
    assert scores == pytest.approx(reference_pagerank(flows), rel=1e-7)
    for airport, inbound_tickets, _ in result:
        assert inbound_tickets == sum(
            weight for _, dst, weight in flows if dst == airport
        )


def test_loosely_linked_cliques_form_separate_communities(spark):
    cliques = [range(start, start + 6) for start in range(0, 24, 6)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(left[0], right[1], 1) for left, right in pairwise(cliques)]
    community = dict(
        sorted_rows(
            find_communities(spark.createDataFrame(edges, WEIGHTED_EDGES_SCHEMA))
        )
    )
    assert [len({community[node] for node in clique}) for clique in cliques] == [1] * 4
    assert len(set(community.values())) == 4


def sequential_louvain(edges):
    """Run standard Louvain: move single nodes until modularity converges, aggregate, and repeat."""
    total_volume = 2 * sum(weight for *_, weight in edges)
    adjacency = defaultdict(Counter)
    for src, dst, weight in edges:
        adjacency[src][dst] += weight
        adjacency[dst][src] += weight
    community = {node: node for node in adjacency}
    previous = None
    volumes = Counter({node: weights.total() for node, weights in adjacency.items()})
    while community != previous:
        previous = dict(community)
        for node, weights in adjacency.items():
            volumes[community[node]] -= weights.total()
            weight_to = Counter({community[node]: 0})
            for neighbour in weights.keys() - {node}:
                weight_to[community[neighbour]] += weights[neighbour]
            community[node] = max(
                weight_to,
                key=lambda c: total_volume * weight_to[c]
                - weights.total() * volumes[c],
            )
            volumes[community[node]] += weights.total()
    if len(set(community.values())) == len(community):
        return community
    merged = sequential_louvain(
        [(community[a], community[b], weight) for a, b, weight in edges]
    )
    return {node: merged[label] for node, label in community.items()}


def test_communities_converge_to_sequential_louvain_modularity(spark):
    randrange = Random(2).randrange
    edges = [
        (node, (node + 1 + randrange(12)) % 300, 1 + randrange(5))
        for node in [*range(300)] * 3
    ]
    edges += [(randrange(300), randrange(300), 1) for _ in range(400)]
    community = dict(
        sorted_rows(
            find_communities(spark.createDataFrame(edges, WEIGHTED_EDGES_SCHEMA))
        )
    )
    assert (
        modularity(edges, community)
        > modularity(edges, sequential_louvain(edges)) - 0.005
    )


def test_market_regions_have_higher_modularity_than_countries(spark, sample_dir):
    flows = sorted_rows(run_sql(sample_dir, TICKET_FLOWS_SQL))
    airports_sql = "SELECT airportid, country FROM airports WHERE airportid >= 0"
    country = dict(sorted_rows(run_sql(sample_dir, airports_sql)))
    result = airport_market_regions(spark, sample_dir).collect()
    region = {row.airportid: row.region_id for row in result}

    assert sorted(row.airportid for row in result) == sorted(country)
    assert all(region[region_id] == region_id for region_id in region.values())
    assert modularity(flows, region) > max(0.7, 2 * modularity(flows, country))
    internal_weight = sum(
        weight for src, dst, weight in flows if region[src] == region[dst]
    )
    assert sum(row.regional_tickets for row in result) == 2 * internal_weight


@pytest.mark.parametrize("job", [airport_hub_scores, airport_market_regions])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
