"""Tests for the graph algorithms against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from forumlake.engagement.queries import tag_communities
from forumlake.operators.communities import modularity_communities
from forumlake.operators.graphs import resolve_chains, connected_components
from forumlake.operators.pagerank import pagerank
from forumlake.sources.literals import literal_table
from forumlake.specification import with_shared_terms
from forumlake.threads.queries import user_expertise_rank
from tests.compare import assert_same_rows, open_dump

EDGE_SCHEMA = "source bigint, target bigint"
WEIGHTED_EDGE_SCHEMA = f"{EDGE_SCHEMA}, weight bigint"


def compute_reference_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = start
                frontier += neighbours[node]
    return component_ids


def assert_pagerank_matches_reference(rows, edges):
    index = {
        node: i
        for i, node in enumerate(
            sorted({endpoint for edge in edges for endpoint in edge[:2]})
        )
    }
    num_nodes = len(index)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[index[target], index[source]] = weight
    incoming = weights.sum(1)
    outgoing = weights.sum(0)
    transition = np.where(
        outgoing > 0, weights / np.maximum(outgoing, 1), 1 / num_nodes
    )
    ranks = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition, np.full(num_nodes, 0.15 / num_nodes)
    )
    assert {row[0]: row[1:3] for row in rows} == {
        node: (incoming[i], outgoing[i]) for node, i in index.items()
    }
    assert {row[0]: row[3] for row in rows} == pytest.approx(
        {node: ranks[i] for node, i in index.items()}, rel=1e-8
    )


def validate_communities_and_get_modularity(rows, edges):
    """Check that communities are connected, labelled by their smallest node and locally optimal; return modularity."""
    community = {node: label for node, _, label in rows}
    internal_edges = [(a, b) for a, b, _ in edges if community[a] == community[b]]
    assert (
        len(rows) == len(community)
        and compute_reference_components(internal_edges) == community
    )

    degree = Counter()
    volume = Counter()
    node_community_weight = Counter()
    community_pair_weight = Counter()
    for a, b, weight in edges:
        for node, other in ((a, b), (b, a)):
            degree[node] += weight
            volume[community[node]] += weight
            node_community_weight[node, community[other]] += weight
            community_pair_weight[community[node], community[other]] += weight
    assert {node: weight for node, weight, _ in rows} == degree
    total = degree.total()
    for node, other in itertools.product(community, volume):
        if (current := community[node]) != other:
            expected_delta = (
                degree[node] * (volume[other] - volume[current] + degree[node]) / total
            )
            assert (
                2
                * (
                    node_community_weight[node, other]
                    - node_community_weight[node, current]
                    - expected_delta
                )
                / total
                <= 0.001
            )
    for a, b in itertools.combinations(volume, 2):
        assert (
            2 * (community_pair_weight[a, b] - volume[a] * volume[b] / total) / total
            <= 0.001
        )
    return sum(
        community_pair_weight[label, label] / total - (volume[label] / total) ** 2
        for label in volume
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(1000, 1300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((leaf, 50) for leaf in range(40)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
    ]
    actual = connected_components(
        literal_table(spark, [*edges, (99, 99), (98, None)], EDGE_SCHEMA)
    )
    assert_same_rows(
        actual.collect(), list(compute_reference_components(edges).items())
    )


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    pointers = {node: node + 1 for node in range(130)} | {
        200: 201,
        201: 202,
        202: 201,
        300: 64,
    }
    expected = [(source, source + 1, 130, 130 - source) for source in range(130)]
    expected += [
        (300, 64, 130, 67),
        (200, 201, None, None),
        (201, 202, None, None),
        (202, 201, None, None),
    ]
    assert_same_rows(
        resolve_chains(literal_table(spark, pointers.items(), EDGE_SCHEMA)).collect(),
        expected,
    )


def test_pagerank_handles_hubs_rank_sinks_and_dangling_nodes(spark, as_if_huge):
    edges = [(0, leaf, leaf) for leaf in range(1, 30)] + [
        (leaf, 50, 1) for leaf in range(1, 20)
    ]
    edges += [
        (50, 51, 1),
        (51, 50, 3),
        (25, 100, 1),
        *((100 + i, 100 + (i + 1) % 5, 1) for i in range(5)),
    ]
    assert_pagerank_matches_reference(
        pagerank(literal_table(spark, edges, WEIGHTED_EDGE_SCHEMA)).collect(), edges
    )


def test_expertise_rank_matches_stationary_pagerank(spark, sample_dumps, odd_dump):
    sql = """SELECT q.owner_user_id, a.owner_user_id, count(*) FROM answers a JOIN questions q ON a.parent = q.id
             WHERE q.owner_user_id <> a.owner_user_id GROUP BY ALL"""
    for source in (str(sample_dumps / "sf0.01"), odd_dump):
        edges = open_dump(source).execute(with_shared_terms(sql)).fetchall()
        assert_pagerank_matches_reference(
            user_expertise_rank(spark, source).collect(), edges
        )


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(1, 2, 1)], id="one edge"),
        pytest.param(
            [(a, b, 1) for a in range(3) for b in range(3, 6)], id="bipartite"
        ),
        pytest.param([(i, (i + 1) % 9, 1) for i in range(9)], id="ring"),
    ],
)
def test_communities_converge_with_tied_modularity_gains(spark, edges):
    validate_communities_and_get_modularity(
        modularity_communities(
            literal_table(spark, edges, WEIGHTED_EDGE_SCHEMA)
        ).collect(),
        edges,
    )


def get_tag_edges(source):
    sql = """SELECT a.tag, b.tag, count(*) FROM questions JOIN post_tags a USING (id) JOIN post_tags b USING (id)
             WHERE a.tag < b.tag GROUP BY ALL"""
    return open_dump(source).execute(with_shared_terms(sql)).fetchall()


def test_tag_communities_have_high_modularity_on_sample(spark, sample_dumps):
    source = str(sample_dumps / "sf0.01")
    assert (
        validate_communities_and_get_modularity(
            tag_communities(spark, source).collect(), get_tag_edges(source)
        )
        >= 0.4
    )


def test_tag_communities_handle_edge_case_rows(spark, odd_dump, as_if_huge):
    validate_communities_and_get_modularity(
        tag_communities(spark, odd_dump).collect(), get_tag_edges(odd_dump)
    )
