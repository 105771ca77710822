"""Compare the graph algorithms with naive pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from linetally.graph import shared_referrers
from linetally.graph.components import connected_components
from linetally.graph.distances import hops_to_top_value
from linetally.queries import graph
from linetally.queries.inputs import LINKS
from linetally.session import overridden
from tests.conftest import LARGE_SCALE_CONF
from tests.helpers import assert_same_rows, make_df, rows, run_sql, to_tuples

EDGES_SCHEMA = "src string, dst string"


def build_adjacency(links):
    adjacency = defaultdict(set)
    for src, dst in links:
        adjacency[src].add(dst)
    return adjacency


def reverse_edges(links):
    return [(dst, src) for src, dst in links]


def build_undirected_adjacency(links):
    return dict(build_adjacency(links + reverse_edges(links)))


def distances_from(source, adjacency):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in adjacency[node].difference(distances):
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def plain_pagerank(links):
    adjacency = build_adjacency(links)
    nodes = list(build_undirected_adjacency(links))
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not adjacency[node]) / len(nodes),
        )
        for src, dst in links:
            contributions[dst] += scores[src] / len(adjacency[src])
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores.items()


def plain_components(links):
    adjacency = build_undirected_adjacency(links)
    components = {node: distances_from(node, adjacency) for node in adjacency}
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def plain_communities(links):
    adjacency = build_undirected_adjacency(links)
    labels = {node: node for node in adjacency}
    for _ in range(10):
        label_counts = {
            node: Counter(labels[neighbor] for neighbor in adjacency[node] | {node})
            for node in adjacency
        }
        labels = {
            node: max(sorted(counts), key=counts.get)
            for node, counts in label_counts.items()
        }
    community_sizes = Counter(labels.values())
    return [(node, label, community_sizes[label]) for node, label in labels.items()]


def plain_core(links):
    adjacency = build_undirected_adjacency(links)
    core = set(adjacency)
    while low_degree_nodes := {
        node for node in core if len(adjacency[node] & core) < 6
    }:
        core -= low_degree_nodes
    return [(node, len(adjacency[node] & core), len(adjacency[node])) for node in core]


def plain_hops(links):
    adjacency = build_adjacency(links)
    referrers = build_adjacency(reverse_edges(links))
    hops = distances_from(
        max(sorted(referrers), key=lambda node: len(referrers[node])), referrers
    )
    return [
        (
            node,
            distance,
            min(
                (
                    neighbor
                    for neighbor in adjacency[node]
                    if hops.get(neighbor) == distance - 1
                ),
                default=None,
            ),
        )
        for node, distance in hops.items()
    ]


REFERENCE_IMPLEMENTATIONS = {
    graph.pair_pagerank: plain_pagerank,
    graph.pair_components: plain_components,
    graph.pair_communities: plain_communities,
    graph.pair_dense_core: plain_core,
    graph.hops_to_top_value: plain_hops,
}


@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_iterative_algorithm_matches_reference(spark, data_dir, odd_dir, query, tables):
    input_dir, conf = (
        (odd_dir, LARGE_SCALE_CONF) if tables == "odd" else (f"{data_dir}/sf0.001", {})
    )
    expected = REFERENCE_IMPLEMENTATIONS[query](to_tuples(run_sql(input_dir, LINKS)))
    assert expected
    with overridden(spark, conf):
        assert_same_rows(rows(query(spark, input_dir)), expected)


def test_long_chain_is_one_connected_component(spark):
    chain = [(f"n{n:05d}", f"n{n + 1:05d}") for n in range(3000)]
    components_df = connected_components(make_df(spark, chain, EDGES_SCHEMA))
    assert rows(components_df.groupBy("component", "component_size").count()) == [
        ("n00000", 3001, 3001)
    ]


def test_hops_handles_long_chain_and_prefers_shorter_path_with_more_branches(spark):
    chain = [(f"n{n + 1:05d}", f"n{n:05d}") for n in range(3000)] + [
        ("n00000", "top"),
        ("top", "n02000"),
    ]
    branches = [
        (f"f{n + 1}", dst) for n in range(4) for dst in (f"f{n}", f"dead end {n}")
    ]
    cycle = [("into loop", "x"), ("x", "y"), ("y", "z"), ("z", "x")]
    links = (
        chain
        + branches
        + cycle
        + [
            ("f0", "top"),
            ("leaf", "top"),
            ("far", "n02999"),
            ("far", "f4"),
            ("behind", "far"),
        ]
    )
    assert_same_rows(
        rows(hops_to_top_value(make_df(spark, links, EDGES_SCHEMA))), plain_hops(links)
    )


@pytest.mark.parametrize("min_shared", [2, 4])
def test_shared_referrers_are_exact_with_blockwise_matching(
    spark, monkeypatch, min_shared
):
    monkeypatch.setattr(shared_referrers, "BLOCK_SIZE", 4)
    rng = random.Random(min_shared)
    links = [
        (f"k{key}", f"v{value}")
        for key in range(15)
        for value in rng.sample(range(40), rng.randint(2, 30))
    ]
    expected = [
        (
            a,
            b,
            len(referrers_a & referrers_b),
            len(referrers_a & referrers_b) / len(referrers_a | referrers_b),
        )
        for (a, referrers_a), (b, referrers_b) in combinations(
            sorted(build_adjacency(reverse_edges(links)).items()), 2
        )
        if len(referrers_a & referrers_b) >= min_shared
    ]
    assert_same_rows(
        rows(
            shared_referrers.co_referenced_values(
                make_df(spark, links, EDGES_SCHEMA), min_shared
            )
        ),
        expected,
    )


def test_hot_keys_do_not_cause_pair_explosion(spark):
    """Enumerating all value pairs for either of the two hot keys would produce five billion rows."""
    links = [
        (key, f"v{n:06d}")
        for n in range(100_000)
        for key in ("fan1", "fan2", f"k{n // 2}")
    ]
    pairs_df = shared_referrers.co_referenced_values(
        make_df(spark, links, EDGES_SCHEMA)
    )
    assert rows(pairs_df.groupBy("shared", "jaccard").count()) == [(3, 1.0, 50_000)]
