"""Connected components by randomized contraction, after Borůvka and after Bögeholz, Brand and Todor (ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.graph.links import (
    NumberedGraph,
    symmetrize_edges,
    relabel,
    to_undirected,
)
from linetally.operators.skew import lookup_join, with_group_totals
from linetally.storage.scratch import Measured, measure, stage


def connected_components(links: DataFrame) -> DataFrame:
    """Find weakly connected components, labelling each with its smallest node name."""
    graph = NumberedGraph.of(links)
    return graph.named(find_components_by_node_id(graph.links), "component", "node")


def find_components_by_node_id(edges: DataFrame) -> DataFrame:
    """Return ``[node, component, component_size]`` for materialized ``[src, dst]`` edges between numeric node IDs.

    Each iteration merges nodes that share a leader. Leaders are selected by hash, so the graph shrinks by a constant
    factor each time, and the number of iterations is logarithmic even for a single long chain.
    """
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leaders, edges = contract_graph(edges, draw=len(leader_mappings))
        leader_mappings.append(leaders)
    components = with_group_totals(
        resolve_leaders(leader_mappings),
        ["leader"],
        component=F.min("node"),
        component_size=F.count("*"),
    )
    return components.drop("leader")


def contract_graph(edges: DataFrame, draw: int) -> tuple[Measured, DataFrame]:
    """Run one contraction, returning the ``[node, leader]`` mapping and the materialized edges between leaders."""
    leaders = _pick_leaders(edges, draw)
    return leaders, stage(
        to_undirected(
            relabel(edges, leaders, "src", "dst").filter(F.col("src") != F.col("dst"))
        )
    )


def _pick_leaders(edges: DataFrame, draw: int) -> Measured:
    """Return a ``[node, leader]`` mapping, using ``draw`` as the hash seed.

    Each node's candidate is its lowest-hash neighbour. Its leader is either that candidate or the candidate's own
    candidate, whichever has the lower hash.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(draw), node_col)

    candidates = measure(
        symmetrize_edges(edges)
        .groupBy("src")
        .agg(F.min_by("dst", hash_node("dst")).alias("pick"))
    )
    two_hop_df = lookup_join(
        candidates.df, candidates.renamed("pick", "next_pick"), ["pick"]
    )
    leader = F.when(
        hash_node("pick") < hash_node("next_pick"), F.col("pick")
    ).otherwise(F.col("next_pick"))
    return measure(
        two_hop_df.select(F.col("src").alias("node"), leader.alias("leader"))
    )


def resolve_leaders(leader_mappings: list[Measured]) -> DataFrame:
    """Return each node's final leader as ``[node, leader]``, composing the mappings from smallest to largest."""
    resolved = leader_mappings[-1]
    for leaders in reversed(leader_mappings[:-1]):
        joined_df = lookup_join(
            leaders.df, resolved.renamed("leader", "final"), ["leader"], "left"
        )
        resolved = measure(
            joined_df.select("node", F.coalesce("final", "leader").alias("leader"))
        )
    return resolved.df
