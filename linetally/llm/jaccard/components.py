"""Connected components of the set similarity graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.graph.components import contract_graph, resolve_leaders
from linetally.llm.support.parcels import apply_per_shard
from linetally.llm.support.tasks import Columns, settle
from linetally.session import get_hot_key_threshold
from linetally.storage.scratch import measure


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return ``[node, component]`` for materialized ``[src, dst]`` edges. A component's ID is one of its nodes.

    The graph is contracted across the cluster until the remaining edges fit in a single task. This avoids the final
    iterations, each of which would cost several shuffles for only a few edges.
    """
    leader_mappings = []
    while links.count() > get_hot_key_threshold(links.sparkSession):
        leaders, links = contract_graph(links, draw=len(leader_mappings))
        leader_mappings.append(leaders)
    roots = apply_per_shard(
        links.withColumn("shard", F.lit(0)), _union_find, "node bigint, leader bigint"
    )
    return settle(
        (
            resolve_leaders([*leader_mappings, measure(roots)])
            if leader_mappings
            else roots
        ).toDF("node", "component")
    )


def _union_find(links: pa.Table) -> Columns:
    """Attach each root to its smallest neighbouring root and compress paths until no edge connects two trees."""
    nodes, endpoints = np.unique(
        np.concatenate([links["src"], links["dst"]]), return_inverse=True
    )
    (src, dst), parents = np.split(endpoints, 2), np.arange(len(nodes))
    while (roots_differ := parents[src] != parents[dst]).any():
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return {"node": nodes, "leader": nodes[parents]}
