"""Compute the k-core of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.graph.links import symmetrize_edges, to_undirected
from linetally.graph.routes import routes_along
from linetally.operators.counting import count_by_key
from linetally.storage.scratch import measure


def dense_core(links: DataFrame, min_degree: int = 6) -> DataFrame:
    """Find the k-core: the largest subgraph in which every node has at least ``min_degree`` neighbours.

    Edge direction is ignored. Nodes below the threshold are pruned iteratively until none remain. The edges are never
    rewritten: each removed node just sends a degree decrement to its neighbours.
    """
    below_min_degree = F.col("core_degree") < min_degree
    with routes_along(symmetrize_edges(to_undirected(links))) as adjacency:
        degrees = (
            count_by_key(adjacency.edges, "src")
            .select("src", "cnt", "cnt")
            .toDF("node", "core_degree", "degree")
        )
        remaining = measure(degrees, leaving=F.count_if(below_min_degree))
        while remaining.totals["leaving"]:
            decrements = remaining.df.filter(below_min_degree).select(
                "node", F.lit(-1).alias("core_degree")
            )
            updated_degrees = (
                adjacency.send(decrements, remaining.bytes)
                .unionByName(
                    remaining.df.filter(~below_min_degree), allowMissingColumns=True
                )
                .groupBy("node")
                .agg(
                    F.sum("core_degree").alias("core_degree"),
                    F.max("degree").alias("degree"),
                )
                .filter(F.col("degree").isNotNull())
            )
            remaining = measure(updated_degrees, leaving=F.count_if(below_min_degree))
    return remaining.df
