"""Community detection by synchronous label propagation (Raghavan, Albert and Kumara, 2007)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.graph.links import NumberedGraph, symmetrize_edges, to_undirected
from linetally.graph.routes import routes_along
from linetally.operators.counting import count_by_key
from linetally.operators.skew import with_group_totals
from linetally.storage.scratch import checkpoint

_ITERATIONS_PER_CHECKPOINT = 5


def communities(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities of closely linked nodes using label propagation.

    Each node starts with its own name as its label, then repeatedly adopts the most frequent label among itself and
    its neighbours. Ties go to the smallest label, so the result is deterministic.
    """
    graph = NumberedGraph.of(links)
    communities_df = with_group_totals(
        propagate_labels(graph, iterations), ["community"], community_size=F.count("*")
    )
    return graph.named(communities_df, "community", "node")


def propagate_labels(graph: NumberedGraph, iterations: int) -> DataFrame:
    """Run label propagation and return checkpointed ``[node, community]`` rows, both columns holding node IDs."""
    node_count = graph.names.rows
    # Encode vote count and tie-breaker as one number, since comparing a struct would force a sort in every iteration.
    score = F.col("cnt").cast(
        "bigint" if node_count < 2**31 else "decimal(19,0)"
    ) * node_count - F.col("community")
    self_loops = graph.nodes.select(
        F.col("node").alias("src"), F.col("node").alias("dst")
    )
    labels = graph.nodes.withColumn("community", F.col("node"))
    with routes_along(
        symmetrize_edges(to_undirected(graph.links)).unionByName(self_loops)
    ) as adjacency:
        for remaining_iterations in reversed(range(iterations)):
            messages = adjacency.send(labels, graph.names.bytes).drop("sender")
            # Without hot keys, one shuffle serves both aggregations; with them, pre-aggregate votes before shuffling.
            votes = count_by_key(
                messages if adjacency.hubs.rows else messages.repartition("node"),
                "node",
                "community",
            )
            labels = votes.groupBy("node").agg(
                F.max_by("community", score).alias("community")
            )
            if remaining_iterations % _ITERATIONS_PER_CHECKPOINT == 0:
                labels = checkpoint(labels)
    return labels
