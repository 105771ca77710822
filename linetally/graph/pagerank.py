"""PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.graph.links import NumberedGraph
from linetally.graph.routes import routes_along
from linetally.operators.skew import with_group_totals
from linetally.storage.scratch import measure


def pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank score of each node.

    A score is the damped sum of the node's incoming contributions plus a uniform share of the remaining rank mass.
    That remainder includes the mass of dangling nodes (those with no outgoing links), so scores always sum to 1.
    """
    graph = NumberedGraph.of(links)
    node_count = max(graph.names.rows, 1)
    received_df = graph.nodes.withColumn("received", F.lit(0.0))
    score = F.lit(1 / node_count)
    with routes_along(
        with_group_totals(graph.links, ["src"], out_degree=F.count("*"))
    ) as adjacency:
        for _ in range(iterations):
            contributions = adjacency.send(
                received_df, graph.names.bytes, "left"
            ).groupBy("node")
            state = measure(
                contributions.agg(F.sum(score / F.col("out_degree")).alias("received")),
                sent=F.sum("received"),
            )
            base_score = (1 - damping * (state.totals["sent"] or 0)) / node_count
            received_df, score = state.df, base_score + damping * F.coalesce(
                "received", F.lit(0.0)
            )
    return graph.names.df.join(received_df, "node", "left").select(
        F.col("name").alias("node"), score.alias("score")
    )
