"""Node degree statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.ranking import count_histogram
from linetally.operators.skew import lookup_join
from linetally.storage.scratch import checkpoint, measure


def node_degrees(links: DataFrame) -> DataFrame:
    """Compute each node's out-degree, in-degree and mutual link count, and rank the nodes by in-degree."""
    is_ascending = F.col("src") < F.col("dst")
    node_pairs = links.groupBy(
        F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    ).agg(F.bool_or(is_ascending).alias("up"), F.bool_or(~is_ascending).alias("down"))
    degrees = checkpoint(
        node_pairs.select(
            F.inline(
                F.array(
                    _endpoint_struct("low", "up", "down"),
                    _endpoint_struct("high", "down", "up"),
                )
            )
        )
        .groupBy("node")
        .agg(
            F.count_if("outgoing").alias("out_degree"),
            F.count_if("incoming").alias("in_degree"),
            F.count_if(F.col("outgoing") & F.col("incoming")).alias("mutual"),
        )
    )
    degree_ranks = measure(
        count_histogram(degrees, count="in_degree").drop("keys")
    ).renamed("in_degree", "in_level")
    return lookup_join(degrees, degree_ranks, ["in_degree"])


def _endpoint_struct(node: str, outgoing: str, incoming: str) -> Column:
    return F.struct(
        F.col(node).alias("node"),
        F.col(outgoing).alias("outgoing"),
        F.col(incoming).alias("incoming"),
    )
