"""Triangle counts and local clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.graph.links import explode_endpoints, to_undirected
from linetally.operators.counting import count_by_key
from linetally.operators.skew import lookup_join, salted_join
from linetally.storage.scratch import Measured, checkpoint, measure


def node_triangles(links: DataFrame) -> DataFrame:
    """Compute each node's triangle count and local clustering coefficient.

    Edges are oriented towards their higher-degree endpoint. This bounds out-degree by sqrt(2 * edges) and leaves hubs
    with almost no out-neighbours. Each triangle is found once, as a common out-neighbour of an edge's endpoints.
    """
    edges = checkpoint(to_undirected(links))
    degrees = measure(count_by_key(explode_endpoints(edges), "node")).renamed(
        "node", "degree"
    )
    oriented_edges = checkpoint(_orient_edges_by_degree(edges, degrees))
    adjacency_lists = checkpoint(
        oriented_edges.groupBy("src").agg(F.collect_list("dst").alias("onward"))
    )
    with_dst_neighbours = salted_join(
        oriented_edges, adjacency_lists.toDF("dst", "far_onward"), ["dst"]
    )
    triangles = with_dst_neighbours.join(adjacency_lists, "src").select(
        "src",
        "dst",
        F.explode(F.array_intersect("onward", "far_onward")).alias("third"),
    )
    triangle_nodes = triangles.select(
        F.explode(F.array("src", "dst", "third")).alias("node")
    )
    degree = F.col("degree")
    triangle_count = F.coalesce("cnt", F.lit(0))
    clustering = F.when(
        degree > 1, 2 * triangle_count / degree / (degree - 1)
    ).otherwise(0.0)
    return degrees.df.join(count_by_key(triangle_nodes, "node"), "node", "left").select(
        "node",
        degree,
        triangle_count.alias("triangles"),
        clustering.alias("clustering"),
    )


def _orient_edges_by_degree(edges: DataFrame, degrees: Measured) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, degrees.renamed(endpoint, f"{endpoint}_degree"), [endpoint]
        )
    keep_direction = F.col("src_degree") <= F.col("dst_degree")
    return edges.select(
        F.when(keep_direction, F.col("src")).otherwise(F.col("dst")).alias("src"),
        F.when(keep_direction, F.col("dst")).otherwise(F.col("src")).alias("dst"),
    )
