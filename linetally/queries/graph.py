"""Queries that treat ``pair_lines`` as a graph."""

from pyspark.sql import DataFrame, SparkSession

from linetally.graph import (
    communities,
    components,
    cores,
    degrees,
    distances,
    pagerank,
    shared_referrers,
    triangles,
)
from linetally.queries.inputs import LINKS, NEIGHBOURS, read_links

NODE_DEGREES_SQL = f"""
    SELECT n.src AS node, count(o.src) AS out_degree, count(i.src) AS in_degree, count(o.src || i.src) AS mutual,
        dense_rank() OVER (ORDER BY count(i.src) DESC)::INT AS in_level
    FROM {NEIGHBOURS} n
    LEFT JOIN {LINKS} o ON o.src = n.src AND o.dst = n.dst
    LEFT JOIN {LINKS} i ON i.src = n.dst AND i.dst = n.src
    GROUP BY n.src"""


def node_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each node's out-degree, in-degree and reciprocal edge count."""
    return degrees.node_degrees(read_links(spark, sf_dir))


CO_REFERENCED_VALUES_SQL = f"""
    WITH links AS (SELECT *, count(*) OVER (PARTITION BY dst) AS referrers FROM {LINKS})
    SELECT a.dst AS value_a, b.dst AS value_b, count(*) AS shared,
        count(*) / (max(a.referrers) + max(b.referrers) - count(*)) AS jaccard
    FROM links a JOIN links b ON a.src = b.src AND a.dst < b.dst
    GROUP BY a.dst, b.dst HAVING count(*) >= 3"""


def co_referenced_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of values with at least three referrers in common."""
    return shared_referrers.co_referenced_values(read_links(spark, sf_dir))


NODE_TRIANGLES_SQL = f"""
    WITH edges AS {NEIGHBOURS},
    closed AS (
        SELECT a.src, count(*) AS found
        FROM edges a JOIN edges b ON a.src = b.src AND a.dst < b.dst JOIN edges c ON c.src = a.dst AND c.dst = b.dst
        GROUP BY a.src)
    SELECT src AS node, degree, coalesce(found, 0) AS triangles,
        if(degree > 1, 2 * triangles / (degree * (degree - 1)), 0) AS clustering
    FROM (SELECT src, count(*) AS degree FROM edges GROUP BY src) LEFT JOIN closed USING (src)"""


def node_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each node's triangle count and clustering coefficient."""
    return triangles.node_triangles(read_links(spark, sf_dir))


def pair_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each node's PageRank using 20 iterations."""
    return pagerank.pagerank(read_links(spark, sf_dir))


def pair_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each node with its connected component."""
    return components.connected_components(read_links(spark, sf_dir))


def pair_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each node to a community using 10 iterations of label propagation."""
    return communities.communities(read_links(spark, sf_dir))


def pair_dense_core(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nodes in the graph's k-core for k = 6."""
    return cores.dense_core(read_links(spark, sf_dir))


def hops_to_top_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find a shortest path to the node with the highest in-degree from each node that can reach it."""
    return distances.hops_to_top_value(read_links(spark, sf_dir))
