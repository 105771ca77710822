"""Build edge lists from key-value pairs and convert them to the representations the graph algorithms use."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.ordering import add_row_numbers
from linetally.operators.skew import lookup_join
from linetally.session import shuffles_sized_for
from linetally.storage.scratch import Measured, checkpoint, measure


def build_links(pairs: DataFrame) -> DataFrame:
    """Return distinct ``[src, dst]`` links from keys to values, dropping empty endpoints and self-loops."""
    key, value = F.col("key"), F.col("value")
    valid_pairs = pairs.filter((key != "") & (value != "") & (key != value))
    return valid_pairs.select(key.alias("src"), value.alias("dst")).distinct()


def to_undirected(links: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges, with the smaller endpoint as ``src``."""
    return links.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.select(
        F.inline(F.array(_edge_struct("src", "dst"), _edge_struct("dst", "src")))
    )


def reverse_links(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one ``node`` row per endpoint."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node"))


def relabel(df: DataFrame, labels: Measured, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` using a ``[node, label]`` lookup table, which must cover every node."""
    for column in columns:
        labelled_df = lookup_join(df, labels.renamed(column, "_label"), [column])
        df = labelled_df.withColumn(column, F.col("_label")).drop("_label")
    return df


@dataclass(frozen=True)
class NumberedGraph:
    """A graph with integer node IDs assigned from 1 in name order. IDs shuffle and compare much faster than names."""

    names: Measured
    links: DataFrame
    link_count: int

    @classmethod
    def of(cls, links: DataFrame) -> "NumberedGraph":
        named_links = measure(links)
        with shuffles_sized_for(links.sparkSession, named_links.rows):
            node_ids = measure(
                add_row_numbers(
                    explode_endpoints(named_links.df).toDF("name").distinct(),
                    "node",
                    "name",
                )
            )
            encoded_links = checkpoint(relabel(named_links.df, node_ids, "src", "dst"))
        return cls(node_ids.select("node", "name"), encoded_links, named_links.rows)

    @property
    def nodes(self) -> DataFrame:
        return self.names.df.select("node")

    def named(self, df: DataFrame, *columns: str) -> DataFrame:
        """Map the node IDs in ``columns`` back to node names."""
        return relabel(df, self.names, *columns)


def _edge_struct(src: str, dst: str) -> Column:
    return F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"))
