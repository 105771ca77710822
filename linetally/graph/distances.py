"""Single-target shortest paths."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.graph.routes import routes_along
from linetally.operators.counting import count_by_key
from linetally.operators.skew import lookup_join
from linetally.storage.scratch import Measured, checkpoint, measure, stage

_STEPS_PER_REWRITE = 6


def hops_to_top_value(links: DataFrame) -> DataFrame:
    """Compute the distance and next hop to the highest in-degree node for every node that can reach it.

    The search runs backwards from the target and takes one iteration per branching node on a path. Chains between
    branching nodes are compressed, which takes a logarithmic number of iterations. Ties go to the smallest name.
    """
    links = checkpoint(links)
    target = measure(
        count_by_key(links, "dst").orderBy(F.desc("cnt"), "dst").limit(1).select("dst")
    ).renamed("src")
    one_hop_paths = lookup_join(links, target, ["src"], "left_anti").select(
        F.col("src").alias("node"),
        F.col("dst").alias("next_node"),
        F.col("dst").alias("end"),
        F.lit(1).alias("length"),
    )
    compressed_edges = _extend(one_hop_paths, _compress_chains(one_hop_paths)).select(
        F.col("end").alias("src"), F.col("node").alias("dst"), "next_node", "length"
    )
    seed_df = target.df.select(
        F.col("src").alias("node"), F.lit(0).cast("bigint").alias("hops")
    )
    return _search_shortest_paths(compressed_edges, seed_df).withColumn(
        "hops", F.col("hops").cast("int")
    )


def _compress_chains(one_hop_paths: DataFrame) -> Measured:
    """Return ``[node, end, length]`` paths from each node of out-degree 1 to the next branching node or sink.

    Pointer jumping doubles the distance covered in each iteration. Paths that enter a cycle with no exit never
    terminate, so iteration stops once no further paths complete.
    """
    out_degrees = one_hop_paths.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("length")
    )
    chains = measure(out_degrees.filter(F.col("length") == 1))
    prev_active_count = None
    for iteration in count(1):
        extended_df = _extend(chains.df, chains)
        # A checkpoint inherits the planner's size estimate, which each self-join squares; staging a table resets it.
        updated = measure(
            extended_df if iteration % _STEPS_PER_REWRITE else stage(extended_df),
            under_way=F.count_if("extended"),
        )
        chains = updated.select("node", "end", "length")
        if updated.totals["under_way"] in (0, prev_active_count):
            return chains
        prev_active_count = updated.totals["under_way"]


def _extend(paths: DataFrame, chains: Measured) -> DataFrame:
    """Extend each path that ends at a chain node to the end of that chain."""
    joined_df = lookup_join(
        paths, chains.renamed("end", "chain_end", "chain_length"), ["end"], "left"
    )
    return joined_df.withColumns(
        {
            "end": F.coalesce("chain_end", "end"),
            "length": F.col("length") + F.zeroifnull("chain_length"),
            "extended": F.col("chain_end").isNotNull(),
        }
    ).drop("chain_end", "chain_length")


def _search_shortest_paths(edges: DataFrame, seed_df: DataFrame) -> DataFrame:
    """Compute ``[node, hops, next_node]`` by edge relaxation. Only nodes whose path just improved send updates."""
    best_path = F.min(F.struct("hops", "next_node"))
    best_path_aggs = [
        best_path["hops"].alias("hops"),
        best_path["next_node"].alias("next_node"),
    ]
    not_improved = F.expr(
        "known.node = offer.node AND (known.hops, known.next_node) <= (offer.hops, offer.next_node)"
    )
    with routes_along(edges) as adjacency:
        frontier = measure(
            seed_df.withColumn("next_node", F.lit(None).cast("string")).repartition(
                "node"
            )
        )
        known_paths, iteration = frontier.df, 0
        while frontier.rows:
            messages = adjacency.send(frontier.df.drop("next_node"), frontier.bytes)
            candidates = (
                messages.withColumn("hops", F.col("hops") + F.col("length"))
                .groupBy("node")
                .agg(*best_path_aggs)
            )
            frontier = measure(
                candidates.alias("offer").join(
                    known_paths.hint("merge").alias("known"), not_improved, "left_anti"
                )
            )
            known_paths, iteration = known_paths.unionByName(frontier.df), iteration + 1
            if iteration % _STEPS_PER_REWRITE == 0:
                known_paths = checkpoint(known_paths.repartition("node"))
    return known_paths.groupBy("node").agg(*best_path_aggs)
