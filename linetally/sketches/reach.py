"""Estimate indirect referrers by propagating HyperLogLog sketches along edges (Boldi, Rosa and Vigna, WWW 2011)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.graph.routes import routes_along
from linetally.storage.scratch import measure

# 2^11 registers: at most 2 kB per node, and a standard error of 2.3%. Small sets use less space and are nearly exact.
_REGISTER_BITS = 11


def indirect_referrers(links: DataFrame, hops: int = 3) -> DataFrame:
    """Estimate how many other nodes can reach each node within ``hops`` edges, without enumerating paths."""
    if hops < 1:
        raise ValueError(f"hops must be at least 1, not {hops}")
    in_degree = F.col("in_degree")
    with routes_along(links) as routes:
        # Include each node in its own sketch so cycles do not affect the count, then subtract it from the estimate.
        members = routes.edges.select(
            F.stack(F.lit(3), "dst", "src", "dst", "dst", "src", "src").alias(
                "node", "member"
            )
        )
        sketches = measure(
            members.groupBy("node").agg(
                F.count_if(F.col("node") != F.col("member")).alias("in_degree"),
                F.hll_sketch_agg("member", _REGISTER_BITS).alias("sketch"),
            )
        )
        for _ in range(hops - 1):
            sketches = measure(
                routes.send(sketches.df.drop("in_degree"), sketches.bytes)
                .unionByName(sketches.df, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.max(in_degree).alias("in_degree"),
                    F.hll_union_agg("sketch").alias("sketch"),
                )
            )
    estimate = F.when(
        in_degree > 0, F.greatest(F.hll_sketch_estimate("sketch") - 1, in_degree)
    ).otherwise(0)
    return sketches.df.select("node", in_degree, estimate.alias("reach_estimate"))
