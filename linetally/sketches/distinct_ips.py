"""Approximate distinct IP counts using HyperLogLog sketches, which can be merged without the original logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.sinks.tables import replace_table
from linetally.storage import paths

SUMMARIES = "summaries"
ESTIMATES = "estimates"

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14


def build_ip_sketches(hits: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of IPs per file and day, returning ``[source_file, day, hits, sketch]``."""
    # Hash first because the sketch ignores empty strings, which count as valid IP values here.
    sketch = F.hll_sketch_agg(F.xxhash64("ip"), _REGISTER_BITS).alias("sketch")
    return hits.groupBy("source_file", F.col("ts").cast("date").alias("day")).agg(
        F.count("*").alias("hits"), sketch
    )


def estimate_distinct_ips(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge sketches and return the total ``hits`` and ``ips_estimate`` per group."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("ips_estimate")
    return sketches.groupBy(*group_cols).agg(F.sum("hits").alias("hits"), estimate)


def publish_ip_summaries(hits: DataFrame, output: str) -> DataFrame:
    """Write ``summaries`` (sketches per file and day) and ``estimates`` (distinct IPs per file, day and overall)."""
    sketches = replace_table(build_ip_sketches(hits), paths.join(output, SUMMARIES))
    scopes = F.array(
        _scope_struct("file", F.col("source_file")),
        _scope_struct("day", F.col("day").cast("string")),
        _scope_struct("all", F.lit("all")),
    )
    estimates = estimate_distinct_ips(
        sketches.select(F.inline(scopes), "hits", "sketch"), "scope", "scope_key"
    )
    return replace_table(estimates, paths.join(output, ESTIMATES))


def _scope_struct(name: str, key: Column) -> Column:
    return F.struct(F.lit(name).alias("scope"), key.alias("scope_key"))
