"""Exact set-similarity join of nodes on shared referrers, using prefix filtering (Chaudhuri et al., ICDE 2006).

Referrers are ordered by out-degree. If two nodes share ``n`` referrers, the lowest-degree one cannot be among either
node's top ``n - 1`` ("heavy") referrers. Heavy referrers can therefore be excluded from candidate generation and
checked only during verification. As a result, a hub that links to a third of the graph generates no candidate pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.hashing import bitset_agg
from linetally.operators.counting import count_by_key
from linetally.operators.skew import lookup_join, salted_join, with_group_totals
from linetally.storage.scratch import checkpoint, measure

# Approximate number of targets per self-join block. Blocking spreads a high-degree referrer's pairs across tasks.
BLOCK_SIZE = 500


def co_referenced_values(links: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find the pairs of values with at least ``min_shared`` referrers in common, and their Jaccard similarity."""
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2; one shared referrer pairs up all that any key points at"
        )
    links_with_stats = with_group_totals(
        checkpoint(links),
        ["dst"],
        referrers=F.count("*"),
        all_bits=_referrer_bloom_filter(),
    )
    eligible_links = checkpoint(
        links_with_stats.filter(F.col("referrers") >= min_shared)
    )
    weighted_links = checkpoint(
        with_group_totals(eligible_links, ["src"], weight=F.count("*"))
    )
    targets = checkpoint(_get_heavy_referrers(weighted_links, min_shared - 1))
    is_in_prefix = F.struct("weight", "src") < F.struct(
        F.col("cut_weight").alias("weight"), F.col("cut_src").alias("src")
    )
    prefix_links = lookup_join(
        weighted_links, measure(targets.drop("referrers", "heavy")), ["dst"]
    ).filter(is_in_prefix)
    candidates = checkpoint(
        _find_candidate_pairs(
            checkpoint(prefix_links.select("src", "dst", "all_bits", "heavy_bits")),
            min_shared,
        )
    )
    for side in "ab":
        side_targets = targets.select("dst", "referrers", "heavy").toDF(
            f"value_{side}", f"referrers_{side}", f"heavy_{side}"
        )
        candidates = checkpoint(
            salted_join(candidates, side_targets, [f"value_{side}"])
        )
    shared_count = F.col("shared")
    jaccard = shared_count / (
        F.col("referrers_a") + F.col("referrers_b") - shared_count
    )
    verified_pairs = _add_heavy_referrers(candidates, eligible_links).filter(
        shared_count >= min_shared
    )
    return verified_pairs.select(
        "value_a", "value_b", shared_count, jaccard.alias("jaccard")
    )


def _referrer_bloom_filter() -> Column:
    """Aggregate a group's referrers into a 64-bit Bloom filter. An unset bit guarantees that a referrer is absent."""
    return bitset_agg(F.hash("src"))


def _get_heavy_referrers(weighted_links: DataFrame, count: int) -> DataFrame:
    """Return each node's top ``count`` referrers by weight as ``heavy``, with the last one as the prefix cutoff.

    Spark applies the per-node limit within each task before the window shuffle.
    """
    weight_window = Window.partitionBy("dst").orderBy(F.desc("weight"), F.desc("src"))
    top_referrers = weighted_links.withColumn(
        "place", F.row_number().over(weight_window)
    ).filter(F.col("place") <= count)
    return top_referrers.groupBy("dst", "referrers").agg(
        F.collect_list("src").alias("heavy"),
        _referrer_bloom_filter().alias("heavy_bits"),
        F.min("weight").alias("cut_weight"),
        F.max_by("src", "place").alias("cut_src"),
    )


def _find_candidate_pairs(prefix_links: DataFrame, min_shared: int) -> DataFrame:
    """Return prefix overlap counts as ``[value_a, value_b, cnt]`` for pairs that could still reach ``min_shared``."""
    num_blocks = F.ceil(F.col("size") / BLOCK_SIZE)
    blocked_links = (
        with_group_totals(prefix_links, ["src"], size=F.count("*"))
        .filter(F.col("size") > 1)
        .select(
            "src",
            F.struct("dst", "all_bits", "heavy_bits"),
            F.pmod(F.xxhash64("dst"), num_blocks),
            F.explode(F.sequence(F.lit(0), num_blocks - 1)),
        )
    )
    left = blocked_links.toDF("src", "a", "row", "column")
    right = blocked_links.toDF("src", "b", "column", "row")

    def count_missing_bits(heavy_side: str, other_side: str) -> Column:
        return F.bit_count(
            F.col(f"{heavy_side}.heavy_bits").bitwiseAND(
                F.bitwise_not(f"{other_side}.all_bits")
            )
        )

    # Any shared referrer not counted here is heavy for the value with the lower cutoff, which may be either side.
    max_extra_shared = (
        min_shared
        - 1
        - F.least(count_missing_bits("a", "b"), count_missing_bits("b", "a"))
    )
    pairs = (
        left.join(right, ["src", "row", "column"])
        .select(
            F.col("a.dst").alias("value_a"),
            F.col("b.dst").alias("value_b"),
            max_extra_shared.alias("more"),
        )
        .filter(F.col("value_a") < F.col("value_b"))
    )
    return (
        count_by_key(pairs, *pairs.columns)
        .filter(F.col("cnt") + F.col("more") >= min_shared)
        .drop("more")
    )


def _add_heavy_referrers(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each pair's exact overlap by adding the heavy referrers of either value that also link to the other."""
    other_value = F.when(
        F.array_contains("heavy_a", F.col("src")), F.col("value_b")
    ).otherwise(F.col("value_a"))
    lookups = (
        candidates.withColumn("src", F.explode(F.array_union("heavy_a", "heavy_b")))
        .withColumn("dst", other_value)
        .drop("heavy_a", "heavy_b")
    )
    return (
        salted_join(
            lookups,
            links.select("src", "dst", F.lit(True).alias("found")),
            ["src", "dst"],
            "left",
        )
        .groupBy("value_a", "value_b", "referrers_a", "referrers_b", "cnt")
        .agg((F.col("cnt") + F.count("found")).alias("shared"))
    )
