"""Heavy-hitter IP detection using mergeable frequent-item sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The error of a sketch with m counters is at most 3.5 / m of all hits, regardless of update and merge order.
_ERROR_FACTOR = 3.5
# Per-task sketches are merged in two stages, so the final task receives at most this many.
_MERGE_GROUPS = 256


def heavy_ips(hits: DataFrame, share: float = 0.005, error: float = 0.001) -> DataFrame:
    """Find the IPs with at least ``share`` of all hits, in one pass and in constant memory.

    No IP below ``share - error`` is reported, and ``cnt_estimate`` is within ``error * total_hits`` of the true count.
    """
    if not 0 < error < share <= 1:
        raise ValueError("expected 0 < error < share <= 1")
    num_counters = math.ceil(_ERROR_FACTOR / (error / 2))
    top_k = math.ceil(1 / (share - error))
    partial_sketches = hits.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    ).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("ip"), F.lit(max(num_counters, top_k))
        ).alias("summary"),
        F.count("*").alias("hits"),
    )
    # Group by a constant because Spark cannot combine sketches on an empty partition.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("summary")).alias("summary"),
        F.sum("hits").alias("total_hits"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("summary"), F.lit(top_k))
    estimates = merged.select(
        F.inline(top_items).alias("ip", "cnt_estimate"), "total_hits"
    )
    return estimates.filter(
        F.col("cnt_estimate") >= (share - error / 2) * F.col("total_hits")
    )
