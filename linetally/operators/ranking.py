"""Dense ranking by count: level 1 is the highest distinct count, level 2 the next, and tied keys share a level.

Only the distinct counts are ranked, and the keys are joined back afterwards, so no task receives a whole group
even when all its keys tie.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.skew import null_safe_join, salted_join

MAX_BROADCAST_LEVELS = 100_000


def count_histogram(
    counts: DataFrame, by: Sequence[str] = (), count: str = "cnt"
) -> DataFrame:
    """Return one row per group and distinct count, with its number of ``keys`` and its ``count_level``.

    Window functions over the result are safe: k distinct non-negative counts sum to at least k(k-1)/2, so a group
    aggregated from a trillion rows has fewer than 1.5 million distinct counts.
    """
    rank_window = Window.partitionBy(*by).orderBy(F.desc(count))
    histogram = counts.groupBy(*by, count).agg(F.count("*").alias("keys"))
    return histogram.withColumn("count_level", F.row_number().over(rank_window))


def top_count_levels(
    counts: DataFrame, levels: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows in the top ``levels`` count levels of each group, including ties, with ``count_level`` added."""
    if levels < 1:
        raise ValueError(f"levels must be at least 1, not {levels}")
    top_levels = (
        count_histogram(counts, by).filter(F.col("count_level") <= levels).drop("keys")
    )
    if not by and levels <= MAX_BROADCAST_LEVELS:
        return null_safe_join(counts, F.broadcast(top_levels), ["cnt"])
    return salted_join(counts, top_levels, [*by, "cnt"])
