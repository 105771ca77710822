"""Approximate quantiles of hourly hit counts per IP."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.counting import count_by_key


def ip_load_quantiles(
    hits: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate daily quantiles of the hit count per IP and active hour.

    The rank error is at most ``loads / accuracy``, where ``loads`` is the day's number of active (IP, hour) pairs.
    """
    hourly_counts = count_by_key(
        hits, F.col("ts").cast("date").alias("day"), F.hour("ts").alias("hour"), "ip"
    )
    estimates = F.percentile_approx(
        "cnt", [permille / 1000 for permille in permilles], accuracy
    )
    return (
        hourly_counts.groupBy("day")
        .agg(
            F.count("*").alias("loads"),
            F.map_from_arrays(F.lit(list(permilles)), estimates).alias("estimates"),
        )
        .select(
            "day", "loads", F.explode("estimates").alias("permille", "load_estimate")
        )
        .select("day", "permille", "loads", "load_estimate")
    )
