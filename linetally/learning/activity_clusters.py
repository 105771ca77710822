"""K-means clustering of IP addresses by hour-of-day activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.counting import count_by_key
from linetally.sinks.tables import replace_table
from linetally.storage import paths
from linetally.storage.scratch import checkpoint

MEMBERS = "members"
MEAN_PROFILES = "mean_profiles"

_HOURS = range(24)
_SEEDS = range(8)


def build_activity_profiles(hits: DataFrame, min_hits: int = 10) -> DataFrame:
    """Return ``[ip, hits, profile]``, where ``profile`` holds the fraction of hits in each of the 24 hours of day."""
    hourly_counts = count_by_key(hits, "ip", F.hour("ts").alias("hour"))
    total = F.sum("cnt")
    shares = [
        F.sum(F.when(F.col("hour") == hour, F.col("cnt")).otherwise(0)) / total
        for hour in _HOURS
    ]
    profiles = hourly_counts.groupBy("ip").agg(
        total.alias("hits"), F.array(*shares).alias("profile")
    )
    return profiles.filter(F.col("hits") >= min_hits)


def cluster_addresses(
    hits: DataFrame, output: str, clusters: int = 4, min_hits: int = 10
) -> DataFrame:
    """Cluster addresses by hourly activity and write the ``members`` and ``mean_profiles`` tables.

    Returns the members as ``[ip, hits, cluster, distance]``, with the Euclidean distance to the cluster centroid.
    """
    assignments = checkpoint(
        _assign_clusters(checkpoint(build_activity_profiles(hits, min_hits)), clusters)
    )
    mean_profile = F.array(*[F.avg(F.col("profile")[hour]) for hour in _HOURS]).alias(
        "mean_profile"
    )
    centroids = replace_table(
        assignments.groupBy("cluster").agg(mean_profile),
        paths.join(output, MEAN_PROFILES),
    )
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    members = assignments.join(F.broadcast(centroids), "cluster").select(
        "ip", "hits", "cluster", distance.alias("distance")
    )
    return replace_table(members, paths.join(output, MEMBERS))


def _assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add a ``cluster`` column, retrying with another seed if k-means produces an empty cluster."""
    k = profiles.select("profile").distinct().limit(clusters).count()
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    for seed in _SEEDS:
        model = KMeans(
            k=k, seed=seed, initSteps=3, maxIter=100, tol=1e-4, predictionCol="cluster"
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(points).drop("features")
    raise RuntimeError(f"k-means left one of {k} clusters empty from every seed")
