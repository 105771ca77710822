"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from linetally.queries.inputs import read_hits, read_links
from linetally.sketches import (
    distinct_ips,
    heavy_ips,
    load_quantiles,
    reach,
    word_counts,
)
from linetally.sources.tables import read_corpus
from linetally.storage.scratch import create_scratch_path


def approx_distinct_ips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct IP counts per file, per day and overall from stored sketches."""
    return distinct_ips.publish_ip_summaries(
        read_hits(spark, sf_dir), create_scratch_path(spark, "distinct_ips")
    )


def approx_heavy_ips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: IPs with at least 0.5% of all hits."""
    return heavy_ips.heavy_ips(read_hits(spark, sf_dir))


def approx_ip_load_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily quantiles of hourly hit counts per IP."""
    return load_quantiles.ip_load_quantiles(read_hits(spark, sf_dir))


def approx_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate word counts from a stored fixed-size sketch."""
    return word_counts.publish_word_summary(
        read_corpus(spark, sf_dir), create_scratch_path(spark, "words")
    )


def approx_indirect_referrers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how many nodes can reach each node within three hops."""
    return reach.indirect_referrers(read_links(spark, sf_dir))
