"""Queries that train a model and apply it."""

from pyspark.sql import DataFrame, SparkSession

from linetally.learning import (
    activity_clusters,
    forecast,
    link_suggestions,
    robots,
    themes,
    topic_classifier,
)
from linetally.queries.inputs import read_hits, read_links
from linetally.queries.traffic import WEEK_START
from linetally.sources.tables import read_corpus, read_table
from linetally.storage.scratch import create_scratch_path


def ip_activity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group IPs into four clusters by hourly activity."""
    return activity_clusters.cluster_addresses(
        read_hits(spark, sf_dir), create_scratch_path(spark, "clusters")
    )


def robot_ip_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a bot classifier on ``ip_labels`` and score every IP."""
    labels = read_table(spark, sf_dir, "ip_labels")
    return robots.train_robot_classifier(
        read_hits(spark, sf_dir), labels, create_scratch_path(spark, "robots")
    )


def ip_traffic_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast hourly hits per high-traffic IP for the last day of the week from the previous six days."""
    return forecast.forecast_next_day(read_hits(spark, sf_dir), WEEK_START)


def text_topic_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on ``text_labels`` and predict the topic of each text file."""
    lines = read_corpus(spark, sf_dir)
    labels = read_table(spark, sf_dir, "text_labels")
    return topic_classifier.train_topic_classifier(
        lines, labels, create_scratch_path(spark, "topics")
    )


def text_topic_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an unsupervised six-topic model and return each topic's top words and each file's topic distribution."""
    return themes.discover_themes(
        read_corpus(spark, sf_dir), create_scratch_path(spark, "themes")
    )


def pair_link_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the 10 values that each key is most likely to link to next."""
    return link_suggestions.suggest_links(read_links(spark, sf_dir))
