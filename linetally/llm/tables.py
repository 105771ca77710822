"""Readers for the corpus tables, each stored as a ``<table>.parquet`` file or directory in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from linetally.storage import paths


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``[doc_id, text, lang, source, n_chars]``."""
    return spark.read.parquet(paths.join(folder, "documents.parquet"))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark table: ``[item_id, text]``. These items must be excluded from training data."""
    return spark.read.parquet(paths.join(folder, "benchmark.parquet"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages table: ``[page_id, url, html]``."""
    return spark.read.parquet(paths.join(folder, "pages.parquet"))
