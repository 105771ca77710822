"""Typed Parquet outputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.sinks.text import OVERWRITE_OPTIONS
from linetally.storage import paths


def write_table(df: DataFrame, output: str) -> None:
    """Write a DataFrame as a Parquet table in a new directory."""
    paths.require_absent(df.sparkSession, output)
    df.write.parquet(output)


def replace_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    paths.require_replaceable(df.sparkSession, path)
    df.write.partitionBy(*partition_by).save(path, "parquet", **OVERWRITE_OPTIONS)
    paths.set_success_marker(df.sparkSession, path, success_marker=False)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def with_storage_area(df: DataFrame, is_valid: Column) -> DataFrame:
    """Add an ``area`` column (``accepted`` or ``quarantine``), keeping the raw ``line`` only for quarantined rows.

    Partitioning by this column writes both areas in a single pass, and each can be read as a separate table.
    """
    return df.withColumns(
        {
            "area": F.when(is_valid, "accepted").otherwise("quarantine"),
            "line": F.when(~is_valid, F.col("line")),
        }
    )
