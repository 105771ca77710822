"""Readers for a data directory containing one Parquet file or subdirectory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from linetally.storage import paths

LINES_SCHEMA = "source_file string, byte_offset bigint, line string"

SCHEMAS = {
    "access_log": LINES_SCHEMA,
    "log_feed": f"{LINES_SCHEMA}, collected_at timestamp_ntz",
    "log_uploads": f"{LINES_SCHEMA}, uploaded_at timestamp_ntz",
    "log_files": "file_name string, content binary",
    "count_lines": LINES_SCHEMA,
    "text_lines": LINES_SCHEMA,
    "pair_lines": LINES_SCHEMA,
    "time_ranges": "range_id bigint, begin_text string, end_text string",
    "ip_labels": "ip string, is_robot boolean, fold int",
    "text_labels": "source_file string, topic string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        paths.join(data_dir, f"{table_name}.parquet")
    )


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``text_lines`` table used for word counts."""
    return read_table(spark, data_dir, "text_lines")


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a streaming file source."""
    # Use a glob pattern, which is the only way a streaming source accepts a single file.
    return stream_parquet(
        spark, paths.join(data_dir, f"{{{table_name}.parquet}}"), SCHEMAS[table_name]
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive under ``path``, processing any backlog in bounded micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
