"""Queries that apply individual count, rank, sort and write steps to all hits in ``access_log``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.fields import file_stem
from linetally.operators import counting, ordering, ranking
from linetally.queries.inputs import HITS, SOURCE, read_hits
from linetally.sinks import sequence_files, text
from linetally.sources.sequence_files import read_sequence_file
from linetally.sources.text import read_per_source_counts, read_published_counts
from linetally.storage.scratch import create_scratch_path

COUNT_BY_KEY_SQL = f"SELECT ip, count(*) AS cnt FROM {HITS} GROUP BY ip"


def count_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count hits per IP."""
    return counting.count_by_key(read_hits(spark, sf_dir), "ip")


COUNT_BY_SOURCE_KEY_SQL = (
    f"SELECT source_file, ip, count(*) AS cnt FROM {HITS} GROUP BY source_file, ip"
)


def count_by_source_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count hits per source file and IP."""
    return counting.count_by_source_key(read_hits(spark, sf_dir), "ip")


MERGE_COUNTS_SQL = COUNT_BY_KEY_SQL


def merge_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the per-file counts by IP."""
    return counting.merge_counts(count_by_source_key(spark, sf_dir), "ip")


TOP_COUNT_LEVELS_SQL = f"""
    SELECT *, dense_rank() OVER (ORDER BY cnt DESC)::INT AS count_level
    FROM ({COUNT_BY_KEY_SQL}) QUALIFY count_level <= 10"""


def top_count_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top IPs by hit count (dense rank <= 10)."""
    return ranking.top_count_levels(count_by_key(spark, sf_dir))


SORT_BY_KEY_SQL = f"{COUNT_BY_KEY_SQL} ORDER BY ip"


def sort_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hit counts per IP, sorted by IP."""
    return ordering.sort_by_key(count_by_key(spark, sf_dir), "ip")


SORT_BY_COUNT_DESC_SQL = f"{COUNT_BY_KEY_SQL} ORDER BY cnt DESC, ip"


def sort_by_count_desc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hit counts per IP, sorted by count descending."""
    return ordering.sort_by_count_desc(count_by_key(spark, sf_dir), "ip")


WRITE_DELIMITED_SQL = COUNT_BY_KEY_SQL


def write_delimited(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write hit counts per IP as sorted delimited text and read them back."""
    output_path = create_scratch_path(spark, "totals")
    text.write_delimited(sort_by_key(spark, sf_dir), output_path, sep=",")
    return read_published_counts(spark, output_path).withColumnRenamed("key", "ip")


WRITE_PER_SOURCE_SQL = (
    f"SELECT {SOURCE} AS source, ip, cnt FROM ({COUNT_BY_SOURCE_KEY_SQL})"
)


def write_per_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write per-file counts partitioned by file stem and read them back."""
    output_path = create_scratch_path(spark, "per_source")
    counts = count_by_source_key(spark, sf_dir).select(
        file_stem(F.col("source_file")).alias("source"), "ip", "cnt"
    )
    text.write_per_source(counts, output_path)
    return read_per_source_counts(spark, output_path).withColumnRenamed("key", "ip")


REPLACE_OUTPUT_SQL = f"SELECT ip, cnt FROM ({TOP_COUNT_LEVELS_SQL})"


def replace_output(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all totals, overwrite them with only the top IPs, and read the output back."""
    output_path = create_scratch_path(spark, "totals")
    text.replace_output(count_by_key(spark, sf_dir), output_path)
    text.replace_output(
        top_count_levels(spark, sf_dir).drop("count_level"), output_path
    )
    return read_published_counts(spark, output_path).withColumnRenamed("key", "ip")


WRITE_SEQUENCE_FILE_SQL = COUNT_BY_KEY_SQL


def write_sequence_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write hit counts per IP as SequenceFiles and read them back."""
    output_path = create_scratch_path(spark, "records")
    sequence_files.write_sequence_file(count_by_key(spark, sf_dir), output_path)
    return read_sequence_file(spark, output_path, "ip string, cnt bigint")
