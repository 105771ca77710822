"""Queries on the table ``count_lines``."""

from pyspark.sql import DataFrame, SparkSession

from linetally.plans import saved_counts
from linetally.queries.inputs import SAVED_COUNTS, SOURCE
from linetally.sources.tables import read_table
from linetally.storage.scratch import create_scratch_path


def _read_count_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "count_lines")


MERGE_SAVED_COUNTS_SQL = (
    f"SELECT key, sum(cnt)::BIGINT AS cnt FROM {SAVED_COUNTS} GROUP BY key"
)


def merge_saved_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the total count for each key."""
    return saved_counts.merge_saved_counts(
        _read_count_lines(spark, sf_dir), create_scratch_path(spark, "merged")
    )


TOP_SAVED_COUNTS_SQL = f"""
    SELECT *, dense_rank() OVER (ORDER BY cnt DESC)::INT AS count_level
    FROM ({MERGE_SAVED_COUNTS_SQL}) QUALIFY count_level <= 10"""


def top_saved_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the top keys by total count (dense rank <= 10)."""
    return saved_counts.top_saved_counts(
        _read_count_lines(spark, sf_dir), create_scratch_path(spark, "top")
    )


VALIDATE_SAVED_COUNTS_SQL = r"""
    SELECT source_file, byte_offset, string_split(line, ',')[1] AS key, if(status = 'ok', number, NULL) AS cnt, status
    FROM (
        SELECT *, string_split(line, ',')[2] AS text, try_cast(text AS BIGINT) AS number,
            CASE WHEN coalesce(text, '') = '' THEN 'missing'
                WHEN NOT regexp_full_match(text, '[+-]?\d+') THEN 'not_integer'
                WHEN number IS NULL THEN 'too_large'
                ELSE 'ok' END AS status
        FROM count_lines)"""


def validate_saved_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse every line and report a rejection reason for each invalid one."""
    return saved_counts.validate_saved_counts(
        _read_count_lines(spark, sf_dir), create_scratch_path(spark, "checked")
    )


COUNTS_SEQUENCE_FILE_SQL = f"""
    SELECT key, count(*) AS records, sum(cnt)::BIGINT AS cnt
    FROM {SAVED_COUNTS} WHERE cnt BETWEEN -2147483648 AND 2147483647 GROUP BY key"""


def counts_sequence_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the counts as SequenceFiles, read them back and sum them by key."""
    return saved_counts.export_sequence_files(
        _read_count_lines(spark, sf_dir), create_scratch_path(spark, "export")
    )


COMPACT_SAVED_COUNTS_SQL = f"SELECT {SOURCE} AS source, key, sum(cnt)::BIGINT AS cnt FROM {SAVED_COUNTS} GROUP BY 1, 2"


def compact_saved_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish one output per source, with one line per key."""
    return saved_counts.compact_saved_counts(
        _read_count_lines(spark, sf_dir), create_scratch_path(spark, "compacted")
    )
