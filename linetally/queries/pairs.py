"""Queries that swap and invert the key-value pairs in ``pair_lines``."""

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import lists, pairs
from linetally.plans import inversion
from linetally.queries.inputs import PAIRS, read_pairs
from linetally.storage.scratch import checkpoint, create_scratch_path


def _publish_and_return(inverted_index: DataFrame) -> DataFrame:
    checkpointed = checkpoint(inverted_index)
    inversion.write_lists(
        checkpointed, create_scratch_path(inverted_index.sparkSession, "lists")
    )
    return checkpointed


SWAP_PAIRS_SQL = (
    f"SELECT source_file, byte_offset, p.value AS key, p.key AS value FROM {PAIRS} p"
)


def swap_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Swap the key and value of every pair."""
    return pairs.swap_pairs(read_pairs(spark, sf_dir))


GROUP_CONCAT_SQL = f"""
    SELECT key, coalesce(string_agg(nullif(value, ''), ',' ORDER BY value), '') AS items FROM {PAIRS} GROUP BY key"""


def group_concat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each key's values into a comma-separated list."""
    return lists.group_concat(read_pairs(spark, sf_dir), "key", "value")


INVERT_PAIRS_SQL = f"""
    SELECT value, coalesce(string_agg(nullif(key, ''), ',' ORDER BY key), '') AS keys FROM {PAIRS} GROUP BY value"""


def invert_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish an inverted index mapping each value to its keys."""
    return _publish_and_return(inversion.invert_pairs(read_pairs(spark, sf_dir)))


INVERT_PAIRS_PAGED_SQL = f"""
    SELECT value, page_no, count(*)::INT AS key_cnt, string_agg(key, ',' ORDER BY key) AS keys
    FROM (
        SELECT *, ceil(row_number() OVER (PARTITION BY value ORDER BY key) / 1000)::INT AS page_no
        FROM {PAIRS} WHERE key <> '')
    GROUP BY value, page_no"""


def invert_pairs_paged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each value's keys in pages of up to 1,000."""
    return _publish_and_return(inversion.invert_pairs_paged(read_pairs(spark, sf_dir)))
