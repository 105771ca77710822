"""Streaming queries that process all available data in a table and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from linetally.operators.pairs import parse_pairs
from linetally.plans.access_counts import STANDARD_RANGE
from linetally.queries.inputs import (
    FEED_HITS,
    HITS,
    HITS_IN_RANGE,
    PAIRS,
    SAVED_COUNTS,
    WHITESPACE_TOKENS,
)
from linetally.queries.traffic import sessions_sql
from linetally.sources.tables import read_table, stream_table
from linetally.storage.scratch import create_scratch_path
from linetally.streaming import counts, feed, inversion, sessions, windows


def _stream_log_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_table(spark, sf_dir, "log_feed")


STREAM_WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS cnt FROM {WHITESPACE_TOKENS} GROUP BY word"
)


def stream_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running word counts for ``text_lines``."""
    return counts.live_word_counts(
        stream_table(spark, sf_dir, "text_lines"), create_scratch_path(spark, "store")
    )


STREAM_LOG_INGEST_SQL = f"SELECT source_file, byte_offset, ip, ts, ts::DATE AS day, collected_at FROM {FEED_HITS}"


def stream_log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest deduplicated hits from ``log_feed`` into a typed table partitioned by day."""
    return feed.ingest_feed(
        _stream_log_feed(spark, sf_dir), create_scratch_path(spark, "feed")
    )


STREAM_ACCESS_COUNTS_PER_SOURCE_SQL = f"""
    SELECT source_file, ip, count(*) AS cnt, sum(count(*)) OVER (PARTITION BY ip)::BIGINT AS ip_total
    FROM {HITS_IN_RANGE} GROUP BY source_file, ip"""


def stream_access_counts_per_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running per-file counts and totals for the standard time range in ``access_log``."""
    log_stream = stream_table(spark, sf_dir, "access_log")
    return counts.live_access_counts(
        log_stream, create_scratch_path(spark, "store"), *STANDARD_RANGE
    )


STREAM_TOP_IPS_SQL = f"""
    SELECT *, dense_rank() OVER (PARTITION BY day ORDER BY cnt DESC)::INT AS count_level
    FROM (SELECT ts::DATE AS day, ip, count(*) AS cnt FROM {FEED_HITS} GROUP BY ALL) QUALIFY count_level <= 10"""


def stream_top_ips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each day's top IPs by hit count in ``log_feed``."""
    return counts.live_top_ips(
        _stream_log_feed(spark, sf_dir), create_scratch_path(spark, "store")
    )


STREAM_WINDOW_COUNTS_SQL = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) FILTER (NOT late) AS hits,
        count(DISTINCT ip) FILTER (NOT late) AS ips, count(*) FILTER (late) AS late_hits
    FROM (SELECT *, collected_at > ts + INTERVAL 600 SECOND AS late FROM {FEED_HITS}) GROUP BY ALL"""


def stream_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate ``log_feed`` in five-minute tumbling windows, counting late hits separately."""
    return windows.live_window_counts(
        _stream_log_feed(spark, sf_dir), create_scratch_path(spark, "store")
    )


STREAM_RATE_ALERTS_SQL = f"""
    SELECT ip, window_start, count(*) AS cnt
    FROM (SELECT ip, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start FROM {HITS})
    GROUP BY ip, window_start HAVING cnt >= 20"""


def stream_rate_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit alerts for IPs in ``access_log`` with at least 20 hits in a five-minute sliding window."""
    return windows.live_rate_alerts(
        stream_table(spark, sf_dir, "access_log"), create_scratch_path(spark, "store")
    )


STREAM_IP_SESSIONS_SQL = (
    f"SELECT ip, first_ts, last_ts, hits FROM ({sessions_sql(FEED_HITS)})"
)


def stream_ip_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally sessionize the hits in ``log_feed`` by IP."""
    return sessions.live_sessions(
        _stream_log_feed(spark, sf_dir), create_scratch_path(spark, "store")
    )


STREAM_NEW_IPS_SQL = f"""
    SELECT ip, min(ts) AS first_ts, count(*) AS cnt
    FROM {FEED_HITS} WHERE ip NOT IN (SELECT key FROM {SAVED_COUNTS}) GROUP BY ip"""


def stream_new_ips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the IPs in ``log_feed`` that have no saved count in ``count_lines``."""
    count_lines = read_table(spark, sf_dir, "count_lines")
    return counts.live_new_ips(
        _stream_log_feed(spark, sf_dir),
        count_lines,
        create_scratch_path(spark, "store"),
    )


STREAM_INVERT_PAIRS_SQL = f"""
    SELECT value, count(nullif(key, '')) AS key_cnt, coalesce(string_agg(nullif(key, ''), ',' ORDER BY key), '') AS keys
    FROM {PAIRS} GROUP BY value"""


def stream_invert_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain an inverted index of ``pair_lines``."""
    pairs = parse_pairs(stream_table(spark, sf_dir, "pair_lines"))
    return inversion.live_inversion(pairs, create_scratch_path(spark, "store"))
