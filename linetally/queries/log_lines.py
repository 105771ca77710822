"""Queries that parse, filter and validate log lines."""

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import logs
from linetally.plans import log_loading
from linetally.plans.access_counts import STANDARD_RANGE
from linetally.queries.inputs import (
    HITS,
    HITS_IN_RANGE,
    IS_SHORT,
    LENIENT_HITS,
    read_hits,
    strict_time_sql,
)
from linetally.reports import log_quality
from linetally.sources.raw_files import unpack_lines
from linetally.sources.tables import read_table
from linetally.storage.scratch import create_scratch_path


def _read_access_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "access_log")


def read_lines_with_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the raw files in ``log_files`` into lines, each tagged with its file name and stem."""
    return unpack_lines(read_table(spark, sf_dir, "log_files"))


PARSE_ACCESS_LOG_SQL = f"""
    SELECT source_file, byte_offset, split_part(line, ',', 1) AS ip, split_part(line, ',', 3) AS ts_raw
    FROM access_log WHERE NOT {IS_SHORT}"""


def parse_access_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the IP and raw timestamp from every line with at least three fields."""
    return logs.parse_access_log(_read_access_log(spark, sf_dir)).drop("line")


PARSE_EVENT_TIME_SQL = f"SELECT source_file, byte_offset, ip, ts FROM {HITS}"


def parse_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all hits with timestamps parsed in strict 24-hour format."""
    return logs.parse_event_time(parse_access_log(spark, sf_dir)).drop("ts_raw")


FILTER_TIME_RANGE_SQL = f"SELECT source_file, byte_offset, ip, ts FROM {HITS_IN_RANGE}"


def filter_time_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter hits to the standard time range."""
    return logs.filter_time_range(read_hits(spark, sf_dir), *STANDARD_RANGE).drop(
        "line"
    )


PARSE_EVENT_TIME_LENIENT_SQL = f"""
    SELECT source_file, byte_offset, ts,
        CASE WHEN strict_ts IS NULL THEN 'lenient_only' WHEN strict_ts = ts THEN 'same' ELSE 'shifted' END AS verdict
    FROM (SELECT *, {strict_time_sql("split_part(line, ',', 3)")} AS strict_ts FROM {LENIENT_HITS})
    WHERE year(ts) BETWEEN 1583 AND 9999"""


def parse_event_time_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse timestamps with the lenient legacy parser and compare the results with strict 24-hour parsing."""
    return log_quality.compare_clocks(_read_access_log(spark, sf_dir))


LOAD_ACCESS_LOG_SQL = f"""
    SELECT source_file, byte_offset,
        CASE WHEN ip IS NULL THEN 'short' WHEN ts IS NULL THEN 'bad_time' ELSE 'ok' END AS status, ip, ts_raw, ts
    FROM access_log
    LEFT JOIN (SELECT *, {strict_time_sql("ts_raw")} AS ts FROM ({PARSE_ACCESS_LOG_SQL}))
    USING (source_file, byte_offset)"""


def load_access_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the log into a typed table partitioned by day and quarantine invalid lines."""
    return log_loading.load_access_log(
        _read_access_log(spark, sf_dir), create_scratch_path(spark, "log")
    )


EXTRACT_TIME_RANGE_SQL = f"""
    SELECT source_file, byte_offset, row_number() OVER (ORDER BY ts, source_file, byte_offset) AS line_no, ts, line
    FROM {HITS_IN_RANGE}"""


def extract_time_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the lines in the standard time range as a single log sorted by timestamp."""
    return log_loading.extract_time_range(
        _read_access_log(spark, sf_dir),
        create_scratch_path(spark, "extract"),
        *STANDARD_RANGE,
    )


LOG_QUALITY_REPORT_SQL = f"""
    SELECT source_file, count(*) AS total_lines, count(ts) AS hits,
        count(*) FILTER (status = 'short') AS short_lines, count(*) FILTER (status = 'bad_time') AS bad_times,
        count(line) - count(DISTINCT line) AS repeated_lines, count(*) FILTER (ts < previous_ts) AS backward_hits,
        min(ts) AS min_ts, max(ts) AS max_ts
    FROM (
        SELECT *, lag(ts) OVER (PARTITION BY source_file, status ORDER BY byte_offset) AS previous_ts
        FROM access_log JOIN ({LOAD_ACCESS_LOG_SQL}) USING (source_file, byte_offset))
    GROUP BY source_file"""


def log_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count valid hits, short lines, invalid timestamps, duplicates and out-of-order hits per file."""
    return log_quality.log_quality_report(_read_access_log(spark, sf_dir))


ACCESS_TOTALS_DISTINCT_LINES_SQL = f"""
    SELECT ip, sum(copies)::BIGINT AS cnt, count(*) AS distinct_cnt, count(*) FILTER (files > 1) AS mirrored_cnt
    FROM (SELECT ip, line, count(*) AS copies, count(DISTINCT source_file) AS files FROM {HITS} GROUP BY ALL)
    GROUP BY ip"""


def access_totals_distinct_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count hits per IP before and after deduplicating log lines."""
    return log_quality.distinct_line_totals(read_hits(spark, sf_dir))
