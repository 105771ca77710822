"""Queries that count the hits in ``access_log`` or ``log_files`` and publish the counts."""

from pyspark.sql import DataFrame, SparkSession

from linetally.plans import (
    access_counts,
    range_counts,
    resumable,
    running_totals,
    uploads,
)
from linetally.plans.access_counts import LEGACY_LEVELS, STANDARD_RANGE
from linetally.queries.inputs import (
    HITS,
    HITS_IN_RANGE,
    LENIENT_HITS_IN_RANGE,
    SAVED_COUNTS,
    SOURCE,
    hits_sql,
    strict_time_sql,
)
from linetally.sources.raw_files import unpack_lines
from linetally.sources.tables import read_table
from linetally.sources.text import read_per_source_counts
from linetally.storage import paths
from linetally.storage.scratch import create_scratch_path

_ALL_TIME = ("0001-01-01 00:00:00", "9999-12-31 23:59:59")


def _read_access_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "access_log")


ACCESS_COUNTS_PER_SOURCE_SQL = f"""
    SELECT source_file, {SOURCE} AS source, ip, count(*) AS cnt FROM {HITS_IN_RANGE} GROUP BY ALL"""


def access_counts_per_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish hit counts per IP and source file for the standard time range."""
    return access_counts.publish_counts_per_source(
        _read_access_log(spark, sf_dir),
        create_scratch_path(spark, "counts"),
        *STANDARD_RANGE,
    )


ACCESS_TOTALS_SQL = f"SELECT ip, count(*) AS cnt FROM {HITS_IN_RANGE} GROUP BY ip"


def access_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish per-file counts and totals for the standard time range."""
    return access_counts.publish_access_totals(
        _read_access_log(spark, sf_dir),
        create_scratch_path(spark, "counts"),
        *STANDARD_RANGE,
    )


ACCESS_TOTALS_FROM_SOURCES_SQL = ACCESS_TOTALS_SQL


def access_totals_from_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``access_totals`` as two separate jobs, where the second reads only the output of the first."""
    output_path = create_scratch_path(spark, "counts")
    access_counts.publish_counts_per_source(
        _read_access_log(spark, sf_dir), output_path, *STANDARD_RANGE
    )
    return access_counts.publish_totals_of_sources(spark, output_path)


ACCESS_TOTALS_COMPAT_SQL = (
    f"SELECT ip, count(*) AS cnt FROM {LENIENT_HITS_IN_RANGE} GROUP BY ip"
)


def access_totals_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``access_totals`` with the lenient legacy timestamp parser."""
    output_path = create_scratch_path(spark, "counts")
    return access_counts.publish_access_totals(
        _read_access_log(spark, sf_dir), output_path, *STANDARD_RANGE, lenient=True
    )


TOP_IPS_SQL = f"SELECT * FROM ({ACCESS_TOTALS_SQL}) QUALIFY dense_rank() OVER (ORDER BY cnt DESC) <= 10"


def top_ips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish totals and the top IPs by hit count (dense rank <= 10) for the standard time range."""
    return access_counts.publish_top_ips(
        _read_access_log(spark, sf_dir),
        create_scratch_path(spark, "counts"),
        *STANDARD_RANGE,
    )


TOP_IPS_COMPAT_SQL = f"SELECT * FROM ({ACCESS_TOTALS_COMPAT_SQL}) QUALIFY dense_rank() OVER (ORDER BY cnt DESC) <= 11"


def top_ips_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``top_ips`` with the lenient legacy timestamp parser and a dense rank cutoff of 11."""
    output_path = create_scratch_path(spark, "counts")
    return access_counts.publish_top_ips(
        _read_access_log(spark, sf_dir),
        output_path,
        *STANDARD_RANGE,
        LEGACY_LEVELS,
        lenient=True,
    )


def access_counts_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish per-file counts and totals for the raw files in ``log_files``."""
    lines = unpack_lines(read_table(spark, sf_dir, "log_files"))
    return access_counts.publish_landing_counts(
        lines, create_scratch_path(spark, "counts")
    )


REPLACE_PER_SOURCE_OUTPUT_SQL = (
    f"SELECT source, ip, cnt FROM ({ACCESS_COUNTS_PER_SOURCE_SQL})"
)


def replace_per_source_output(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish all-time per-source counts, overwrite them with counts for the standard range, and read them back."""
    output_path = create_scratch_path(spark, "counts")
    for begin, end in (_ALL_TIME, STANDARD_RANGE):
        access_counts.publish_counts_per_source(
            _read_access_log(spark, sf_dir), output_path, begin, end
        )
    return read_per_source_counts(
        spark, paths.join(output_path, access_counts.PER_SOURCE)
    ).withColumnRenamed("key", "ip")


ACCESS_COUNTS_PER_RANGE_SQL = f"""
    SELECT range_id, ip, count(*) AS cnt
    FROM {HITS} JOIN time_ranges ON ts BETWEEN {strict_time_sql("begin_text")} AND {strict_time_sql("end_text")}
    GROUP BY ALL"""


def access_counts_per_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish hit counts per IP for every range in ``time_ranges``."""
    ranges = read_table(spark, sf_dir, "time_ranges")
    return range_counts.publish_range_counts(
        _read_access_log(spark, sf_dir), ranges, create_scratch_path(spark, "counts")
    )


ACCESS_TOTALS_RESUMABLE_SQL = f"""
    SELECT ip, count(*) AS cnt, count(DISTINCT source_file) AS files FROM {HITS} GROUP BY ip"""


def access_totals_resumable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count hits in three batches of files, stopping after two batches and resuming in a second run."""
    output_path = create_scratch_path(spark, "counts")
    resumable.count_in_groups(
        _read_access_log(spark, sf_dir), output_path, groups=3, stop_after=2
    )
    return resumable.count_in_groups(
        _read_access_log(spark, sf_dir), output_path, groups=1
    )


UPSERT_IP_TOTALS_SQL = f"""
    SELECT ip, old_cnt, coalesce(hits, 0) AS added_cnt, coalesce(old_cnt, 0) + added_cnt AS cnt,
        CASE WHEN old_cnt IS NULL THEN 'inserted' WHEN hits IS NULL THEN 'unchanged' ELSE 'updated' END AS action
    FROM (SELECT key AS ip, sum(cnt)::BIGINT AS old_cnt FROM {SAVED_COUNTS} GROUP BY key)
    FULL JOIN (SELECT ip, count(*) AS hits FROM {HITS} GROUP BY ip) USING (ip)"""


def upsert_ip_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert hit counts from ``access_log`` into running totals initialized from ``count_lines``."""
    count_lines = read_table(spark, sf_dir, "count_lines")
    return running_totals.upsert_ip_totals(
        _read_access_log(spark, sf_dir),
        create_scratch_path(spark, "store"),
        count_lines,
    )


_LATEST_UPLOAD_LINES = """(
    SELECT * FROM log_uploads QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY source_file)
    UNION ALL BY NAME
    SELECT * FROM access_log ANTI JOIN log_uploads USING (source_file))"""

REFRESH_UPLOADED_FILES_SQL = f"""
    SELECT source_file, ip, count(*) AS cnt, uploaded_at, sum(count(*)) OVER (PARTITION BY ip)::BIGINT AS ip_total
    FROM {hits_sql(_LATEST_UPLOAD_LINES)} GROUP BY source_file, ip, uploaded_at"""


def refresh_uploaded_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store hit counts from ``access_log``, then refresh them from the latest file versions in ``log_uploads``."""
    uploaded_lines = read_table(spark, sf_dir, "log_uploads")
    return uploads.refresh_uploaded_files(
        uploaded_lines,
        create_scratch_path(spark, "store"),
        originals=_read_access_log(spark, sf_dir),
    )
