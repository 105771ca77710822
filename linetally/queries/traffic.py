"""Reports on the hits in ``access_log``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linetally.queries.inputs import HITS, read_hits
from linetally.reports import traffic, visitors

WEEK_START = datetime(2016, 9, 24)

_DAILY_COUNTS = (
    f"(SELECT ts::DATE AS day, ip, count(*) AS cnt FROM {HITS} GROUP BY ALL)"
)

TOP_IPS_PER_SOURCE_SQL = f"""
    SELECT *, dense_rank() OVER (PARTITION BY source_file ORDER BY cnt DESC)::INT AS count_level,
        cnt / sum(cnt) OVER (PARTITION BY source_file) AS share
    FROM (SELECT source_file, ip, count(*) AS cnt FROM {HITS} GROUP BY ALL) QUALIFY count_level <= 10"""


def top_ips_per_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source file's top IPs by hit count (dense rank <= 10)."""
    return traffic.top_ips_per_source(read_hits(spark, sf_dir))


TOP_IPS_DAILY_MOVEMENT_SQL = f"""
    WITH ranked AS (
        SELECT *, dense_rank() OVER (PARTITION BY day ORDER BY cnt DESC)::INT AS count_level FROM {_DAILY_COUNTS})
    SELECT now.*, coalesce(prev.cnt, 0) AS prev_cnt, prev.count_level AS prev_level
    FROM ranked now LEFT JOIN ranked prev ON prev.ip = now.ip AND prev.day = now.day - 1
    WHERE now.count_level <= 10"""


def top_ips_daily_movement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top IPs with their hit count and rank from the previous day."""
    return traffic.top_ips_daily_movement(read_hits(spark, sf_dir))


HOURLY_TRAFFIC_SQL = f"""
    SELECT hour_start, count(*) FILTER (ts >= hour_start) AS hits, count(DISTINCT ip) FILTER (ts >= hour_start) AS ips,
        count(DISTINCT ip) FILTER (first_ts >= hour_start) AS new_ips, count(DISTINCT ip) AS ips_24h
    FROM range(TIMESTAMP '2016-09-24', TIMESTAMP '2016-10-01', INTERVAL 1 HOUR) AS hours(hour_start)
    LEFT JOIN (SELECT ip, ts, min(ts) OVER (PARTITION BY ip) AS first_ts FROM {HITS})
        ON ts >= hour_start - INTERVAL 23 HOUR AND ts < hour_start + INTERVAL 1 HOUR
    GROUP BY hour_start"""


def hourly_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hourly traffic time series for the reporting week."""
    return traffic.hourly_traffic(read_hits(spark, sf_dir), WEEK_START, hours=7 * 24)


SUBNET_ROLLUP_SQL = rf"""
    WITH totals AS (SELECT ip, string_split(ip, '.') AS o, count(*) AS cnt FROM {HITS} GROUP BY ip),
    placed AS (
        SELECT ip, cnt, unnest(CASE
            WHEN len(o) = 4 AND list_has_all([n::VARCHAR FOR n IN range(256)], o)
            THEN [concat_ws('.', o[1], o[2], o[3], '0/24'), concat_ws('.', o[1], o[2], '0.0/16'),
                o[1] || '.0.0.0/8', '0.0.0.0/0']
            ELSE ['other'] END) AS network
        FROM totals)
    SELECT network, sum(cnt)::BIGINT AS hits, count(*) AS ips, first(ip ORDER BY cnt DESC, ip) AS top_ip,
        max(cnt) AS top_cnt
    FROM placed GROUP BY network"""


def subnet_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up hits by subnet and report each subnet's top IP."""
    return traffic.subnet_rollup(read_hits(spark, sf_dir))


IP_TRAFFIC_CONCENTRATION_SQL = f"""
    WITH ordered AS (
        SELECT *, row_number() OVER busiest AS place, sum(cnt) OVER busiest AS so_far,
            sum(cnt) OVER (PARTITION BY day)::BIGINT AS hits, count(*) OVER (PARTITION BY day) AS ips
        FROM {_DAILY_COUNTS} WINDOW busiest AS (PARTITION BY day ORDER BY cnt DESC, ip))
    SELECT day, hits, ips, min(place) FILTER (2 * so_far >= hits) AS half_ips, median(cnt) AS median_cnt,
        sum(so_far - place * cnt) / (ips * hits) AS gini
    FROM ordered GROUP BY day, hits, ips"""


def ip_traffic_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure daily traffic concentration across IPs, including the Gini coefficient."""
    return traffic.traffic_concentration(read_hits(spark, sf_dir))


IP_SOURCE_LISTS_SQL = f"""
    SELECT ip, count(*) AS cnt, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts::DATE) AS active_days,
        list_sort(list(DISTINCT source_file)) AS source_files
    FROM {HITS} GROUP BY ip"""


def ip_source_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the source files that each IP appears in."""
    return visitors.ip_source_lists(read_hits(spark, sf_dir))


def sessions_sql(hits_relation: str) -> str:
    return f"""
        SELECT ip, session_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hits
        FROM (
            SELECT *, 1 + count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY ip ORDER BY ts) AS session_no
            FROM (SELECT ip, ts, ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) AS pause FROM {hits_relation}))
        GROUP BY ip, session_no"""


IP_SESSIONS_SQL = sessions_sql(HITS)


def ip_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize hits by IP with a 30-minute inactivity timeout."""
    return visitors.ip_sessions(read_hits(spark, sf_dir))


IP_PEAK_RATE_SQL = f"""
    SELECT ip, count(*) AS cnt, max(ahead) AS peak_cnt, first(ts ORDER BY ahead DESC, ts) AS peak_start
    FROM (
        SELECT ip, ts, count(*) OVER (
            PARTITION BY ip ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS ahead
        FROM {HITS})
    GROUP BY ip"""


def ip_peak_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each IP's peak hit count over a 60-second sliding window."""
    return visitors.ip_peak_rate(read_hits(spark, sf_dir))


IP_RETENTION_SQL = f"""
    WITH cohorts AS (
        SELECT ip, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS size
        FROM {_DAILY_COUNTS} GROUP BY ip)
    SELECT cohort_day, (day - cohort_day)::INT AS days_later, count(*) AS ips, sum(cnt)::BIGINT AS hits,
        count(*) / max(size) AS share
    FROM {_DAILY_COUNTS} JOIN cohorts USING (ip) GROUP BY ALL"""


def ip_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of IPs grouped by first-seen date."""
    return visitors.ip_retention(read_hits(spark, sf_dir))
