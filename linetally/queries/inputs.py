"""Typed inputs shared by the queries, and their SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession

from linetally.graph.links import build_links
from linetally.operators.logs import parse_hits
from linetally.operators.pairs import parse_pairs
from linetally.sources.tables import read_table


def read_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_hits(read_table(spark, sf_dir, "access_log"))


def read_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_pairs(read_table(spark, sf_dir, "pair_lines"))


def read_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_links(read_pairs(spark, sf_dir))


def strict_time_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d?-\d\d? (2[0-3]|[01]?\d):[0-5]?\d:[0-5]?\d"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"


def hits_sql(lines_relation: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT *, split_part(line, ',', 1) AS ip, {strict_time_sql("split_part(line, ',', 3)")} AS ts FROM {lines_relation}
        ) WHERE ts IS NOT NULL)"""


SOURCE = r"regexp_replace(source_file, '\.[^.]*$', '')"
IS_SHORT = "(line IS NULL OR len(string_split(rtrim(line, ','), ',')) < 3)"

HITS = hits_sql("access_log")
FEED_HITS = hits_sql("(SELECT DISTINCT * FROM log_feed)")
HITS_IN_RANGE = f"(SELECT * FROM {HITS} WHERE ts BETWEEN '2016-09-27 12:10:27' AND '2016-09-27 16:10:27')"

LENIENT_HITS = r"""(
    SELECT source_file, byte_offset, line, split_part(line, ',', 1) AS ip,
        make_timestamp(t.y::INT, 1, 1, 0, 0, 0) + to_months(t.mo::INT - 1) + to_days(t.d::INT - 1)
            + to_hours(if(t.h::INT = 12, 0, t.h::INT)) + to_minutes(t.mi::INT) + to_seconds(t.s::INT) AS ts
    FROM (
        SELECT *, if(parts.y = '', NULL, parts) AS t FROM (
            SELECT *, regexp_extract(
                split_part(line, ',', 3),
                '^[ \t]*(\d{1,4})-(\d{1,4})-(\d{1,4}) +(\d{1,4}):(\d{1,4}):(\d{1,4})(?:\D|$)',
                ['y', 'mo', 'd', 'h', 'mi', 's']) AS parts
            FROM access_log))
    WHERE t IS NOT NULL)"""
LENIENT_HITS_IN_RANGE = f"(SELECT * FROM {LENIENT_HITS} WHERE ts BETWEEN '2016-09-27 00:10:27' AND '2016-09-27 16:10:27')"

SAVED_COUNTS = r"""(
    SELECT source_file, split_part(line, ',', 1) AS key, try_cast(split_part(line, ',', 2) AS BIGINT) AS cnt
    FROM count_lines
    WHERE regexp_full_match(split_part(line, ',', 2), '[+-]?\d+') AND cnt IS NOT NULL)"""

# DuckDB lowercases a dotted capital I to a plain i, whereas Unicode case mapping adds a combining dot.
LOWER_LINE = "lower(replace(line, 'İ', 'i '))"
WORD_LIST = f"regexp_extract_all({LOWER_LINE}, '[a-z0-9_]+')"
WORDS = (
    f"(SELECT source_file, byte_offset, unnest({WORD_LIST}) AS word FROM text_lines)"
)
SPACE_TOKENS = """(
    SELECT source_file, byte_offset, unnest(string_split(rtrim(line, ' '), ' ')) AS word
    FROM text_lines WHERE line = '' OR rtrim(line, ' ') <> '')"""
WHITESPACE_TOKENS = r"""(
    SELECT source_file, byte_offset, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)"""

PAIRS = """(
    SELECT source_file, byte_offset, split_part(line, ',', 1) AS key,
        if(contains(line, ','), substr(line, strpos(line, ',') + 1), '') AS value
    FROM pair_lines WHERE line IS NOT NULL)"""
LINKS = f"(SELECT DISTINCT key AS src, value AS dst FROM {PAIRS} WHERE key <> '' AND value <> '' AND key <> value)"
NEIGHBOURS = f"(SELECT src, dst FROM {LINKS} UNION SELECT dst, src FROM {LINKS})"
