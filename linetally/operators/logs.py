"""Parse ``ip,resource,time[,...]`` access log lines into hits, the rows with a valid timestamp."""

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.clock import parse_time, strict_time, time_literal
from linetally.functions.fields import before_first, field, is_short_log_line
from linetally.operators.rows import (
    OnMalformed,
    apply_malformed_policy,
    with_computed_once,
)

_TIME_FIELD = 2
_MAX_PREFILTER_DAYS = 3


def parse_access_log(lines: DataFrame, on_malformed: OnMalformed = "drop") -> DataFrame:
    """Add ``ip`` and ``ts_raw``, both verbatim. A line with under three fields is dropped or fails the job."""
    return _extract_fields(lines, on_malformed).filter(
        ~is_short_log_line(F.col("line"))
    )


def parse_event_time(
    df: DataFrame, col: str = "ts_raw", lenient: bool = False
) -> DataFrame:
    """Parse ``col`` into a ``ts`` column and drop rows with an unparseable timestamp."""
    return with_computed_once(df, "ts", parse_time(F.col(col), lenient)).filter(
        F.col("ts").isNotNull()
    )


def filter_time_range(
    df: DataFrame, begin: str, end: str, col: str = "ts", lenient: bool = False
) -> DataFrame:
    """Keep rows between ``begin`` and ``end``, inclusive. The bounds are parsed the same way as row timestamps."""
    return _filter_between(
        df, col, *parse_time_bounds(df.sparkSession, begin, end, lenient)
    )


def parse_time_bounds(
    spark: SparkSession, begin: str, end: str, lenient: bool = False
) -> tuple[datetime, datetime]:
    """Parse the bounds of a time range into datetimes, raising ``ValueError`` if either is invalid."""
    bounds_df = spark.sql("VALUES (?, ?) AS bounds(first, last)", args=[begin, end])
    begin_ts, end_ts = bounds_df.select(
        *[parse_time(F.col(name).cast("string"), lenient) for name in bounds_df.columns]
    ).first()
    if begin_ts is None or end_ts is None:
        raise ValueError(
            f"unreadable time bound {begin if begin_ts is None else end!r}: expected yyyy-MM-dd HH:mm:ss"
        )
    return begin_ts, end_ts


def parse_hits(
    lines: DataFrame, lenient: bool = False, on_malformed: OnMalformed = "drop"
) -> DataFrame:
    """Return the lines that have a valid timestamp, with ``ip`` and ``ts`` columns added."""
    return parse_event_time(_extract_fields(lines, on_malformed), lenient=lenient).drop(
        "ts_raw"
    )


def parse_hits_between(
    lines: DataFrame,
    begin: str,
    end: str,
    lenient: bool = False,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Return the hits between ``begin`` and ``end``, inclusive."""
    begin_ts, end_ts = parse_time_bounds(lines.sparkSession, begin, end, lenient)
    if not lenient and on_malformed == "drop":
        lines = _prefilter_by_date(lines, begin_ts, end_ts)
    return _filter_between(
        parse_hits(lines, lenient, on_malformed), "ts", begin_ts, end_ts
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Keep every line and add ``ip``, ``ts_raw``, ``ts`` and a ``status`` of ok, short or bad_time."""
    is_short = is_short_log_line(F.col("line"))
    parsed_df = _extract_fields(lines).withColumn("ts", strict_time(F.col("ts_raw")))
    status = (
        F.when(F.col("ts").isNotNull(), "ok")
        .when(is_short, "short")
        .otherwise("bad_time")
    )
    has_fields = F.col("status") != "short"
    return parsed_df.withColumn("status", status).withColumns(
        {name: F.when(has_fields, F.col(name)) for name in ("ip", "ts_raw")}
    )


def _extract_fields(lines: DataFrame, on_malformed: OnMalformed = "drop") -> DataFrame:
    line = F.col("line")
    checked_df = apply_malformed_policy(
        lines, is_short_log_line(line), on_malformed, "log line with under three fields"
    )
    return checked_df.withColumns(
        {"ip": before_first(line), "ts_raw": field(line, _TIME_FIELD)}
    )


def _filter_between(
    df: DataFrame, col: str, begin_ts: datetime, end_ts: datetime
) -> DataFrame:
    return df.filter(F.col(col).between(time_literal(begin_ts), time_literal(end_ts)))


def _prefilter_by_date(
    lines: DataFrame, begin_ts: datetime, end_ts: datetime
) -> DataFrame:
    """For short time ranges, filter on day-of-month substrings to avoid parsing lines that cannot match."""
    day_count = (end_ts.date() - begin_ts.date()).days + 1
    if not 1 <= day_count <= _MAX_PREFILTER_DAYS:
        return lines
    days = [(begin_ts + timedelta(days=n)).day for n in range(day_count)]
    day_patterns = sorted({f"-{day:0{width}d} " for day in days for width in (1, 2)})
    return lines.filter(
        reduce(or_, [F.col("line").contains(pattern) for pattern in day_patterns])
    )
