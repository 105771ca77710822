"""Log timestamp parsing and bucketing. Timestamps are timezone-naive and independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)

# Variants of "yyyy-MM-dd HH:mm:ss" accepted by each parser. The strict pattern also validates field ranges, since a
# failed cast costs a JVM exception; only nonexistent dates, such as February 30, are left for the cast to reject.
_STRICT_TIME_PATTERN = r"^(?!0000)\d{4}-(?:0?[1-9]|1[0-2])-(?:[12]\d|0?[1-9]|3[01]) (?:1\d|2[0-3]|0?\d):[0-5]?\d:[0-5]?\d\z"
_LENIENT_TIME_PATTERN = (
    r"^[ \t]*(\d{1,4})-(\d{1,4})-(\d{1,4}) +(\d{1,4}):(\d{1,4}):(\d{1,4})(?!\d)"
)


def strict_time(text: Column) -> Column:
    """Strictly parse a 24-hour timestamp, returning null if invalid. Two-digit fields need not be zero-padded."""
    return F.when(text.rlike(_STRICT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_lenient_time(text: Column) -> Column:
    """Parse a timestamp with the legacy rules used for previously published counts.

    Hour 12 is parsed as 0, out-of-range fields roll over (September 31 becomes October 1), and leading spaces, leading
    tabs and trailing text are ignored. Any other format returns null.
    """
    year, month, day, hour, minute, second = (
        F.regexp_extract(text, _LENIENT_TIME_PATTERN, group).cast("int")
        for group in range(1, 7)
    )
    zero, one = F.lit(0), F.lit(1)
    rollover_ts = F.make_date(year, one, one).cast("timestamp_ntz") + F.make_interval(
        zero,
        month - 1,
        zero,
        day - 1,
        F.when(hour == 12, 0).otherwise(hour),
        minute,
        second,
    )
    # Fast path: nearly all timestamps are well formed, and a cast is much faster than six regex extractions.
    noon_offset = F.when(text.contains(" 12:"), duration(12 * HOUR)).otherwise(
        duration(0)
    )
    return F.coalesce(
        strict_time(text) - noon_offset,
        F.when(text.rlike(_LENIENT_TIME_PATTERN), rollover_ts),
    )


def parse_time(text: Column, lenient: bool = False) -> Column:
    return parse_lenient_time(text) if lenient else strict_time(text)


def time_literal(dt: datetime) -> Column:
    return F.lit(dt.isoformat(" ")).cast("timestamp_ntz")


def duration(seconds: Column | int) -> Column:
    return F.expr("INTERVAL 1 SECOND") * seconds


def epoch_seconds(ts: Column) -> Column:
    return (ts - time_literal(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    return time_literal(_EPOCH) + duration(seconds)


def time_bucket_index(
    ts: Column, bucket_seconds: int, origin: datetime = _EPOCH
) -> Column:
    """Return the index of the fixed-width time bucket containing ``ts``. Bucket 0 starts at ``origin``."""
    return F.floor((ts - time_literal(origin)).cast("bigint") / bucket_seconds)


def time_bucket_start(
    bucket_index: Column, bucket_seconds: int, origin: datetime = _EPOCH
) -> Column:
    """Return the start timestamp of a time bucket. Inverse of ``time_bucket_index``."""
    return time_literal(origin) + duration(bucket_index.cast("bigint") * bucket_seconds)
