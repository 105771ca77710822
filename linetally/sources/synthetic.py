"""Synthetic input data for load tests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.clock import time_bucket_start

_ROWS_PER_SECOND = 1000


def generate_ip_log(
    spark: SparkSession, n: int = 1_000_000, *, start: datetime
) -> DataFrame:
    """Generate ``n`` distinct pseudo-IPs as ``[ip, stamp]`` rows with 12-hour ``yyyyMMddhhmmss`` timestamps.

    Every key is unique, which is the worst case for partial aggregation and for ranking with ties.
    """
    ts = time_bucket_start(F.floor(F.col("id") / _ROWS_PER_SECOND), 1, origin=start)
    parts = [
        F.extract(F.lit(unit), ts).cast("int")
        for unit in ("year", "month", "day", "hour", "minute", "second")
    ]
    parts[3] = (parts[3] + 11) % 12 + 1
    return spark.range(1, n + 1).select(
        F.concat(F.lit("192.168.0."), F.col("id").cast("string")).alias("ip"),
        F.format_string("%04d%02d%02d%02d%02d%02d", *parts).alias("stamp"),
    )
