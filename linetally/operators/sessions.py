"""Sessionization: group each IP's hits into sessions, splitting on inactivity longer than a given gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.clock import MINUTE, duration, time_bucket_index

SESSION_GAP = 30 * MINUTE


def build_activity_spans(hits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Aggregate hits into one ``[ip, first_ts, last_ts, hits]`` row per IP and time bucket of ``gap`` seconds.

    Hits in the same bucket always belong to the same session. Regardless of its traffic, an IP produces at most one
    row per bucket: 48 per day with the default gap.
    """
    time_bucket = time_bucket_index(F.col("ts"), gap).alias("slot")
    spans = hits.groupBy("ip", time_bucket).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("hits"),
    )
    return spans.drop("slot")


def merge_spans(spans: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Merge each IP's spans that overlap or are at most ``gap`` seconds apart, and add ``session_no``."""
    ip_window = Window.partitionBy("ip").orderBy("first_ts")
    prev_max_ts = F.max("last_ts").over(
        ip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        F.col("first_ts") - prev_max_ts <= duration(gap), 0
    ).otherwise(1)
    return (
        spans.withColumn("opens", is_new_session)
        .withColumn("session_no", F.sum("opens").over(ip_window))
        .groupBy("ip", "session_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("hits").alias("hits"),
        )
    )
