"""Per-IP activity over time. Every function takes hits: rows with ``source_file``, ``ip`` and ``ts``.

Hits are pre-aggregated into time buckets before any window function, so the row count per IP is bounded by the time
range rather than by traffic volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.clock import HOUR, MINUTE, epoch_seconds, from_epoch_seconds
from linetally.operators.counting import count_by_key
from linetally.operators.sessions import SESSION_GAP, build_activity_spans, merge_spans
from linetally.reports.traffic import daily_counts


def ip_sessions(hits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Group each IP's hits into numbered sessions that end after ``gap`` seconds of inactivity."""
    return merge_spans(build_activity_spans(hits, gap), gap)


def ip_peak_rate(hits: DataFrame, span: int = MINUTE) -> DataFrame:
    """Find each IP's peak hit count over a sliding window of ``span`` seconds.

    Rows are partitioned into time blocks that are processed independently. Rows at the start of a block are
    replicated to the previous block, so windows that cross a block boundary are complete.
    """
    block_seconds = max(HOUR, span)
    second = F.col("second")
    original_block = F.floor(second / block_seconds)
    sliding_window = (
        Window.partitionBy("ip", "block").orderBy(second).rangeBetween(0, span - 1)
    )
    window_counts = (
        count_by_key(hits, "ip", epoch_seconds(F.col("ts")).alias("second"))
        .withColumn(
            "block",
            F.explode(
                F.sequence(F.floor((second - span + 1) / block_seconds), original_block)
            ),
        )
        .withColumn("span_cnt", F.sum("cnt").over(sliding_window))
        .filter(F.col("block") == original_block)
    )
    earliest_peak = F.min(F.struct(-F.col("span_cnt"), second))
    return window_counts.groupBy("ip").agg(
        F.sum("cnt").alias("cnt"),
        F.max("span_cnt").alias("peak_cnt"),
        from_epoch_seconds(earliest_peak["second"]).alias("peak_start"),
    )


def ip_retention(hits: DataFrame) -> DataFrame:
    """Compute daily cohort retention, grouping IPs by the day they were first seen."""
    cohort_activity = (
        daily_counts(hits)
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("ip")))
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_later"))
        .agg(F.count("*").alias("ips"), F.sum("cnt").alias("hits"))
    )
    cohort_size = F.max("ips").over(Window.partitionBy("cohort_day"))
    return cohort_activity.withColumn("share", F.col("ips") / cohort_size)


def ip_source_lists(hits: DataFrame) -> DataFrame:
    """List each IP's source files, along with its first and last timestamps.

    Only distinct file names and days are collected, which keeps each IP's aggregation state near its output row size.
    """
    daily_stats = hits.groupBy(
        "ip", "source_file", F.col("ts").cast("date").alias("day")
    ).agg(
        F.count("*").alias("cnt"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return daily_stats.groupBy("ip").agg(
        F.sum("cnt").alias("cnt"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.size(F.collect_set("day")).cast("bigint").alias("active_days"),
        F.sort_array(F.collect_set("source_file")).alias("source_files"),
    )
