"""Data quality reports for raw log lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.clock import strict_time
from linetally.functions.hashing import fingerprint
from linetally.operators.counting import count_by_key
from linetally.operators.logs import (
    classify_lines,
    parse_access_log,
    parse_event_time,
    parse_hits,
)

# Four-digit years for which the legacy parser uses the Gregorian calendar.
_COMPARABLE_YEARS = (1583, 9999)
_SLICE_BYTES = 2**22


def log_quality_report(log: DataFrame) -> DataFrame:
    """Count valid hits, short lines, invalid timestamps, duplicate lines and out-of-order hits per file."""
    occurrences = F.col("cnt")
    status = F.col("status")
    distinct_lines = classify_lines(count_by_key(log, "source_file", "line"))
    file_counts = distinct_lines.groupBy("source_file").agg(
        F.sum(occurrences).alias("total_lines"),
        *[
            F.sum(F.when(status == value, occurrences).otherwise(0)).alias(name)
            for name, value in [
                ("hits", "ok"),
                ("short_lines", "short"),
                ("bad_times", "bad_time"),
            ]
        ],
        F.sum(F.when(F.col("line").isNotNull(), occurrences - 1).otherwise(0)).alias(
            "repeated_lines"
        ),
    )
    return file_counts.join(
        _compute_time_order_stats(parse_hits(log)), "source_file", "left"
    ).fillna({"backward_hits": 0})


def compare_clocks(log: DataFrame) -> DataFrame:
    """Parse each line's timestamp with the legacy lenient parser and compare it with strict 24-hour parsing.

    The ``verdict`` column is ``same``, ``shifted`` (hour 12 parsed as 0) or ``lenient_only``.
    """
    ts, strict_ts = F.col("ts"), F.col("strict_ts")
    verdict = (
        F.when(strict_ts.isNull(), "lenient_only")
        .when(strict_ts == ts, "same")
        .otherwise("shifted")
    )
    return (
        parse_event_time(parse_access_log(log), lenient=True)
        .filter(F.year(ts).between(*_COMPARABLE_YEARS))
        .withColumn("strict_ts", strict_time(F.col("ts_raw")))
        .select("source_file", "byte_offset", ts, verdict.alias("verdict"))
    )


def distinct_line_totals(hits: DataFrame) -> DataFrame:
    """Count each IP's hits, distinct lines, and distinct lines that appear in more than one file."""
    line_counts = hits.groupBy(fingerprint("line"), "line", "ip").agg(
        F.count("*").alias("copies"),
        (F.min("source_file") != F.max("source_file")).alias("mirrored"),
    )
    return line_counts.groupBy("ip").agg(
        F.sum("copies").alias("cnt"),
        F.count("*").alias("distinct_cnt"),
        F.count_if("mirrored").alias("mirrored_cnt"),
    )


def _compute_time_order_stats(hits: DataFrame) -> DataFrame:
    """Compute each file's timestamp range and count the hits timestamped earlier than the preceding hit.

    Adjacent rows are compared within byte-range slices, then across slice boundaries, so no task sorts a whole file.
    """
    ts = F.col("ts")
    slice_stats = (
        hits.select(
            "source_file",
            "byte_offset",
            ts,
            F.floor(F.col("byte_offset") / _SLICE_BYTES).alias("slice"),
        )
        .withColumn(
            "previous_ts",
            F.lag(ts).over(
                Window.partitionBy("source_file", "slice").orderBy("byte_offset")
            ),
        )
        .groupBy("source_file", "slice")
        .agg(
            F.count_if(ts < F.col("previous_ts")).alias("backward"),
            F.min_by(ts, "byte_offset").alias("opening_ts"),
            F.max_by(ts, "byte_offset").alias("closing_ts"),
            F.min(ts).alias("min_ts"),
            F.max(ts).alias("max_ts"),
        )
    )
    prev_closing_ts = F.lag("closing_ts").over(
        Window.partitionBy("source_file").orderBy("slice")
    )
    return (
        slice_stats.withColumn(
            "backward_at_seam", F.col("opening_ts") < prev_closing_ts
        )
        .groupBy("source_file")
        .agg(
            (F.sum("backward") + F.count_if("backward_at_seam")).alias("backward_hits"),
            F.min("min_ts").alias("min_ts"),
            F.max("max_ts").alias("max_ts"),
        )
    )
