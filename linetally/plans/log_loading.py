"""Jobs that load and extract log lines without aggregating them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.logs import (
    classify_lines,
    parse_hits_between,
    parse_access_log,
)
from linetally.operators.ordering import add_row_numbers
from linetally.operators.rows import OnMalformed
from linetally.sinks.tables import replace_table, with_storage_area
from linetally.sinks.text import write_delimited
from linetally.storage import paths

LOADED = "loaded"


def load_access_log(
    log: DataFrame, output: str, on_malformed: OnMalformed = "drop"
) -> DataFrame:
    """Load raw logs into a typed table partitioned by day, and quarantine lines that cannot be parsed.

    Hits go to ``loaded/area=accepted/day=<date>`` and all other lines, unchanged, to ``loaded/area=quarantine``. Logs
    arrive roughly in time order, so they are written without a shuffle. Returns the parse result for every line.
    """
    if on_malformed != "drop":
        # Validate in a separate pass, so a line with too few fields fails the job before the previous load is replaced.
        parse_access_log(log, on_malformed).count()
    classified = classify_lines(log).select(
        "source_file",
        "byte_offset",
        "status",
        "ip",
        "ts_raw",
        "ts",
        "line",
        F.col("ts").cast("date").alias("day"),
    )
    stored = replace_table(
        with_storage_area(classified, F.col("status") == "ok"),
        paths.join(output, LOADED),
        "area",
        "day",
    )
    return stored.drop("line", "day", "area")


def extract_time_range(log: DataFrame, output: str, begin: str, end: str) -> DataFrame:
    """Merge the lines in a time range from all files into one log sorted by timestamp, in a new directory.

    Returns each line with its source file, byte offset and ``line_no`` in the merged log.
    """
    hits = parse_hits_between(log, begin, end).select(
        "source_file", "byte_offset", "ts", "line"
    )
    paths.require_absent(log.sparkSession, output)
    merged = add_row_numbers(hits, "line_no", "ts", "source_file", "byte_offset")
    write_delimited(merged.select("line"), output)
    return merged.select("source_file", "byte_offset", "line_no", "ts", "line")
