"""Maintenance jobs for counts saved by earlier runs as ``key,count`` lines. The source logs may no longer exist.

The jobs take ``[source_file, byte_offset, line]`` rows, so a rejected line can be traced to its file and offset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.fields import file_stem
from linetally.operators.counting import merge_counts, wide_sum
from linetally.operators.ordering import sort_by_count_desc, sort_by_key
from linetally.operators.ranking import top_count_levels
from linetally.operators.rows import OnMalformed
from linetally.operators.saved_counts import classify_counts, parse_counts
from linetally.sinks.sequence_files import is_int32_count, write_sequence_file
from linetally.sinks.tables import replace_table, with_storage_area
from linetally.sinks.text import replace_output
from linetally.sources.sequence_files import read_sequence_file
from linetally.storage import paths
from linetally.storage.scratch import checkpoint, measure

TOTALS = "totals"
TOP = "top"
PER_SOURCE = "per_source"
VALIDATED = "validated"
RECORDS = "records"
QUARANTINE = "quarantine"


def sum_saved_counts(lines: DataFrame, on_malformed: OnMalformed = "drop") -> DataFrame:
    """Sum the valid counts for each key, as ``[key, cnt]``."""
    return merge_counts(parse_counts(lines, on_malformed=on_malformed), "key")


def merge_saved_counts(
    lines: DataFrame, output: str, on_malformed: OnMalformed = "drop"
) -> DataFrame:
    """Sum saved partial counts into ``totals`` and write malformed lines to ``quarantine``.

    In ``"fail"`` mode, a malformed line fails the job before anything is published.
    """
    totals = checkpoint(sort_by_key(sum_saved_counts(lines, on_malformed), "key"))
    _write_quarantine(classify_counts(lines), output)
    replace_output(totals, paths.join(output, TOTALS))
    return totals


def top_saved_counts(lines: DataFrame, output: str, levels: int = 10) -> DataFrame:
    """Write the keys whose saved totals are in the top count levels to ``top``, sorted by count descending."""
    top_counts = checkpoint(
        sort_by_count_desc(top_count_levels(sum_saved_counts(lines), levels), "key")
    )
    replace_output(top_counts.drop("count_level"), paths.join(output, TOP))
    return top_counts


def validate_saved_counts(lines: DataFrame, output: str) -> DataFrame:
    """Type every saved line into ``validated/area=accepted``, or say why not in ``validated/area=quarantine``."""
    classified = classify_counts(lines).select(
        "source_file", "byte_offset", "key", "cnt", "status", "line"
    )
    stored = replace_table(
        with_storage_area(classified, F.col("status") == "ok"),
        paths.join(output, VALIDATED),
        "area",
    )
    return stored.drop("line", "area")


def compact_saved_counts(lines: DataFrame, output: str) -> DataFrame:
    """Compact each source's partial count files into ``per_source/source=<stem>``, with one line per key.

    Files already partitioned by source keep that source. Nothing is published unless the grand total reconciles with
    a separate pass over the input.
    """
    source = (
        F.col("source")
        if "source" in lines.columns
        else file_stem(F.col("source_file"))
    )
    partial_counts = parse_counts(lines, on_malformed="drop").withColumn(
        "source", source
    )
    compacted = measure(
        merge_counts(partial_counts, "source", "key"), grand_total=wide_sum("cnt")
    )
    input_total = partial_counts.agg(wide_sum("cnt")).first()[0]
    output_total = compacted.totals["grand_total"]
    if input_total != output_total:
        raise RuntimeError(
            f"compaction changed the grand total from {input_total} to {output_total}"
        )
    _write_quarantine(classify_counts(lines), output)
    replace_output(compacted.df, paths.join(output, PER_SOURCE), by="source")
    return compacted.df


def export_sequence_files(lines: DataFrame, output: str) -> DataFrame:
    """Export saved counts as SequenceFiles in ``records``. Malformed lines and int32 overflows go to ``quarantine``.

    Returns ``[key, records, cnt]``, aggregated from the written files.
    """
    paths.require_absent(lines.sparkSession, paths.join(output, RECORDS))
    classified = classify_counts(lines)
    fits_int32 = is_int32_count(F.col("cnt"))
    status = F.when(
        (F.col("status") == "ok") & ~fits_int32, "beyond_32_bits"
    ).otherwise(F.col("status"))
    _write_quarantine(classified.withColumn("status", status), output)
    # Write the records last because they are never overwritten: a run that fails before this point is safe to retry.
    write_sequence_file(
        classified.filter(fits_int32).select("key", "cnt"), paths.join(output, RECORDS)
    )
    return total_records(
        read_sequence_file(lines.sparkSession, paths.join(output, RECORDS))
    )


def total_records(records: DataFrame) -> DataFrame:
    """Return the number of SequenceFile records and the sum of their counts for each key."""
    return records.groupBy("key").agg(
        F.count("*").alias("records"), F.sum("cnt").alias("cnt")
    )


def _write_quarantine(classified: DataFrame, output: str) -> None:
    rejected = classified.filter(F.col("status") != "ok").select(
        "source_file", "byte_offset", "status", "line"
    )
    replace_table(rejected.hint("rebalance"), paths.join(output, QUARANTINE))
