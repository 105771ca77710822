"""Resumable hit totals for a log directory too large for one run, processed one group of files at a time."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from linetally.operators.ordering import add_row_numbers, sort_by_key
from linetally.plans.pending_files import (
    LogSource,
    count_hits_in_files,
    list_file_names,
)
from linetally.sinks.text import replace_output
from linetally.storage import paths
from linetally.storage.scratch import checkpoint, measure
from linetally.storage.store import Change, Store, Table

PROGRESS = "progress"
TOTALS = "totals"

PARTIALS = Table(
    "partials",
    "step bigint, ip string, cnt bigint, files bigint",
    key=("step", "ip"),
    append_only=True,
)
DONE_FILES = Table(
    "done_files", "source_file string", key=("source_file",), append_only=True
)


def count_in_groups(
    log: LogSource, output: str, groups: int = 16, stop_after: int | None = None
) -> DataFrame | None:
    """Count hits in unprocessed files, committing after each group of files, and then publish ``totals``.

    If a run fails or stops after ``stop_after`` groups, the next run with the same output resumes from the last
    commit. Returns ``[ip, cnt, files]`` once every file is processed, and ``None`` until then.
    """
    if groups < 1:
        raise ValueError(f"groups must be at least 1, not {groups}")
    file_names = list_file_names(log)
    store = Store(file_names.sparkSession, paths.join(output, PROGRESS))
    pending_files = add_row_numbers(
        file_names.join(store.read(DONE_FILES), "source_file", "left_anti"),
        "place",
        "source_file",
    )
    name_ranges = _get_file_name_ranges(pending_files, groups)
    for first_file, last_file in name_ranges[:stop_after]:
        _process_file_group(
            store,
            log,
            pending_files.filter(F.col("source_file").between(first_file, last_file)),
        )
    if stop_after is not None and stop_after < len(name_ranges):
        return None
    totals = (
        store.read(PARTIALS)
        .groupBy("ip")
        .agg(F.sum("cnt").alias("cnt"), F.sum("files").alias("files"))
    )
    sorted_totals = checkpoint(sort_by_key(totals, "ip"))
    replace_output(sorted_totals, paths.join(output, TOTALS), success_marker=True)
    return sorted_totals


def _get_file_name_ranges(pending_files: DataFrame, groups: int) -> list[Row]:
    """Return the first and last file name of each group."""
    file_count = pending_files.agg(F.count("*")).scalar()
    grouped = pending_files.withColumn(
        "group", F.floor((F.col("place") - 1) * groups / file_count)
    ).groupBy("group")
    return sorted(
        grouped.agg(F.min("source_file"), F.max("source_file")).drop("group").collect()
    )


def _process_file_group(store: Store, log: LogSource, files: DataFrame) -> None:
    file_names = measure(files.select("source_file"))
    partial_counts = (
        count_hits_in_files(log, file_names)
        .groupBy("ip")
        .agg(F.sum("cnt").alias("cnt"), F.count("*").alias("files"))
    )
    step = F.lit(store.version + 1).cast("bigint")
    store.commit(
        Change(PARTIALS, partial_counts.withColumn("step", step)),
        Change(DONE_FILES, file_names.df),
    )
