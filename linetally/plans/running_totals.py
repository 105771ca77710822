"""Running totals per IP, seeded from saved counts and updated incrementally from new log files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.counting import merge_counts, checked_cast_to_long
from linetally.plans.pending_files import (
    LogSource,
    count_hits_in_files,
    list_file_names,
)
from linetally.plans.saved_counts import sum_saved_counts
from linetally.storage.scratch import checkpoint, measure
from linetally.storage.store import Change, Store, Table

TOTALS = Table("totals", "ip string, cnt bigint", key=("ip",))
APPLIED_FILES = Table(
    "applied_files", "source_file string", key=("source_file",), append_only=True
)


def upsert_ip_totals(
    log: LogSource, output: str, saved: DataFrame | None = None
) -> DataFrame:
    """Add hits from unprocessed log files to the stored totals, which are seeded from the saved counts.

    Text files are identified by path, and files in a table by name; for files that change, see
    ``refresh_uploaded_files``. Processed files are recorded in the same commit as the totals, so a rerun or an
    interrupted run cannot double-count a file.

    Returns ``[ip, old_cnt, added_cnt, cnt, action]`` for every IP.
    """
    file_names = list_file_names(log)
    store = Store(file_names.sparkSession, output)
    if saved is not None and not store.holds(TOTALS):
        store.commit(
            Change(TOTALS, sum_saved_counts(saved).withColumnRenamed("key", "ip"))
        )
    new_files = measure(
        file_names.join(store.read(APPLIED_FILES), "source_file", "left_anti")
    )
    merged = checkpoint(
        _merge_totals(
            store.read(TOTALS), merge_counts(count_hits_in_files(log, new_files), "ip")
        )
    )
    if new_files.rows:
        store.commit(
            Change(TOTALS, merged.filter(F.col("action") != "unchanged")),
            Change(APPLIED_FILES, new_files.df),
        )
    return merged


def _merge_totals(totals: DataFrame, increments: DataFrame) -> DataFrame:
    old_cnt = F.col("old_cnt")
    added_cnt = F.zeroifnull("added_cnt")
    action = (
        F.when(old_cnt.isNull(), "inserted")
        .when(added_cnt == 0, "unchanged")
        .otherwise("updated")
    )
    joined = totals.withColumnRenamed("cnt", "old_cnt").join(
        increments.withColumnRenamed("cnt", "added_cnt"), "ip", "full"
    )
    return joined.select(
        "ip",
        old_cnt,
        added_cnt.alias("added_cnt"),
        checked_cast_to_long(
            F.zeroifnull(old_cnt).cast("decimal(20,0)") + added_cnt
        ).alias("cnt"),
        action.alias("action"),
    )
