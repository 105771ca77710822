"""Maintain per-file counts and totals when log files arrive late or are re-uploaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.counting import count_by_key, merge_counts
from linetally.operators.logs import parse_hits
from linetally.operators.skew import lookup_join
from linetally.storage.scratch import checkpoint, measure
from linetally.storage.store import Change, Store, Table

VERSIONS = Table(
    "versions", "source_file string, uploaded_at timestamp_ntz", key=("source_file",)
)
PER_FILE = Table(
    "per_file",
    "source_file string, ip string, cnt bigint, uploaded_at timestamp_ntz",
    key=("source_file", "ip"),
)
TOTALS = Table("totals", "ip string, cnt bigint", key=("ip",))


def refresh_uploaded_files(
    uploads: DataFrame, output: str, originals: DataFrame | None = None
) -> DataFrame:
    """Replace the stored counts of each uploaded file with those of its latest version, and update the totals.

    ``originals`` are the logs for the initial load; they are read only if the store is empty. Returns the stored
    ``[source_file, ip, cnt, uploaded_at, ip_total]``.
    """
    store = Store(uploads.sparkSession, output)
    if originals is not None and not store.holds(VERSIONS):
        _load_originals(store, originals)
    _apply_uploads(store, uploads)
    return lookup_join(
        store.read(PER_FILE),
        measure(store.read(TOTALS)).renamed("ip", "ip_total"),
        ["ip"],
    )


def _load_originals(store: Store, originals: DataFrame) -> None:
    lines = originals.withColumn("uploaded_at", F.lit(None).cast("timestamp_ntz"))
    per_file_counts = _count_hits_per_version(lines)
    store.commit(
        Change(VERSIONS, _get_latest_versions(lines)),
        Change(PER_FILE, per_file_counts),
        Change(TOTALS, merge_counts(per_file_counts, "ip")),
    )


def _apply_uploads(store: Store, uploads: DataFrame) -> None:
    """Count hits only in file versions newer than the stored ones, and apply the deltas to the totals."""
    stored_at = F.col("stored_at")
    new_versions = measure(
        _get_latest_versions(uploads)
        .join(
            store.read(VERSIONS).withColumnRenamed("uploaded_at", "stored_at"),
            "source_file",
            "left",
        )
        .filter(stored_at.isNull() | (F.col("uploaded_at") > stored_at))
        .drop("stored_at")
    )
    if not new_versions.rows:
        return
    new_counts = _count_hits_per_version(
        lookup_join(uploads, new_versions, ["source_file", "uploaded_at"], "left_semi")
    )
    old_counts = lookup_join(
        store.read(PER_FILE), new_versions, ["source_file"], "left_semi"
    )
    deltas = merge_counts(
        new_counts.unionByName(old_counts.withColumn("cnt", -F.col("cnt"))), "ip"
    )
    totals = checkpoint(
        deltas.filter(F.col("cnt") != 0)
        .join(store.read(TOTALS).withColumnRenamed("cnt", "old_cnt"), "ip", "left")
        .select("ip", (F.coalesce("old_cnt", F.lit(0)) + F.col("cnt")).alias("cnt"))
    )
    store.commit(
        Change(VERSIONS, new_versions.df),
        Change(PER_FILE, new_counts, removals=old_counts),
        Change(
            TOTALS,
            totals.filter(F.col("cnt") > 0),
            removals=totals.filter(F.col("cnt") == 0),
        ),
    )


def _get_latest_versions(lines: DataFrame) -> DataFrame:
    return lines.groupBy("source_file").agg(F.max("uploaded_at").alias("uploaded_at"))


def _count_hits_per_version(lines: DataFrame) -> DataFrame:
    return checkpoint(
        count_by_key(parse_hits(lines), "source_file", "uploaded_at", "ip")
    )
