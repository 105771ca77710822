"""Streaming counts. Spark maintains the aggregation state, and each micro-batch writes only the updated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.counting import count_by_key
from linetally.operators.logs import parse_hits_between
from linetally.operators.ranking import top_count_levels
from linetally.operators.saved_counts import parse_counts
from linetally.operators.skew import lookup_join
from linetally.operators.words import tokenize_whitespace
from linetally.reports.traffic import daily_counts
from linetally.storage.scratch import Measured, checkpoint, measure
from linetally.storage.store import Change, Store, Table
from linetally.streaming.feed import parse_feed_hits
from linetally.streaming.runner import build_store_writer, run

WORD_COUNTS = Table("word_counts", "word string, cnt bigint", key=("word",))
PER_FILE = Table(
    "per_file", "source_file string, ip string, cnt bigint", key=("source_file", "ip")
)
TOTALS = Table("totals", "ip string, cnt bigint", key=("ip",))
DAILY_COUNTS = Table(
    "daily_counts", "day date, ip string, cnt bigint", key=("day", "ip")
)
DAILY_TOP = Table(
    "daily_top", "day date, ip string, cnt bigint, count_level int", key=("day", "ip")
)
NEW_IPS = Table("new_ips", "ip string, first_ts timestamp_ntz, cnt bigint", key=("ip",))


def live_word_counts(
    lines: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain running counts of whitespace-delimited tokens."""
    store = Store(lines.sparkSession, output)
    counts = count_by_key(tokenize_whitespace(lines), "word")
    run(
        build_store_writer(
            counts, store, lambda batch: [Change(WORD_COUNTS, batch.df)]
        ),
        store.spark,
        interval,
    )
    return store.read(WORD_COUNTS)


def live_access_counts(
    log: DataFrame, output: str, begin: str, end: str, interval: str | None = None
) -> DataFrame:
    """Maintain per-file and total hit counts for each IP within a time range.

    Returns ``[source_file, ip, cnt, ip_total]``.
    """
    store = Store(log.sparkSession, output)
    # Emit each hit twice, with its source_file and with null, so that one aggregation feeds both tables.
    hits = parse_hits_between(log, begin, end).withColumn(
        "source_file", F.explode(F.array("source_file", F.lit(None)))
    )
    is_total = F.col("source_file").isNull()

    def build_changes(batch: Measured) -> list[Change]:
        return [
            Change(PER_FILE, batch.df.filter(~is_total)),
            Change(TOTALS, batch.df.filter(is_total)),
        ]

    run(
        build_store_writer(
            count_by_key(hits, "source_file", "ip"), store, build_changes
        ),
        store.spark,
        interval,
    )
    return lookup_join(
        store.read(PER_FILE),
        measure(store.read(TOTALS)).renamed("ip", "ip_total"),
        ["ip"],
    )


def live_top_ips(
    feed: DataFrame, output: str, levels: int = 10, interval: str | None = None
) -> DataFrame:
    """Maintain each day's top IPs by hit count, including ties.

    All daily counts are stored, since an IP can enter the top list without a new hit when two higher ranks become
    tied. Only the days present in a micro-batch are re-ranked.
    """
    store = Store(feed.sparkSession, output)

    def build_changes(batch: Measured) -> list[Change]:
        affected_days = measure(batch.df.select("day").distinct())
        stored_counts = lookup_join(
            store.read(DAILY_COUNTS), affected_days, ["day"], "left_semi"
        )
        stale_top_ips = lookup_join(
            store.read(DAILY_TOP), affected_days, ["day"], "left_semi"
        )
        merged_counts = (
            stored_counts.unionByName(batch.df)
            .groupBy("day", "ip")
            .agg(F.max("cnt").alias("cnt"))
        )
        top_ips = top_count_levels(merged_counts, levels, by=["day"])
        return [
            Change(DAILY_COUNTS, batch.df),
            Change(DAILY_TOP, top_ips, removals=stale_top_ips),
        ]

    run(
        build_store_writer(daily_counts(parse_feed_hits(feed)), store, build_changes),
        store.spark,
        interval,
    )
    return store.read(DAILY_TOP)


def live_new_ips(
    feed: DataFrame, saved: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Track the first-seen timestamp and hit count of each IP that is absent from the saved counts."""
    store = Store(feed.sparkSession, output)
    known_ips = checkpoint(
        parse_counts(saved, on_malformed="drop")
        .select(F.col("key").alias("ip"))
        .distinct()
    )
    ip_stats = (
        parse_feed_hits(feed)
        .groupBy("ip")
        .agg(F.min("ts").alias("first_ts"), F.count("*").alias("cnt"))
    )

    def build_changes(batch: Measured) -> list[Change]:
        returning_ips = lookup_join(known_ips, batch.select("ip"), ["ip"], "left_semi")
        return [Change(NEW_IPS, batch.df.join(returning_ips, "ip", "left_anti"))]

    run(build_store_writer(ip_stats, store, build_changes), store.spark, interval)
    return store.read(NEW_IPS)
