"""Traffic aggregations over event-time windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.clock import (
    MINUTE,
    duration,
    time_bucket_index,
    time_bucket_start,
)
from linetally.operators.logs import parse_hits
from linetally.storage.scratch import Measured
from linetally.storage.store import Change, Store, Table
from linetally.streaming.feed import deduplicate_stream
from linetally.streaming.runner import build_store_writer, run

WINDOWS = Table(
    "windows",
    "window_start timestamp_ntz, hits bigint, ips bigint, late_hits bigint",
    key=("window_start",),
)
LATE_HITS = Table(
    "late_hits",
    "source_file string, byte_offset bigint, ip string, ts timestamp_ntz, collected_at timestamp_ntz",
    key=("source_file", "byte_offset"),
    append_only=True,
)
ALERTS = Table(
    "alerts",
    "ip string, window_start timestamp_ntz, cnt bigint",
    key=("window_start", "ip"),
)

_WINDOWS_PER_STATE_ROW = 15


def live_window_counts(
    feed: DataFrame,
    output: str,
    width: int = 5 * MINUTE,
    grace: int = 10 * MINUTE,
    interval: str | None = None,
) -> DataFrame:
    """Count hits and distinct IPs in tumbling windows of ``width`` seconds, counting late hits separately.

    A hit is late if it was collected more than ``grace`` seconds after its event time; it is then also written to the
    ``late_hits`` table. Lateness depends only on the row, not on processing time.
    """
    store = Store(feed.sparkSession, output)
    counter = F.col("counter")
    counter_names = ("hits", "ips", "late_hits")
    is_late = F.col("collected_at") - F.col("ts") > duration(grace)
    # Emit one event per counter that a hit increments. Hit-specific columns are null for "ips" events, so a single
    # deduplication drops both duplicate deliveries and repeated IPs within a window.
    hit_cols = ("source_file", "byte_offset", "ts", "collected_at")
    events = (
        parse_hits(feed)
        .withColumn(
            "window_start",
            time_bucket_start(time_bucket_index(F.col("ts"), width), width),
        )
        .withColumn(
            "counter",
            F.explode(
                F.when(is_late, F.lit(["late_hits"])).otherwise(F.lit(["hits", "ips"]))
            ),
        )
        .withColumns({name: F.when(counter != "ips", F.col(name)) for name in hit_cols})
        .drop("line")
    )

    def build_changes(batch: Measured) -> list[Change]:
        increments = batch.df.groupBy("window_start").agg(
            *[F.count_if(counter == name).alias(name) for name in counter_names]
        )
        windows = increments.alias("added").join(
            store.read(WINDOWS).alias("stored"), "window_start", "left"
        )
        totals = [
            (F.col(f"added.{name}") + F.zeroifnull(f"stored.{name}")).alias(name)
            for name in counter_names
        ]
        return [
            Change(WINDOWS, windows.select("window_start", *totals)),
            Change(LATE_HITS, batch.df.filter(counter == "late_hits")),
        ]

    unique_events = deduplicate_stream(
        events, ["window_start", "ip", "source_file", "byte_offset"]
    )
    run(build_store_writer(unique_events, store, build_changes), store.spark, interval)
    return store.read(WINDOWS)


def live_rate_alerts(
    log: DataFrame,
    output: str,
    min_hits: int = 20,
    minutes: int = 5,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert when an IP reaches ``min_hits`` hits in a sliding window of ``minutes`` with a one-minute slide.

    An alert is written by the micro-batch that reaches the threshold, and later hits update its count.
    """
    store = Store(log.sparkSession, output)
    # Adjacent windows share a state row, so a hit updates one or two rows instead of one per window.
    block_size = _WINDOWS_PER_STATE_ROW
    minute = F.col("minute")
    first_window = F.col("block") * block_size
    window_counts = [
        F.count_if((minute - first_window).between(i, i + minutes - 1))
        for i in range(block_size)
    ]
    alerts = (
        parse_hits(log)
        .withColumn("minute", time_bucket_index(F.col("ts"), MINUTE))
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    F.floor((minute - minutes + 1) / block_size),
                    F.floor(minute / block_size),
                )
            ),
        )
        .groupBy("ip", "block")
        .agg(F.array(*window_counts).alias("counts"))
        .select("ip", "block", F.posexplode("counts").alias("offset", "cnt"))
        .filter(F.col("cnt") >= min_hits)
        .select(
            "ip",
            time_bucket_start(first_window + F.col("offset"), MINUTE).alias(
                "window_start"
            ),
            "cnt",
        )
    )
    run(
        build_store_writer(alerts, store, lambda batch: [Change(ALERTS, batch.df)]),
        store.spark,
        interval,
    )
    return store.read(ALERTS)
