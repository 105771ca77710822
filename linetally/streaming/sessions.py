"""Streaming sessionization of a log feed."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.clock import duration, time_literal
from linetally.operators.sessions import SESSION_GAP, build_activity_spans, merge_spans
from linetally.operators.skew import lookup_join
from linetally.storage.scratch import Measured, checkpoint
from linetally.storage.store import Change, Store, Table
from linetally.streaming.feed import parse_feed_hits
from linetally.streaming.runner import build_store_writer, run

# Both timestamps are in the key to allow predicate pushdown. An extended session is deleted and reinserted.
SESSIONS = Table(
    "sessions",
    "ip string, first_ts timestamp_ntz, last_ts timestamp_ntz, hits bigint",
    key=("first_ts", "last_ts", "ip"),
)

_MAX_FILTERED_DAYS = 50


def live_sessions(
    feed: DataFrame, output: str, gap: int = SESSION_GAP, interval: str | None = None
) -> DataFrame:
    """Maintain each IP's sessions, including open ones. A late hit may extend a session or merge two.

    New hits are merged with the stored sessions for the same IPs and days; earlier hits are never reread.
    """
    store = Store(feed.sparkSession, output)

    def build_changes(batch: Measured) -> list[Change]:
        candidate_sessions = store.read(SESSIONS).filter(
            _candidate_session_filter(batch.df, gap)
        )
        stored_sessions = checkpoint(
            lookup_join(candidate_sessions, batch.distinct("ip"), ["ip"], "left_semi")
        )
        merged_sessions = merge_spans(
            build_activity_spans(batch.df, gap).unionByName(stored_sessions), gap
        )
        return [Change(SESSIONS, merged_sessions, removals=stored_sessions)]

    run(
        build_store_writer(
            parse_feed_hits(feed).select("ip", "ts"), store, build_changes
        ),
        store.spark,
        interval,
    )
    return store.read(SESSIONS)


def _candidate_session_filter(hits: DataFrame, gap: int) -> Column:
    """Build a predicate that matches at least every session within ``gap`` of a hit.

    Time ranges are computed per day, so one outlier timestamp cannot widen the range for the whole batch.
    """
    daily_ranges = (
        hits.groupBy(F.col("ts").cast("date"))
        .agg(F.min("ts"), F.max("ts"))
        .take(_MAX_FILTERED_DAYS + 1)
    )
    if len(daily_ranges) > _MAX_FILTERED_DAYS:
        return F.lit(True)
    gap_interval = duration(gap)
    overlap_predicates = [
        (F.col("last_ts") >= time_literal(min_ts) - gap_interval)
        & (F.col("first_ts") <= time_literal(max_ts) + gap_interval)
        for _, min_ts, max_ts in daily_ranges
    ]
    return reduce(or_, overlap_predicates, F.lit(False))
