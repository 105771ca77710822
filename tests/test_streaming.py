"""Tests that streaming jobs match the batch results regardless of micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from linetally.operators.pairs import parse_pairs
from linetally.plans.access_counts import STANDARD_RANGE
from linetally.queries import streams
from linetally.queries.inputs import FEED_HITS
from linetally.session import overridden
from linetally.sources.tables import SCHEMAS, read_table, stream_parquet
from linetally.sources.text import stream_lines
from linetally.storage.store import Store
from linetally.streaming import counts, feed, inversion, sessions, windows
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    run_sql,
    sorted_rows,
    stop_before_commit,
    to_tuples,
    write_files,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


class LandingZone:
    """A streaming source directory that receives a table's rows one Parquet file at a time."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder
        self.schema = SCHEMAS[table]
        self.output = str(folder / "out")
        (folder / "in").mkdir()

    def deliver(self, rows):
        """Write the rows to a new Parquet file and return a streaming DataFrame over all input files."""
        file_index = len(list((self.folder / "in").iterdir()))
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.folder / "in" / f"{file_index}.parquet",
        )
        return stream_parquet(
            self.spark, str(self.folder / "in"), self.schema, files_per_batch=1
        )

    def forget_that_the_last_batch_finished(self):
        """Delete the latest checkpoint commit to simulate a crash after a batch is written but before Spark commits it."""
        commit_file = max(self.folder.glob("out/*checkpoint/commits/[0-9]"))
        commit_file.unlink()
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)


def split_into_three_batches(folder, table):
    rows = to_tuples(run_sql(folder, f"FROM {table}"))
    random.Random(3).shuffle(rows)
    return rows[0::3], rows[1::3], rows[2::3]


def make_feed_rows(source_file, *hits):
    """Build synthetic ``log_feed`` rows from ``(ip, time_of_day)`` tuples."""
    return [
        (source_file, n, f"{ip},/,2016-09-27 {time_of_day}", datetime(2016, 9, 28))
        for n, (ip, time_of_day) in enumerate(hits)
    ]


def access_counts(log, output, _):
    return counts.live_access_counts(log, output, *STANDARD_RANGE)


def new_ips(lines, output, folder):
    return counts.live_new_ips(
        lines, read_table(lines.sparkSession, folder, "count_lines"), output
    )


def inverted_lists(lines, output, _):
    return inversion.live_inversion(parse_pairs(lines), output)


def adapt_job(job):
    return lambda lines, output, _: job(lines, output)


JOBS = {
    "word_counts": (
        "text_lines",
        adapt_job(counts.live_word_counts),
        streams.STREAM_WORD_COUNT_SQL,
    ),
    "access_counts": (
        "access_log",
        access_counts,
        streams.STREAM_ACCESS_COUNTS_PER_SOURCE_SQL,
    ),
    "top_ips": ("log_feed", adapt_job(counts.live_top_ips), streams.STREAM_TOP_IPS_SQL),
    "new_ips": ("log_feed", new_ips, streams.STREAM_NEW_IPS_SQL),
    "windows": (
        "log_feed",
        adapt_job(windows.live_window_counts),
        streams.STREAM_WINDOW_COUNTS_SQL,
    ),
    "alerts": (
        "access_log",
        adapt_job(windows.live_rate_alerts),
        streams.STREAM_RATE_ALERTS_SQL,
    ),
    "sessions": (
        "log_feed",
        adapt_job(sessions.live_sessions),
        streams.STREAM_IP_SESSIONS_SQL,
    ),
    "inversion": ("pair_lines", inverted_lists, streams.STREAM_INVERT_PAIRS_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, tmp_path, odd_dir, name
):
    table, job, sql = JOBS[name]
    landing = LandingZone(spark, tmp_path, table)
    first_batch, second_batch, third_batch = split_into_three_batches(odd_dir, table)
    job(landing.deliver(first_batch), landing.output, odd_dir)
    landing.forget_that_the_last_batch_finished()
    with stop_before_commit(0):
        job(landing.deliver(second_batch), landing.output, odd_dir)
    result_df = job(landing.deliver(third_batch), landing.output, odd_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, odd_dir, sql)


def test_ingest_writes_hits_and_quarantines_malformed_lines_exactly_once(
    spark, tmp_path, odd_dir
):
    landing = LandingZone(spark, tmp_path, "log_feed")
    first_batch, second_batch, third_batch = split_into_three_batches(
        odd_dir, "log_feed"
    )
    feed.ingest_feed(landing.deliver(first_batch), landing.output)
    landing.forget_that_the_last_batch_finished()
    landing.deliver(second_batch)
    assert_matches_sql(
        feed.ingest_feed(landing.deliver(third_batch), landing.output),
        odd_dir,
        streams.STREAM_LOG_INGEST_SQL,
    )

    quarantine_df = spark.read.parquet(f"{landing.output}/ingested").filter(
        "area = 'quarantine'"
    )
    malformed_sql = f"""
        SELECT DISTINCT source_file, byte_offset, line
        FROM log_feed ANTI JOIN {FEED_HITS} USING (source_file, byte_offset)"""
    assert_matches_sql(
        quarantine_df.select("source_file", "byte_offset", "line"),
        odd_dir,
        malformed_sql,
    )


def test_late_hits_are_recorded_without_duplicates(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "log_feed")
    rows = make_feed_rows("a.log", ("late", "23:49:59"), ("just in time", "23:50:00"))
    landing.deliver(rows)
    windows.live_window_counts(landing.deliver(rows), landing.output)
    assert sorted_rows(
        Store(spark, landing.output).read(windows.LATE_HITS).select("ip")
    ) == [("late",)]


def test_late_hit_merges_two_sessions(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "log_feed")
    stream_df = landing.deliver(
        make_feed_rows("a.log", ("x", "10:00:00"), ("x", "11:00:00"))
    )
    assert sessions.live_sessions(stream_df, landing.output).count() == 2
    merged_df = sessions.live_sessions(
        landing.deliver(make_feed_rows("b.log", ("x", "10:30:00"))), landing.output
    )
    assert sorted_rows(merged_df) == [
        ("x", datetime(2016, 9, 27, 10), datetime(2016, 9, 27, 11), 3)
    ]


def test_top_ips_updates_dense_ranks_as_ties_form_and_break(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "log_feed")

    def run_batch(source_file, ips):
        stream_df = landing.deliver(
            make_feed_rows(source_file, *[(ip, "10:00:00") for ip in ips])
        )
        return sorted_rows(counts.live_top_ips(stream_df, landing.output, levels=2))

    day = date(2016, 9, 27)
    assert run_batch("1.log", "aaabbc") == [(day, "a", 3, 1), (day, "b", 2, 2)]
    assert run_batch("2.log", "b") == [
        (day, "a", 3, 1),
        (day, "b", 3, 1),
        (day, "c", 1, 2),
    ]
    assert run_batch("3.log", "b") == [(day, "a", 3, 2), (day, "b", 4, 1)]


def test_alert_is_stored_at_threshold_and_updated_by_later_batches(spark, tmp_path):
    def run_batch(source_file, hit_count):
        folder = write_files(
            tmp_path / "in", {source_file: ["x,/,2016-09-27 10:00:30"] * hit_count}
        )
        alerts_df = windows.live_rate_alerts(
            stream_lines(spark, folder), str(tmp_path / "out"), min_hits=3, minutes=2
        )
        return [
            (window_start.minute, cnt)
            for _, window_start, cnt in sorted_rows(alerts_df)
        ]

    assert run_batch("1.log", 2) == []
    assert run_batch("2.log", 1) == [(59, 3), (0, 3)]
    assert run_batch("3.log", 4) == [(59, 7), (0, 7)]


def test_running_stream_can_be_read_and_stopped_from_another_thread(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a.txt": ["red blue red"]})
    output = str(tmp_path / "out")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            counts.live_word_counts, stream_lines(spark, folder), output, "1 second"
        )
        while Store(spark, output).version < 0 and not future.done():
            time.sleep(0.2)
        (query,) = spark.streams.active
        try:
            snapshot_rows = sorted_rows(Store(spark, output).read(counts.WORD_COUNTS))
        finally:
            query.stop()
    assert snapshot_rows == sorted_rows(future.result()) == [("blue", 1), ("red", 2)]


def test_rejects_existing_store_without_checkpoint(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "text_lines")
    store = Store(spark, landing.output)
    store.commit()
    store.commit()
    with pytest.raises(Exception, match="does not follow"):
        counts.live_word_counts(landing.deliver([("a.txt", 0, "red")]), landing.output)
