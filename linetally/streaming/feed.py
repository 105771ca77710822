"""Deduplication and ingestion of a log collector feed with at-least-once delivery."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.logs import classify_lines, parse_hits
from linetally.sinks.tables import with_storage_area
from linetally.storage import paths
from linetally.streaming.runner import build_parquet_writer, run

INGESTED = "ingested"

_LINE_KEYS = ["source_file", "byte_offset"]


def deduplicate_stream(stream_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Deduplicate a stream on ``key_cols``, keeping the first row per key. State never expires."""

    # Streaming dropDuplicates has no partial aggregation, so every copy of a hot row would be shuffled to one task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by source file and byte offset. Identical text at another offset is not a duplicate."""
    return deduplicate_stream(feed, _LINE_KEYS)


def parse_feed_hits(feed: DataFrame) -> DataFrame:
    """Parse and deduplicate the feed's hits. Parsing first avoids shuffling raw lines."""
    return deduplicate_stream(
        parse_hits(feed).select(*_LINE_KEYS, "ip", "ts"), _LINE_KEYS
    )


def ingest_feed(feed: DataFrame, output: str, interval: str | None = None) -> DataFrame:
    """Ingest a feed that may contain duplicates into a typed table, storing each hit exactly once.

    Hits go to ``ingested/area=accepted/day=<date>`` and malformed lines to ``ingested/area=quarantine``. Read the
    table from the ``ingested`` root, where Spark keeps its log of committed files. Returns the stored hits.
    """
    parsed_df = (
        classify_lines(deduplicate_feed(feed))
        .withColumn("day", F.col("ts").cast("date"))
        .drop("ts_raw")
    )
    output_df = with_storage_area(parsed_df, F.col("status") == "ok")
    path = paths.join(output, INGESTED)
    run(
        build_parquet_writer(output_df, path, "area", "day"),
        feed.sparkSession,
        interval,
    )
    accepted_df = (
        feed.sparkSession.read.schema(output_df.schema)
        .parquet(path)
        .filter(F.col("area") == "accepted")
    )
    return accepted_df.select(
        "source_file", "byte_offset", "ip", "ts", "day", "collected_at"
    )
