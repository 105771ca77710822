"""An inverted index mapping each normalized word to the files and lines that contain it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.hashing import fingerprint
from linetally.operators.lists import collect_in_order
from linetally.operators.skew import (
    PIECE,
    find_hot_keys,
    null_safe_join,
    aggregate_by_bucket,
    with_group_totals,
)
from linetally.operators.words import tokenize_normalized
from linetally.sinks.tables import replace_table
from linetally.storage import paths
from linetally.storage.scratch import stage

INDEX = "index"

_SLICE_BYTES = 2**22


def inverted_word_index(lines: DataFrame) -> DataFrame:
    """Return ``[word, source_file, cnt, byte_offsets, files]``, where ``files`` counts the files containing the word.

    Very large files are split into byte-range buckets and indexed in parallel; only their posting lists are merged.
    """
    return with_group_totals(stage(build_postings(lines)), ["word"], files=F.count("*"))


def build_postings(lines: DataFrame) -> DataFrame:
    """Return ``[word, source_file, cnt, byte_offsets]``. The text is read once, after counting the lines per file."""
    large_files = F.broadcast(find_hot_keys(lines, ["source_file"], copies=True))
    bucket = F.when(
        F.isnotnull("_splits"), F.floor(F.col("byte_offset") / _SLICE_BYTES)
    ).alias(PIECE)
    bucketed = null_safe_join(lines, large_files, ["source_file"], "left").select(
        "source_file", "byte_offset", "line", bucket
    )
    keys = ["word", "source_file"]
    offsets = F.array_distinct(F.sort_array(F.collect_list("byte_offset")))
    complete_postings, partial_postings = aggregate_by_bucket(
        tokenize_normalized(bucketed),
        [fingerprint(*keys), *keys],
        F.count("*").alias("cnt"),
        offsets.alias("byte_offsets"),
    )
    merged_postings = partial_postings.groupBy(*keys).agg(
        F.sum("cnt").alias("cnt"),
        F.flatten(collect_in_order(PIECE, F.col("byte_offsets"))).alias("byte_offsets"),
    )
    return complete_postings.select(*merged_postings.columns).unionByName(
        merged_postings
    )


def publish_word_index(lines: DataFrame, output: str) -> DataFrame:
    """Write the inverted index to the ``index`` table, sorted by word so that lookups benefit from data skipping."""
    sorted_index = (
        inverted_word_index(lines)
        .repartitionByRange("word", "source_file")
        .sortWithinPartitions("word")
    )
    return replace_table(sorted_index, paths.join(output, INDEX))


def look_up(spark: SparkSession, output: str, word: str) -> DataFrame:
    """Return the postings for a normalized word from a published index."""
    return spark.read.parquet(paths.join(output, INDEX)).filter(F.col("word") == word)
