"""Word counts for a corpus using each of the three tokenizers, sorted for output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.fields import after_first, before_first
from linetally.operators.counting import count_by_key
from linetally.operators.ordering import sort_by_count_desc, sort_by_key
from linetally.operators.words import (
    tokenize_normalized,
    tokenize_space,
    tokenize_whitespace,
)
from linetally.sinks.text import write_delimited
from linetally.sources.text import read_ordered_output


def word_count_space(lines: DataFrame) -> DataFrame:
    """Count tokens split on single spaces, as ``[word, cnt]`` sorted by word."""
    return sort_by_key(count_by_key(tokenize_space(lines), "word"), "word")


def word_count_whitespace(lines: DataFrame) -> DataFrame:
    """Count tokens split on runs of whitespace, as ``[word, cnt]`` sorted by word."""
    return sort_by_key(count_by_key(tokenize_whitespace(lines), "word"), "word")


def word_frequency_ranked(lines: DataFrame) -> DataFrame:
    """Count normalized words, as ``[cnt, word]`` with the most frequent first."""
    return sort_by_count_desc(
        count_by_key(tokenize_normalized(lines), "word"), "word"
    ).select("cnt", "word")


def publish_word_ranking(lines: DataFrame, output: str) -> DataFrame:
    """Write normalized word counts to a new directory, most frequent word first.

    Returns ``[cnt, word, line_no]``, read back from the output.
    """
    write_delimited(word_frequency_ranked(lines), output)
    line = F.col("line")
    return read_ordered_output(lines.sparkSession, output).select(
        before_first(line, "\t").cast("bigint").alias("cnt"),
        after_first(line, "\t").alias("word"),
        "line_no",
    )
