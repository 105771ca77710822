"""Word frequencies in a Count-Min sketch (Cormode and Muthukrishnan, 2005), stored as a table of counters.

A sketch has ``DEPTH`` rows of ``WIDTH`` counters regardless of corpus size; zero counters are not stored. It never
underestimates, and overestimates by more than e / WIDTH of the total word count with probability at most e^-DEPTH.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.counting import count_by_key
from linetally.operators.words import tokenize_normalized
from linetally.sinks.tables import replace_table
from linetally.storage import paths
from linetally.storage.scratch import checkpoint

SUMMARY = "summary"

DEPTH = 5
WIDTH = 300_000


def build_word_sketch(counts: DataFrame) -> DataFrame:
    """Build a ``[cell, cnt]`` sketch from ``[word, cnt]`` rows, which may contain duplicate words."""
    return _sum_by_cell(
        counts.select(F.explode(F.array(*_cell_indices())).alias("cell"), "cnt")
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge the sketches of multiple corpora by summing their counters."""
    return _sum_by_cell(reduce(DataFrame.unionByName, sketches))


def estimate_word_counts(words: DataFrame, sketch: DataFrame) -> DataFrame:
    """Return ``[word, cnt_estimate, total_words]`` per word. The sketch's fixed size makes it safe to broadcast."""
    counter_cols = [f"counter_{row_index}" for row_index in range(DEPTH)]
    for counter_col, cell in zip(counter_cols, _cell_indices()):
        words = words.join(
            F.broadcast(sketch.toDF("cell", counter_col)), cell == F.col("cell"), "left"
        ).drop("cell")
    estimate = F.least(
        *[F.coalesce(counter_col, F.lit(0)) for counter_col in counter_cols]
    )
    total = (
        sketch.filter(F.col("cell") < WIDTH)
        .agg(F.coalesce(F.sum("cnt"), F.lit(0)))
        .scalar()
    )
    return words.select(
        "word", estimate.alias("cnt_estimate"), total.alias("total_words")
    )


def publish_word_summary(lines: DataFrame, output: str) -> DataFrame:
    """Write a fixed-size sketch of the corpus's word counts to ``summary`` and return each word's estimated count.

    Counts are pre-aggregated so that each word is hashed once rather than at every occurrence.
    """
    counts = checkpoint(count_by_key(tokenize_normalized(lines), "word"))
    return estimate_word_counts(
        counts.select("word"),
        replace_table(build_word_sketch(counts), paths.join(output, SUMMARY)),
    )


def _cell_indices() -> list[Column]:
    return [
        row_index * WIDTH + F.pmod(F.xxhash64(F.lit(row_index), "word"), F.lit(WIDTH))
        for row_index in range(DEPTH)
    ]


def _sum_by_cell(counters: DataFrame) -> DataFrame:
    return counters.groupBy("cell").agg(F.sum("cnt").alias("cnt"))
