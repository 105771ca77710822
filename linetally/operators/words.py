"""Tokenize lines of text into one row per word. A null line produces no words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.tokens import (
    normalized_line,
    normalized_words,
    space_tokens,
    whitespace_tokens,
)
from linetally.operators.counting import count_by_source_key


def tokenize_space(df: DataFrame, col: str = "line") -> DataFrame:
    """Replace ``col`` with one ``word`` row per token, splitting on single spaces."""
    return df.withColumn("word", F.explode(space_tokens(F.col(col)))).drop(col)


def tokenize_whitespace(df: DataFrame, col: str = "line") -> DataFrame:
    """Replace ``col`` with one ``word`` row per token, splitting on runs of whitespace."""
    return df.withColumn("word", F.explode(whitespace_tokens(F.col(col)))).drop(col)


def tokenize_normalized(df: DataFrame, col: str = "line") -> DataFrame:
    """Replace ``col`` with one ``word`` row per run of a-z, 0-9 and underscore in the lowercased text."""
    return df.withColumn("word", F.explode(normalized_words(F.col(col)))).drop(col)


def normalize_text(df: DataFrame, col: str = "line") -> DataFrame:
    """Lowercase ``col`` and replace everything except a-z, 0-9 and underscore with spaces."""
    return df.withColumn(col, normalized_line(F.col(col)))


def count_words_per_file(lines: DataFrame) -> DataFrame:
    """Count normalized words per file, as ``[source_file, word, cnt]``.

    Lines with no words are counted under a null word, so every file appears in the result.
    """
    return count_by_source_key(
        lines.withColumn("word", F.explode_outer(normalized_words(F.col("line")))),
        "word",
    )


def generate_word_pairs(lines: DataFrame, reach: int) -> DataFrame:
    """Pair each normalized word with each of the next ``reach`` words on the same line, as ``[word, next_word]``."""
    words = F.col("words")
    next_words = F.slice(words, F.col("distance") + 1, F.size(words))
    return (
        lines.select(normalized_words(F.col("line")).alias("words"))
        .withColumn("distance", F.explode(F.lit(list(range(1, reach + 1)))))
        .select(F.inline(F.arrays_zip(words, next_words)).alias("word", "next_word"))
        .filter(F.col("next_word").isNotNull())
    )
