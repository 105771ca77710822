"""Vocabulary statistics for a corpus. Every function takes lines; words are normalized unless stated otherwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.hashing import fingerprint
from linetally.functions.tokens import normalized_words, space_tokens, whitespace_tokens
from linetally.operators.counting import count_by_key, count_by_source_key
from linetally.operators.ranking import count_histogram
from linetally.operators.skew import lookup_join, with_group_totals
from linetally.operators.words import generate_word_pairs, tokenize_normalized
from linetally.storage.scratch import checkpoint, measure

_TOKENIZERS = {
    "space_cnt": space_tokens,
    "whitespace_cnt": whitespace_tokens,
    "normalized_cnt": normalized_words,
}


def tokenizer_comparison(lines: DataFrame) -> DataFrame:
    """Count each word under all three tokenizers, with one count column per tokenizer."""
    arrays = F.array(*[tokenize(F.col("line")) for tokenize in _TOKENIZERS.values()])
    tokens = lines.select(F.posexplode(arrays).alias("rule", "words")).select(
        "rule", F.explode("words").alias("word")
    )
    counts = [
        F.count_if(F.col("rule") == index).alias(name)
        for index, name in enumerate(_TOKENIZERS)
    ]
    return tokens.groupBy("word").agg(*counts)


def word_frequency_spectrum(lines: DataFrame) -> DataFrame:
    """Count the distinct words at each frequency, with cumulative token coverage in descending frequency order."""
    occurrences = F.sum(F.col("cnt") * F.col("keys"))
    cumulative_window = Window.orderBy(F.desc("cnt"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return count_histogram(count_by_key(tokenize_normalized(lines), "word")).select(
        "cnt",
        F.col("keys").alias("words"),
        F.sum("keys").over(cumulative_window).alias("words_at_least"),
        (occurrences.over(cumulative_window) / occurrences.over(total_window)).alias(
            "coverage"
        ),
    )


def distinctive_words(lines: DataFrame, per_file: int = 5) -> DataFrame:
    """Return each file's top words by TF-IDF: word count times the log of inverse file frequency."""
    counts = checkpoint(count_by_source_key(tokenize_normalized(lines), "word"))
    total_files = counts.agg(F.count_distinct("source_file")).scalar()
    # Spark limits each task's rows to the top N per file before shuffling for this window.
    file_window = Window.partitionBy(fingerprint("source_file"), "source_file")
    rank_window = file_window.orderBy(F.round("score", 6).desc(), "word")
    return (
        with_group_totals(counts, ["word"], files=F.count("*"))
        .withColumn("score", F.col("cnt") * F.log(total_files / F.col("files")))
        .select(
            "source_file",
            F.row_number().over(rank_window).alias("place"),
            "word",
            "cnt",
            "files",
            "score",
        )
        .filter(F.col("place") <= per_file)
    )


def bigram_counts(lines: DataFrame) -> DataFrame:
    """Count each bigram and compute its share of all bigrams with the same first word."""
    counts = checkpoint(
        count_by_key(generate_word_pairs(lines, reach=1), "word", "next_word")
    )
    counts_with_totals = with_group_totals(counts, ["word"], followers=F.sum("cnt"))
    return counts_with_totals.withColumn(
        "share", F.col("cnt") / F.col("followers")
    ).drop("followers")


def word_cooccurrence(
    lines: DataFrame, reach: int = 4, min_meetings: int = 5
) -> DataFrame:
    """Compute lift for pairs of distinct words co-occurring within ``reach`` tokens at least ``min_meetings`` times."""
    pairs = generate_word_pairs(lines, reach).filter(
        F.col("word") != F.col("next_word")
    )
    pair_counts = measure(
        count_by_key(
            pairs,
            F.least(*pairs.columns).alias("word_a"),
            F.greatest(*pairs.columns).alias("word_b"),
        ),
        meetings=F.sum("cnt"),
    )
    word_totals = measure(
        pair_counts.df.select(
            F.explode(F.array("word_a", "word_b")).alias("word"), "cnt"
        )
        .groupBy("word")
        .agg(F.sum("cnt").alias("meetings"))
        .filter(F.col("meetings") >= min_meetings)
    )
    frequent = pair_counts.df.filter(F.col("cnt") >= min_meetings)
    for side in "ab":
        frequent = lookup_join(
            frequent,
            word_totals.renamed(f"word_{side}", f"meetings_{side}"),
            [f"word_{side}"],
        )
    lift = (
        2.0
        * (pair_counts.totals["meetings"] or 0)
        * F.col("cnt")
        / F.col("meetings_a")
        / F.col("meetings_b")
    )
    return frequent.select("word_a", "word_b", "cnt", lift.alias("lift"))
