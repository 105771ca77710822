"""Queries on the table ``text_lines``."""

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import words
from linetally.plans import word_counts, word_index
from linetally.queries.inputs import (
    LOWER_LINE,
    SPACE_TOKENS,
    WHITESPACE_TOKENS,
    WORD_LIST,
    WORDS,
)
from linetally.reports import vocabulary
from linetally.sinks.text import write_delimited
from linetally.sources.tables import read_corpus, read_table
from linetally.storage.scratch import checkpoint, create_scratch_path


def _publish_and_return(counts: DataFrame) -> DataFrame:
    checkpointed = checkpoint(counts)
    write_delimited(
        checkpointed, create_scratch_path(counts.sparkSession, "word_counts")
    )
    return checkpointed


WORD_COUNT_SPACE_SQL = f"SELECT word, count(*) AS cnt FROM {SPACE_TOKENS} GROUP BY word"


def word_count_space(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish token counts, splitting on single spaces."""
    return _publish_and_return(word_counts.word_count_space(read_corpus(spark, sf_dir)))


WORD_COUNT_WHITESPACE_SQL = (
    f"SELECT word, count(*) AS cnt FROM {WHITESPACE_TOKENS} GROUP BY word"
)


def word_count_whitespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish token counts, splitting on runs of whitespace."""
    return _publish_and_return(
        word_counts.word_count_whitespace(read_corpus(spark, sf_dir))
    )


WORD_FREQUENCY_RANKED_SQL = f"""
    SELECT count(*) AS cnt, word, row_number() OVER (ORDER BY count(*) DESC, word) AS line_no
    FROM {WORDS} GROUP BY word"""


def word_frequency_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the normalized vocabulary, most frequent word first."""
    return word_counts.publish_word_ranking(
        read_corpus(spark, sf_dir), create_scratch_path(spark, "ranking")
    )


TOKENIZE_SPACE_SQL = f"SELECT * FROM {SPACE_TOKENS}"


def tokenize_space(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize on single spaces, keeping each line's source file and byte offset."""
    return words.tokenize_space(read_table(spark, sf_dir, "text_lines"))


TOKENIZE_WHITESPACE_SQL = f"SELECT * FROM {WHITESPACE_TOKENS}"


def tokenize_whitespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize on whitespace, keeping each line's source file and byte offset."""
    return words.tokenize_whitespace(read_table(spark, sf_dir, "text_lines"))


NORMALIZE_TEXT_SQL = f"""
    SELECT source_file, byte_offset, regexp_replace({LOWER_LINE}, '[^a-z0-9_]', ' ', 'g') AS line FROM text_lines"""


def normalize_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lowercase the corpus and replace non-word characters with spaces, as ``word_frequency_ranked`` does."""
    return words.normalize_text(read_table(spark, sf_dir, "text_lines"))


TOKENIZER_COMPARISON_SQL = f"""
    SELECT word, coalesce(s.cnt, 0) AS space_cnt, coalesce(w.cnt, 0) AS whitespace_cnt,
        coalesce(n.cnt, 0) AS normalized_cnt
    FROM ({WORD_COUNT_SPACE_SQL}) s
    FULL JOIN ({WORD_COUNT_WHITESPACE_SQL}) w USING (word)
    FULL JOIN ({WORD_FREQUENCY_RANKED_SQL}) n USING (word)"""


def tokenizer_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare word counts across the three tokenizers."""
    return vocabulary.tokenizer_comparison(read_corpus(spark, sf_dir))


INVERTED_WORD_INDEX_SQL = f"""
    SELECT word, source_file, count(*) AS cnt, list_sort(list(DISTINCT byte_offset)) AS byte_offsets,
        count(*) OVER (PARTITION BY word) AS files
    FROM {WORDS} GROUP BY word, source_file"""


def inverted_word_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish an inverted index mapping each word to its source files and line byte offsets."""
    return word_index.publish_word_index(
        read_corpus(spark, sf_dir), create_scratch_path(spark, "word_index")
    )


DISTINCTIVE_WORDS_PER_SOURCE_SQL = f"""
    WITH counts AS (
        SELECT source_file, word, count(*) AS cnt, count(*) OVER (PARTITION BY word) AS files
        FROM {WORDS} GROUP BY source_file, word),
    scored AS (SELECT *, cnt * ln((SELECT count(DISTINCT source_file) FROM counts) / files) AS score FROM counts)
    SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY round(score, 6) DESC, word)::INT AS place,
        word, cnt, files, score
    FROM scored QUALIFY place <= 5"""


def distinctive_words_per_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five words per file by TF-IDF score."""
    return vocabulary.distinctive_words(read_corpus(spark, sf_dir))


_WORD_POSITIONS = f"""(
    SELECT source_file, byte_offset, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT *, {WORD_LIST} AS list FROM text_lines))"""

BIGRAM_COUNTS_SQL = f"""
    SELECT a.word, b.word AS next_word, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY a.word) AS share
    FROM {_WORD_POSITIONS} a JOIN {_WORD_POSITIONS} b USING (source_file, byte_offset)
    WHERE b.place = a.place + 1 GROUP BY a.word, b.word"""


def bigram_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bigrams and compute the conditional probability of the second word given the first."""
    return vocabulary.bigram_counts(read_corpus(spark, sf_dir))


WORD_COOCCURRENCE_SQL = f"""
    WITH pairs AS (
        SELECT least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b, count(*) AS cnt
        FROM (SELECT *, place + unnest([1, 2, 3, 4]) AS later FROM {_WORD_POSITIONS}) a
        JOIN {_WORD_POSITIONS} b USING (source_file, byte_offset)
        WHERE b.place = a.later AND a.word <> b.word GROUP BY ALL),
    involved AS (
        SELECT word, sum(cnt) AS m FROM (SELECT unnest([word_a, word_b]) AS word, cnt FROM pairs) GROUP BY word)
    SELECT word_a, word_b, cnt, 2 * (SELECT sum(cnt) FROM pairs) * cnt / (a.m * b.m) AS lift
    FROM pairs JOIN involved a ON a.word = word_a JOIN involved b ON b.word = word_b
    WHERE cnt >= 5"""


def word_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute lift for word pairs that co-occur at least five times within a distance of four tokens."""
    return vocabulary.word_cooccurrence(read_corpus(spark, sf_dir))


WORD_FREQUENCY_SPECTRUM_SQL = f"""
    SELECT DISTINCT cnt, count(*) OVER (PARTITION BY cnt) AS words, count(*) OVER (ORDER BY cnt DESC) AS words_at_least,
        sum(cnt) OVER (ORDER BY cnt DESC) / sum(cnt) OVER () AS coverage
    FROM ({WORD_FREQUENCY_RANKED_SQL})"""


def word_frequency_spectrum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of distinct words at each frequency, with cumulative token coverage."""
    return vocabulary.word_frequency_spectrum(read_corpus(spark, sf_dir))
