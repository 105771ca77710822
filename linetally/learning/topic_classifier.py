"""Topic classification using multinomial naive Bayes with add-one (Laplace) smoothing.

The model is stored as two tables and applied with a join, so the vocabulary size is not limited.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.skew import lookup_join
from linetally.operators.words import count_words_per_file
from linetally.sinks.tables import replace_table
from linetally.storage import paths
from linetally.storage.scratch import checkpoint, measure

WORDS = "words"
TOPICS = "topics"
FILED = "filed"


def train_topic_classifier(
    lines: DataFrame, labels: DataFrame, output: str
) -> DataFrame:
    """Train on labelled files, writing the model to ``words`` and ``topics`` and all predictions to ``filed``.

    ``labels`` has columns ``[source_file, topic]``. Returns ``[source_file, topic, score, trained]``.
    """
    word_counts = checkpoint(count_words_per_file(lines))
    files = lines.select("source_file").distinct()
    training_labels = measure(
        labels.filter(F.col("topic").isNotNull()).join(
            files, "source_file", "left_semi"
        )
    )
    labelled_counts = lookup_join(
        word_counts.filter(F.col("word").isNotNull()), training_labels, ["source_file"]
    )
    words = replace_table(
        labelled_counts.groupBy("word", "topic").agg(F.sum("cnt").alias("uses")),
        paths.join(output, WORDS),
    )
    by_topic = words.unionByName(training_labels.df, allowMissingColumns=True).groupBy(
        "topic"
    )
    topics = by_topic.agg(
        F.count("source_file").alias("files"),
        F.coalesce(F.sum("uses"), F.lit(0)).alias("uses"),
    )
    replace_table(topics, paths.join(output, TOPICS))
    training_flags = training_labels.df.select(
        "source_file", F.lit(True).alias("trained")
    )
    predictions = (
        _classify(word_counts, output)
        .join(training_flags, "source_file", "left")
        .fillna({"trained": False})
    )
    return replace_table(predictions, paths.join(output, FILED))


def classify_texts(lines: DataFrame, trained: str) -> DataFrame:
    """Classify new texts using the model saved in the ``trained`` directory."""
    return _classify(checkpoint(count_words_per_file(lines)), trained)


def _classify(word_counts: DataFrame, trained: str) -> DataFrame:
    spark = word_counts.sparkSession
    words, topics = (
        spark.read.parquet(paths.join(trained, name)) for name in (WORDS, TOPICS)
    )
    topic_stats = measure(topics, files=F.sum("files"))

    # Add a null-topic row per vocabulary word to count the in-vocabulary tokens in each file.
    weights = measure(
        words.select("word", "topic", F.log1p("uses").alias("weight")).unionByName(
            words.select("word", F.lit(1.0).alias("weight")).distinct(),
            allowMissingColumns=True,
        ),
        vocabulary=F.count_if(F.col("topic").isNull()),
    )
    topic = F.col("topic")
    evidence = F.col("evidence")
    topic_evidence = checkpoint(
        lookup_join(word_counts, weights, ["word"], "left")
        .groupBy("source_file", topic)
        .agg(F.sum(F.col("cnt") * F.col("weight")).alias("evidence"))
    )
    token_counts = topic_evidence.filter(topic.isNull()).select(
        "source_file", evidence.alias("known")
    )
    fallback_candidates = token_counts.withColumn(
        "topics", _select_fallback_topics(topics)
    ).select("source_file", F.explode("topics").alias("topic"))
    candidates = topic_evidence.filter(topic.isNotNull()).unionByName(
        fallback_candidates, allowMissingColumns=True
    )
    # Each in-vocabulary token adds ln(count in topic + 1) - ln(topic token count + vocabulary size).
    # The first term is zero for words not seen in the topic.
    normalizer = F.col("known") * F.log(F.col("uses") + weights.totals["vocabulary"])
    score = (
        F.log(F.col("files") / topic_stats.totals["files"])
        + F.zeroifnull(evidence)
        - F.zeroifnull(normalizer)
    )
    best_candidate = F.min(F.struct(-F.round("score", 6), "topic", "score"))
    return (
        lookup_join(
            candidates.join(token_counts, "source_file"), topic_stats, ["topic"]
        )
        .withColumn("score", score)
        .groupBy("source_file")
        .agg(
            best_candidate["topic"].alias("topic"),
            best_candidate["score"].alias("score"),
        )
    )


def _select_fallback_topics(topics: DataFrame) -> Column:
    """Select the topics that could score highest for a file without sharing any words with it.

    Among topics with the same training file count, the best has the fewest tokens or, if the file has no in-vocabulary
    words, is first by name. With n training files there are fewer than sqrt(2n) such groups, regardless of topic count.
    """
    best_topics = F.array(F.min(F.struct("uses", "topic"))["topic"], F.min("topic"))
    return (
        topics.groupBy("files")
        .agg(best_topics.alias("topics"))
        .agg(F.flatten(F.collect_list("topics")))
        .scalar()
    )
