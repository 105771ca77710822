"""Gradient-boosted tree classifier for candidate PII spans."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.pii.candidates import PII_TYPES, find_candidate_spans
from linetally.llm.pii.examples import generate_synthetic_examples
from linetally.llm.support.columns import sanitize_text
from linetally.storage.scratch import stage

_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_CALIBRATION_SHARE = 4
_DEFAULT_EXAMPLES = 6000
_default_model_cache: list["SpanModel"] = []


@dataclass(frozen=True)
class SpanModel:
    """A span classifier compiled to SQL.

    ``score_sql`` computes the weighted sum of the tree predictions for ``span.features``. A span is classified as PII
    if its score is at or above the threshold for its type.
    """

    score_sql: str
    thresholds: tuple[float, ...]


def fit_span_model(
    labelled_docs: DataFrame,
    max_texts: int = 20_000,
    false_negative_cost: float = 2,
    num_trees: int = 20,
    max_depth: int = 5,
) -> SpanModel:
    """Fit a classifier on the candidate spans in ``[text, personal]``, labelling exact matches in ``personal`` positive.

    At most ``max_texts`` texts are sampled by hash. A quarter of them are held out to calibrate the minimum-cost
    threshold for each PII type, where a false negative costs ``false_negative_cost`` times as much as a false positive.
    """
    sample_df = (
        labelled_docs.select(sanitize_text("text").alias("text"), "personal")
        .orderBy(F.xxhash64("text"))
        .limit(max_texts)
    )
    span = F.col("span")
    pii_type = F.lit(list(PII_TYPES))[span["kind"]]
    is_positive = F.exists(
        "personal",
        lambda true_span: (true_span.kind == pii_type)
        & (true_span.start == span.start)
        & (true_span.end == span.end),
    )
    spans_df = stage(
        sample_df.withColumn(
            "span", F.explode(find_candidate_spans(F.col("text")))
        ).select(
            "span",
            F.coalesce(is_positive, F.lit(False)).cast("double").alias("label"),
            (F.crc32("text") % _CALIBRATION_SHARE == 0).alias("held_out"),
        )
    )
    train_df = spans_df.filter(~F.col("held_out")).select(
        "label", array_to_vector(span["features"]).alias("features")
    )
    gbt_model = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=10,
        seed=0,
    ).fit(train_df)
    score_sql = " + ".join(
        f"{weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )
    scored_df = spans_df.filter("held_out").select(
        "span.kind", "label", F.expr(score_sql).alias("score")
    )
    return SpanModel(score_sql, _calibrate(scored_df, false_negative_cost))


def default_span_model(spark: SparkSession) -> SpanModel:
    """Return the model trained on the built-in synthetic examples. It is deterministic, so it is cached per process."""
    if not _default_model_cache:
        _default_model_cache.append(
            fit_span_model(generate_synthetic_examples(spark, _DEFAULT_EXAMPLES))
        )
    return _default_model_cache[0]


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in Spark's ``toDebugString`` output to nested SQL ``if`` expressions."""
    line = next(lines).strip()
    if not (split := _TREE_SPLIT_PATTERN.fullmatch(line)):
        return line.removeprefix("Predict: ") + "D"
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(span.features[{split[1]}] <= {split[2]}D, {left_sql}, {_tree_to_sql(lines)})"


def _calibrate(scored_df: DataFrame, false_negative_cost: float) -> tuple[float, ...]:
    """Select the highest-gain threshold for each PII type, at the midpoint between two adjacent scores.

    If no such threshold has a positive gain, the type defaults to 0, which corresponds to a probability of 0.5.
    """
    gain = F.when(F.col("label") == 1, false_negative_cost).otherwise(-1)
    score_desc_window = Window.partitionBy("kind").orderBy(F.desc("score"))
    thresholds_df = (
        scored_df.groupBy("kind", "score")
        .agg(F.sum(gain).alias("gain"))
        .select(
            "kind",
            F.sum("gain").over(score_desc_window).alias("gain"),
            ((F.col("score") + F.lead("score").over(score_desc_window)) / 2).alias(
                "cut"
            ),
        )
    )
    best_thresholds_df = (
        thresholds_df.filter(F.col("gain") > 0)
        .groupBy("kind")
        .agg(F.max_by("cut", F.struct("gain", "cut")))
    )
    thresholds_by_type = dict(best_thresholds_df.collect())
    return tuple(
        thresholds_by_type.get(type_index) or 0.0
        for type_index in range(len(PII_TYPES))
    )
