"""Robot detection using logistic regression on per-address traffic features."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.clock import HOUR, time_bucket_index
from linetally.functions.fields import field
from linetally.functions.hashing import bitset_agg
from linetally.sinks.tables import replace_table
from linetally.storage import paths
from linetally.storage.scratch import checkpoint

MODEL = "model"
QUALITY = "quality"
SCORES = "scores"

TEST_FOLD = 0
_NIGHT_END_HOUR = 6
_RESOURCE_FIELD, _STATUS_FIELD = 1, 3


def build_traffic_features(hits: DataFrame) -> DataFrame:
    """Return ``[ip, hits, features]`` with robot signals: repeated requests, bursty or continuous traffic, and errors.

    Hits are first aggregated per address and hour, using bitsets to track distinct minutes and resources.
    """
    ts = F.col("ts")
    line = F.col("line")
    hit_count = F.col("hits")
    hourly_stats = hits.groupBy("ip", time_bucket_index(ts, HOUR).alias("hour")).agg(
        F.count("*").alias("hits"),
        F.bit_count(bitset_agg(F.minute(ts))).alias("minutes"),
        F.bit_count(bitset_agg(F.hash(field(line, _RESOURCE_FIELD)))).alias(
            "resources"
        ),
        F.count_if(field(line, _STATUS_FIELD).rlike(r"^[45]\d\d\z")).alias("errors"),
    )
    totals = hourly_stats.groupBy("ip").agg(
        *[
            F.sum(name).alias(name)
            for name in ("hits", "minutes", "resources", "errors")
        ],
        F.count("*").alias("hours"),
        F.sum(
            F.when(F.pmod("hour", F.lit(24)) < _NIGHT_END_HOUR, hit_count).otherwise(0)
        ).alias("at_night"),
    )
    features = F.array(
        F.log(hit_count),
        F.log(hit_count / F.col("resources")),
        F.log(hit_count / F.col("minutes")),
        F.log(F.col("minutes") / F.col("hours")),
        F.col("at_night") / hit_count,
        F.col("errors") / hit_count,
    )
    return totals.select("ip", "hits", features.alias("features"))


def train_robot_classifier(
    hits: DataFrame, labels: DataFrame, output: str
) -> DataFrame:
    """Train a robot classifier on labelled addresses and write the ``model``, ``quality`` and ``scores`` tables.

    ``labels`` has columns ``[ip, is_robot, fold]``; fold 0 is held out for evaluation. Returns
    ``[ip, hits, label_use, robot_score]`` for all addresses.
    """
    split = (
        F.when(F.col("is_robot").isNull(), "none")
        .when(F.col("fold") == TEST_FOLD, "test")
        .otherwise("train")
    )
    examples = checkpoint(
        build_traffic_features(hits)
        .join(labels, "ip", "left")
        .withColumns({"label_use": split, "label": F.col("is_robot").cast("double")})
    )
    model = replace_table(
        _fit(examples.filter(F.col("label_use") == "train")), paths.join(output, MODEL)
    )
    scored = _score(examples, model)
    replace_table(
        _evaluate(scored.filter(F.col("label_use") == "test")),
        paths.join(output, QUALITY),
    )
    return replace_table(
        scored.select("ip", "hits", "label_use", "robot_score"),
        paths.join(output, SCORES),
    )


def score_addresses(hits: DataFrame, trained: str) -> DataFrame:
    """Score the addresses in new logs using the model saved in the ``trained`` directory."""
    model = hits.sparkSession.read.parquet(paths.join(trained, MODEL))
    return _score(build_traffic_features(hits), model).drop("features")


def _fit(train_df: DataFrame) -> DataFrame:
    """Fit the model and return one ``[intercept, weights]`` row, using the smoothed prior if a class is missing."""
    robot_count, human_count = _count_classes(train_df)
    if robot_count and human_count:
        vectors = train_df.select(
            "label", array_to_vector("features").alias("features")
        )
        model = LogisticRegression(regParam=0.001, tol=1e-5).fit(vectors)
        intercept = model.intercept
        weights = model.coefficients.toArray().tolist()
    else:
        intercept = math.log((robot_count + 1) / (human_count + 1))
        weights = []
    return _create_single_row_df(
        train_df,
        intercept=F.lit(intercept),
        weights=F.lit(weights).cast("array<double>"),
    )


def _score(examples: DataFrame, model: DataFrame) -> DataFrame:
    intercept, weights = model.first()
    margin = sum(
        (F.col("features")[index] * weight for index, weight in enumerate(weights)),
        F.lit(intercept),
    )
    return examples.withColumn("robot_score", 1 / (1 + F.exp(-margin)))


def _evaluate(test_df: DataFrame) -> DataFrame:
    """Return one ``[robots, people, area_under_roc]`` row. The AUC is null unless the test set has both classes."""
    robot_count, human_count = _count_classes(test_df)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="robot_score")
    auc = evaluator.evaluate(test_df) if robot_count and human_count else None
    return _create_single_row_df(
        test_df,
        robots=F.lit(robot_count),
        people=F.lit(human_count),
        area_under_roc=F.lit(auc).cast("double"),
    )


def _count_classes(examples: DataFrame) -> tuple[int, int]:
    return tuple(
        examples.agg(F.count_if("is_robot"), F.count_if(~F.col("is_robot"))).first()
    )


def _create_single_row_df(df: DataFrame, **values: Column) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1).select(
        *[value.alias(name) for name, value in values.items()]
    )
