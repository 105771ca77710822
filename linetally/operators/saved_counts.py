"""Parsers for counts saved by earlier runs as ``key,count`` lines. Fields after the second are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.fields import before_first, field, is_integer, to_count
from linetally.operators.rows import (
    OnMalformed,
    apply_malformed_policy,
    with_computed_once,
)


def parse_counts(
    lines: DataFrame, sep: str = ",", on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Replace ``line`` with ``key`` and ``cnt``. Malformed lines fail by default, as dropping one corrupts a total."""
    validated = apply_malformed_policy(
        lines, _parse_count(sep).isNull(), on_malformed, "malformed saved count"
    )
    return (
        _with_key_and_count(validated, sep)
        .filter(F.col("cnt").isNotNull())
        .drop("line")
    )


def classify_counts(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Keep every line and add ``key``, ``cnt`` and a ``status`` of ok, missing, not_integer or too_large."""
    raw_count = field(F.col("line"), 1, sep)
    status = (
        F.when(F.col("cnt").isNotNull(), "ok")
        .when(raw_count.isNull() | (raw_count == ""), "missing")
        .when(is_integer(raw_count), "too_large")
        .otherwise("not_integer")
    )
    return _with_key_and_count(lines, sep).withColumn("status", status)


def _with_key_and_count(lines: DataFrame, sep: str) -> DataFrame:
    return with_computed_once(
        lines.withColumn("key", before_first(F.col("line"), sep)),
        "cnt",
        _parse_count(sep),
    )


def _parse_count(sep: str) -> Column:
    return to_count(field(F.col("line"), 1, sep))
