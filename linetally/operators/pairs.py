"""Operators for pairs stored as ``key,value`` lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.fields import after_first, before_first


def parse_pairs(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Replace each non-null ``line`` with ``key`` and ``value`` columns, splitting on the first separator.

    ``sep`` is matched literally. If it is not found, the whole line becomes the key and the value is empty.
    """
    if not sep:
        raise ValueError("the separator must not be empty")
    line = F.col("line")
    pair_cols = {"key": before_first(line, sep), "value": after_first(line, sep)}
    return lines.filter(line.isNotNull()).withColumns(pair_cols).drop("line")


def swap_pairs(pairs: DataFrame) -> DataFrame:
    """Swap ``key`` and ``value``, reversing the direction of every pair."""
    return pairs.withColumns({"key": F.col("value"), "value": F.col("key")})
