"""Row-level helpers shared by the parsers."""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OnMalformed = Literal["drop", "fail"]


def with_computed_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated once per row, even when later filters reference it.

    Predicate pushdown inlines a regular column's expression into every predicate that uses it. A generator blocks
    this, and exploding a single-element array stays within the same whole-stage codegen stage.
    """
    return df.withColumn(col_name, expr).withColumn(
        col_name, F.explode(F.array(col_name))
    )


def apply_malformed_policy(
    lines: DataFrame, is_malformed: Column, on_malformed: OnMalformed, message: str
) -> DataFrame:
    """In ``"fail"`` mode, make evaluating ``line`` on a malformed row raise an error that includes the line."""
    if on_malformed not in get_args(OnMalformed):
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")
    if on_malformed == "drop":
        return lines
    error = F.raise_error(F.concat_ws(": ", F.lit(message), "line"))
    return lines.withColumn(
        "line", F.when(is_malformed, error).otherwise(F.col("line"))
    )
