"""Count aggregations with a 64-bit ``cnt`` per key. Map-side partial aggregation avoids skew from hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Count rows grouped by ``keys``."""
    return df.groupBy(*keys).agg(F.count("*").alias("cnt"))


def count_by_source_key(df: DataFrame, key: str) -> DataFrame:
    """Count rows grouped by ``source_file`` and ``key``."""
    return count_by_key(df, "source_file", key)


def merge_counts(counts_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Add partial counts into one total per key. A total beyond 64 bits is an error; it never wraps."""
    return counts_df.groupBy(*keys).agg(
        checked_cast_to_long(wide_sum("cnt")).alias("cnt")
    )


def checked_cast_to_long(total: Column) -> Column:
    """Cast ``total`` to bigint, raising an error on overflow regardless of the session's ANSI setting."""
    overflow_error = F.raise_error(
        F.concat(F.lit("total beyond 64 bits: "), total.cast("string"))
    )
    return F.when(
        total.isNotNull(), F.coalesce(total.try_cast("bigint"), overflow_error)
    )


def wide_sum(column: str) -> Column:
    """Sum ``column`` exactly as a decimal wider than 64 bits, so that overflow does not depend on summation order."""
    return F.sum(F.col(column).cast("decimal(28,0)"))
