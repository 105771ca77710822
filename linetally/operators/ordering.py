"""Global sorting across partitions. Strings are compared by their UTF-8 bytes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.storage.scratch import checkpoint


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort by ``key`` in byte order, so ``10.0.0.10`` comes before ``10.0.0.2``."""
    return df.orderBy(key)


def sort_by_count_desc(counts: DataFrame, key: str) -> DataFrame:
    """Sort by ``cnt`` descending, breaking ties by ``key``."""
    return counts.orderBy(F.desc("cnt"), key)


def add_row_numbers(df: DataFrame, col_name: str, *order_by: str | Column) -> DataFrame:
    """Sort the rows and add a 1-based row number as ``col_name``, without moving them to a single partition.

    Rows are numbered within each sorted partition, then offset by the row counts of the preceding partitions. The
    checkpoint fixes the partition boundaries, which Spark would otherwise resample on each use. One row per
    partition is broadcast.
    """
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(position_cols))
    partition_offsets = (
        sorted_df.groupBy("_partition")
        .agg(F.count("*").alias("size"), F.max("_id").alias("last_id"))
        .select(
            "_partition",
            (F.sum("size").over(Window.orderBy("_partition")) - F.col("last_id")).alias(
                "_shift"
            ),
        )
    )
    joined = sorted_df.join(F.broadcast(partition_offsets), "_partition")
    return joined.select(*df.columns, (F.col("_id") + F.col("_shift")).alias(col_name))
