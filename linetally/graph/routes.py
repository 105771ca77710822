"""Message passing over pre-partitioned edges, which are shuffled once and joined with node state in each iteration."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from linetally.operators.skew import (
    SALT,
    find_hot_keys,
    replicate_hot_keys,
    salt_hot_keys,
)
from linetally.session import get_hot_key_threshold, overridden, estimate_num_partitions
from linetally.storage.scratch import Measured, measure

_PARTITION_BYTES = 2**27


@dataclass(frozen=True)
class PartitionedEdges:
    """Cached ``edges`` split by source into ``partitions`` partitions. Edges from ``hubs`` (hot keys) are salted."""

    edges: DataFrame
    hubs: Measured
    partitions: int

    def send(self, senders: DataFrame, size: int, how: str = "inner") -> DataFrame:
        """Send each ``[node, ...]`` row along its outgoing edges, returning ``[sender, node, ...]`` per receiver.

        ``size`` is an upper bound on the size of ``senders`` in bytes. A left join also returns edges whose source is
        not in ``senders``.
        """
        messages = senders.withColumnRenamed("node", "src")
        join_keys = ["src"]
        if self.hubs.rows:
            messages = replicate_hot_keys(messages, self.hubs.df, join_keys)
            join_keys = ["src", SALT]
        joined_df = self.edges.join(
            self.hashed_if_small(messages, size), join_keys, how
        )
        return joined_df.drop(SALT).withColumnsRenamed({"src": "sender", "dst": "node"})

    def hashed_if_small(self, df: DataFrame, size: int) -> DataFrame:
        """Hint a shuffle hash join to avoid sorting if each task's share of ``size`` bytes fits in memory."""
        return df.hint(
            "shuffle_hash" if size <= self.partitions * _PARTITION_BYTES else "merge"
        )


@contextmanager
def routes_along(edges: DataFrame) -> Iterator[PartitionedEdges]:
    """Partition and cache ``[src, dst, ...]`` edges for the duration of a ``with`` block.

    Inside the block, every shuffle uses the same partition count as the edges and adaptive query execution is disabled.
    Checkpoints then preserve their partitioning, so state grouped by node joins the edges without another shuffle.
    The cache is also backed by a checkpoint, from which Spark recomputes partitions after executor loss.
    """
    spark = edges.sparkSession
    checkpointed = measure(edges)
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        4 * checkpointed.rows // get_hot_key_threshold(spark) + 1,
    )
    num_partitions = max(
        parallelism,
        estimate_num_partitions(spark, checkpointed.rows),
        math.ceil(checkpointed.bytes / _PARTITION_BYTES),
    )
    # Salting adds a shuffle per iteration, so only salt nodes whose edges alone would fill half a partition.
    hot_keys = measure(
        find_hot_keys(
            checkpointed.df,
            ["src"],
            limit=max(
                get_hot_key_threshold(spark), checkpointed.rows // num_partitions // 2
            ),
        )
    )
    keyed_df, partition_keys = (
        (salt_hot_keys(checkpointed.df, hot_keys.df, ["src"]), ["src", SALT])
        if hot_keys.rows
        else (checkpointed.df, ["src"])
    )
    with overridden(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": num_partitions,
        },
    ):
        cached_df = keyed_df.repartition(*partition_keys).persist()
        try:
            yield PartitionedEdges(cached_df, hot_keys, num_partitions)
        finally:
            cached_df.unpersist()
