"""Batched shuffling of small records, such as one per word of a corpus.

A Spark row takes several times as many bytes as such a record. Each batch therefore serializes all its records for a
shard into one row, a *shuffle block* stored in the ``parcel`` column, and Spark groups the blocks by shard.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.support.arrays import group_indices_by_label
from linetally.llm.support.tasks import Columns, to_record_batch, prepare_task_schema
from linetally.operators.skew import (
    MAX_HOT_KEYS,
    SALT,
    replicate_hot_keys,
    salt_hot_keys,
)

SHUFFLE_BLOCK_SCHEMA = "shard int, parcel binary"

_KEY_BYTES = 8


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map unsigned 64-bit hashes to shards by splitting the hash range evenly."""
    return (hashes >> 32) * num_shards >> 32


def serialize_by_shard(records: np.ndarray, shard_ids: np.ndarray) -> Columns:
    """Serialize the records into one compressed block per non-empty shard."""
    compressor = zstandard.ZstdCompressor(level=1)
    groups = group_indices_by_label(shard_ids)
    return {
        "shard": [shard_id for shard_id, _ in groups],
        "parcel": [
            compressor.compress(_transpose_key_bytes(records.take(indices)))
            for _, indices in groups
        ],
    }


def deserialize_records(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = (
        _untranspose_key_bytes(decompress(block.as_buffer()), dtype)
        for block in blocks["parcel"]
    )
    return np.frombuffer(b"".join(chunks), dtype)


def apply_per_shard(
    df: DataFrame, func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Group by ``shard`` and apply ``func`` to each group. The caller must ensure that every shard is small."""
    schema = prepare_task_schema(df.sparkSession, ddl)

    def run(shard: pa.Table) -> pa.Table:
        return pa.table(to_record_batch(func(shard), schema))

    return df.groupBy("shard").applyInArrow(run, ddl)


def cogroup_shards(
    df: DataFrame,
    lookup: DataFrame,
    loads: DataFrame,
    func: Callable[[pa.Table, pa.Table], Columns],
    ddl: str,
) -> DataFrame:
    """Cogroup ``df`` with ``lookup`` by shard and apply ``func``, salting hot shards to handle skew.

    ``loads`` has columns ``[shard, load]``, where a load of 1 is one task's worth of work. A hot shard is split across
    ``floor(load)`` tasks, each with a copy of its lookup rows.
    """
    schema = prepare_task_schema(df.sparkSession, ddl)
    splits = F.floor("load").alias("_splits")
    hot_shards = (
        loads.filter(F.col("load") >= 2)
        .orderBy(F.desc("load"), "shard")
        .limit(MAX_HOT_KEYS)
        .select("shard", splits)
    )

    def run(probe_rows: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        return (
            pa.table(to_record_batch(func(probe_rows, lookup_rows), schema))
            if probe_rows and lookup_rows
            else schema.empty_table()
        )

    # Re-alias the lookup columns with toDF to avoid ambiguous references when both sides derive from one DataFrame.
    left = salt_hot_keys(df, hot_shards, ["shard"])
    right = replicate_hot_keys(lookup.toDF(*lookup.columns), hot_shards, ["shard"])
    return (
        left.groupBy("shard", SALT)
        .cogroup(right.groupBy("shard", SALT))
        .applyInArrow(run, ddl)
    )


def _transpose_key_bytes(records: np.ndarray) -> bytes:
    """Store the records' leading key bytes separately, transposed, to improve compression.

    The key is usually a hash, which would otherwise break up runs in the remaining fields.
    """
    data = records.view(np.uint8).reshape(len(records), -1)
    return data[:, :_KEY_BYTES].T.tobytes() + data[:, _KEY_BYTES:].tobytes()


def _untranspose_key_bytes(block: bytes, dtype: np.dtype) -> bytes:
    data = np.empty((len(block) // dtype.itemsize, dtype.itemsize), np.uint8)
    keys, values = np.split(np.frombuffer(block, np.uint8), [_KEY_BYTES * len(data)])
    data[:, :_KEY_BYTES], data[:, _KEY_BYTES:] = keys.reshape(
        _KEY_BYTES, -1
    ).T, values.reshape(len(data), -1)
    return data.tobytes()
