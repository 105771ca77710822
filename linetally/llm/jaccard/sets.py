"""Convert texts to indexed shingle sets for the similarity join. A *token* is the 64-bit hash of a shingle.

Co-located texts form a *block* of roughly one batch. Each block emits one pre-aggregated count per distinct token and
receives the corpus-wide document frequency of those tokens that occur in more than one text.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.jaccard.signatures import PrefixScheme
from linetally.llm.support.arrays import group_indices_by_label, records, run_starts
from linetally.llm.support.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    apply_per_shard,
    assign_shards,
    deserialize_records,
    serialize_by_shard,
)
from linetally.llm.support.tasks import (
    Columns,
    to_record_batch,
    get_batch_bytes,
    map_batches,
    settle,
    prepare_task_schema,
)
from linetally.llm.support.words import LOWERCASE_TABLE, hash_ngrams, split_words

_TOKEN_COUNT_DTYPE = np.dtype(
    [("token", np.uint64), ("frequency", np.int64), ("block", np.int32)]
)

_IDENTITY_SCHEMA = "node bigint, digest binary, first_id bigint"
_INDEX_SCHEMA = "size bigint, tokens array<bigint>, signature array<bigint>, largest_partner array<bigint>"


def build_indexed_sets(
    texts: DataFrame, shingle_size: int, scheme: PrefixScheme
) -> DataFrame:
    """Assign a ``node`` ID to each ``[digest, first_id, text]`` row and replace its text with an indexed shingle set.

    The set columns are ``[size, tokens, signature, largest_partner]``. ``tokens`` omits tokens unique to one text, as
    they cannot contribute to an intersection. The last two are parallel arrays from ``PrefixScheme.signatures``. All
    three arrays are null if the set shares too few tokens to match any other set.
    """
    nodes = settle(
        texts.withColumns(
            {"node": F.monotonically_increasing_id(), "bytes": F.octet_length("text")}
        )
    )
    row_count, total_bytes = nodes.agg(
        F.count("*"), F.zeroifnull(F.sum("bytes"))
    ).first()
    num_shards = total_bytes // get_batch_bytes(texts.sparkSession) + 1
    block_id = F.shiftrightunsigned(
        F.hash(F.floor(F.col("node") / (row_count // num_shards + 1))), 1
    )
    blocks = nodes.withColumn("shard", block_id)
    schema = prepare_task_schema(
        texts.sparkSession, f"{_IDENTITY_SCHEMA}, {_INDEX_SCHEMA}"
    )

    def index_block(rows: pa.Table, shuffle_blocks: pa.Table) -> pa.Table:
        (batch,) = rows.combine_chunks().to_batches()
        index = _index(
            _build_token_sets(batch, shingle_size),
            deserialize_records(shuffle_blocks, _TOKEN_COUNT_DTYPE),
            scheme,
        )
        return pa.table(
            to_record_batch(
                {**dict(zip(batch.column_names, batch.columns)), **index}, schema
            )
        )

    counts_by_block = _count_shared_tokens(
        blocks.select("shard", "text"), shingle_size, num_shards
    ).groupBy("shard")
    return settle(
        blocks.groupBy("shard")
        .cogroup(counts_by_block)
        .applyInArrow(index_block, f"{_IDENTITY_SCHEMA}, {_INDEX_SCHEMA}")
    )


def _count_shared_tokens(
    blocks: DataFrame, shingle_size: int, num_shards: int
) -> DataFrame:
    """Return the document frequencies of tokens that occur in more than one text, serialized per block."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        sets = _build_token_sets(batch, shingle_size)
        partial_counts = []
        for block_id, rows in group_indices_by_label(batch["shard"].to_numpy()):
            tokens, frequencies = np.unique(
                np.concatenate([sets[row] for row in rows]), return_counts=True
            )
            partial_counts.append(
                records(
                    _TOKEN_COUNT_DTYPE,
                    token=tokens,
                    frequency=frequencies,
                    block=block_id,
                )
            )
        counts = np.concatenate(partial_counts)
        return serialize_by_shard(counts, assign_shards(counts["token"], num_shards))

    def aggregate_shard(shuffle_blocks: pa.Table) -> Columns:
        counts = _sort_by_token(deserialize_records(shuffle_blocks, _TOKEN_COUNT_DTYPE))
        starts = run_starts(counts["token"])
        totals = np.add.reduceat(counts["frequency"], starts)
        counts["frequency"] = np.repeat(totals, np.diff(starts, append=len(counts)))
        shared_counts = counts[counts["frequency"] > 1]
        return serialize_by_shard(shared_counts, shared_counts["block"])

    return settle(
        apply_per_shard(
            map_batches(blocks, count_batch, SHUFFLE_BLOCK_SCHEMA),
            aggregate_shard,
            SHUFFLE_BLOCK_SCHEMA,
        )
    )


def _build_token_sets(batch: pa.RecordBatch, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted distinct tokens. A non-blank text under ``shingle_size`` words is a single shingle."""
    words = split_words(batch["text"], LOWERCASE_TABLE)
    shingles = hash_ngrams(words.hashes, shingle_size)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            tokens = np.sort(shingles[start : end - shingle_size + 1])
            sets.append(tokens[run_starts(tokens)])
        else:
            sets.append(
                np.array(
                    [xxhash.xxh3_64_intdigest(words.hashes[start:end])] * (end > start),
                    np.uint64,
                )
            )
    return sets


def _sort_by_token(counts: np.ndarray) -> np.ndarray:
    return counts.take(np.argsort(counts["token"].copy()))


def _index(
    sets: list[np.ndarray], shared_counts: np.ndarray, scheme: PrefixScheme
) -> Columns:
    shared_counts = _sort_by_token(shared_counts)
    shared_tokens = shared_counts["token"].copy()
    frequencies = shared_counts["frequency"].copy()

    def build_entry(tokens: np.ndarray) -> tuple:
        indices = np.searchsorted(shared_tokens, tokens)
        indices = indices[indices < len(shared_tokens)]
        indices = indices[shared_tokens[indices] == tokens[: len(indices)]]
        if len(indices) < max(scheme.least_overlap(len(tokens)), 1):
            return len(tokens), None, None, None
        indices = indices[np.argsort(frequencies[indices], kind="stable")]
        signatures = scheme.signatures(
            len(tokens), shared_tokens[indices], frequencies[indices]
        )
        return (
            len(tokens),
            shared_tokens[indices].view(np.int64),
            list(signatures),
            list(signatures.values()),
        )

    return dict(
        zip(
            ("size", "tokens", "signature", "largest_partner"),
            map(list, zip(*map(build_entry, sets))),
        )
    )
