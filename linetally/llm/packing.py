"""Pack examples into training sequences using vector bin packing.

Each sequence has a fixed capacity for tokens, segments and loss tokens (tokens that contribute to the loss). Sequences
are filled using the dot-product heuristic of Panigrahy, Talwar, Uyeda and Wieder (2011): among the examples that fit,
select the one whose demand vector has the largest dot product with the remaining capacity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.support.arrays import to_binary_array, flatten_binary_array
from linetally.llm.support.columns import sanitize_text
from linetally.llm.support.tasks import Columns, map_partitions, estimate_shard_count
from linetally.llm.support.tokens import TOKEN_ID_DTYPE, text_encoder
from linetally.operators.lists import collect_in_order

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
PLACEMENT_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("example", "start", "length", "loss_tokens", "sequence", "offset")
    ]
)

_SHARDS_PER_TASK = 2
_PLACED_SENTINEL = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for a single sequence.

    An example that fits in one sequence is split only to fill a gap of more than ``gap`` tokens where no other
    example fits. With ``gap=None``, such examples are never split.
    """

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    gap: int | None = 16

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"every limit must be at least 1: {self}")


def pack_examples(
    examples: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: PackingLimits = PackingLimits(),
    prompt_col: str | None = None,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per piece with its position in a sequence.

    The output columns are ``[doc_id, start, length, loss_tokens, doc_tokens, sequence_id, offset, ids]``.

    An example consists of the token ids of the optional ``prompt_col``, which are excluded from the loss, followed by
    those of ``text`` and ``end_id``, which are loss tokens. Each token belongs to exactly one piece, and the pieces of
    a sequence are contiguous from offset 0. ``ids`` are little-endian 32-bit integers. Sequence ids are unique but not
    consecutive.

    Rows are hash-partitioned to mix sources and lengths, and each batch is packed independently. A null text or prompt
    is treated as empty, a null ``doc_id`` stays null, rows are not deduplicated, and other columns are ignored.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        base_sequence_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, offsets, prompt_lengths = _encode_examples(batch, tokenizer, end_id)
            lengths = np.diff(offsets)
            pieces = np.sort(
                place(lengths, prompt_lengths, limits), order=["example", "start"]
            )
            yield {
                **{
                    name: pieces[name]
                    for name in ("start", "length", "loss_tokens", "offset")
                },
                "doc_id": batch["doc_id"].take(pieces["example"]),
                "doc_tokens": lengths[pieces["example"]],
                "sequence_id": base_sequence_id + pieces["sequence"],
                "ids": to_binary_array(
                    ids,
                    np.append(offsets[pieces["example"]] + pieces["start"], len(ids)),
                ),
            }
            base_sequence_id += int(pieces["sequence"].max()) + 1

    input_df = examples.select(
        F.col("doc_id").cast("bigint"),
        sanitize_text("text").alias("text"),
        (sanitize_text(prompt_col) if prompt_col else F.lit("")).alias("prompt"),
    )
    # Sort within partitions so that a retried task sees the same batches and produces the same sequences.
    row_hash = F.xxhash64("doc_id", "text", "prompt")
    partitioned_df = input_df.withColumn("lot", row_hash).repartition(
        -(-estimate_shard_count(input_df) // _SHARDS_PER_TASK), "lot"
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions("lot"), pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = PackingLimits.tokens
) -> DataFrame:
    """Concatenate pieces into ``[sequence_id, ids, segment_lengths, segment_loss_tokens]`` rows.

    ``ids`` is padded to ``sequence_length`` tokens. Loss tokens are at the end of each segment.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        collect_in_order("offset", F.col("ids")).alias("ids"),
        collect_in_order("offset", F.col("length")).alias("segment_lengths"),
        collect_in_order("offset", F.col("loss_tokens")).alias("segment_loss_tokens"),
    )
    concatenated_ids = F.aggregate(
        "ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences_df.withColumn(
        "ids",
        F.rpad(
            concatenated_ids,
            sequence_length * TOKEN_ID_DTYPE.itemsize,
            F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ),
    )


def place(
    lengths: np.ndarray, prompt_lengths: np.ndarray, limits: PackingLimits
) -> np.ndarray:
    """Pack a batch of examples one sequence at a time, breaking ties in favor of the earlier example."""
    pending = _PendingExamples(lengths, prompt_lengths, limits)
    placements = []
    sequence_index = 0
    while pending.count:
        token_capacity = limits.tokens
        loss_capacity = limits.loss_tokens
        for segment_capacity in range(limits.segments, 0, -1):
            if not (
                piece := pending.take(token_capacity, segment_capacity, loss_capacity)
            ):
                break
            placements.append((*piece, sequence_index, limits.tokens - token_capacity))
            token_capacity = token_capacity - piece[2]
            loss_capacity = loss_capacity - piece[3]
        sequence_index += 1
    return np.array(placements, PLACEMENT_DTYPE)


class _PendingExamples:
    """Examples not yet fully packed. Each one's demand is its remainder, capped at the capacity of an empty sequence."""

    def __init__(
        self, lengths: np.ndarray, prompt_lengths: np.ndarray, limits: PackingLimits
    ):
        self.count = len(lengths)
        self._limits = limits
        self._lengths, self._prompts, self._starts = (
            lengths.tolist(),
            prompt_lengths.tolist(),
            [0] * self.count,
        )
        demands = [
            self._head(example_index, limits.tokens, limits.loss_tokens)
            for example_index in range(self.count)
        ]
        self._tokens, self._loss_tokens = (
            np.array(demands, np.int32).reshape(-1, 2).T.copy()
        )

    def take(
        self, token_capacity: int, segment_capacity: int, loss_capacity: int
    ) -> tuple[int, int, int, int] | None:
        """Pop the best piece for the remaining capacity as (example index, start, length, loss tokens), or None."""
        limits = self._limits
        if not token_capacity or not self.count:
            return None
        candidates = (
            (self._tokens <= token_capacity) & (self._loss_tokens <= loss_capacity)
        ).nonzero()[0]
        if not len(candidates):
            if limits.gap is None or min(token_capacity, loss_capacity) <= limits.gap:
                return None
            candidates = (self._tokens != _PLACED_SENTINEL).nonzero()[0]
        # Normalize both demand and remaining capacity by the limit of each dimension.
        dot_products = (
            self._tokens[candidates] * (token_capacity / limits.tokens**2)
            + self._loss_tokens[candidates] * (loss_capacity / limits.loss_tokens**2)
            + segment_capacity / limits.segments**2
        )
        example_index = int(candidates[dot_products.argmax()])
        start, (length, loss_tokens) = self._starts[example_index], self._head(
            example_index, token_capacity, loss_capacity
        )
        self._starts[example_index] += length
        next_length, self._loss_tokens[example_index] = self._head(
            example_index, limits.tokens, limits.loss_tokens
        )
        self._tokens[example_index] = next_length or _PLACED_SENTINEL
        self.count -= not next_length
        return example_index, start, length, loss_tokens

    def _head(
        self, example_index: int, token_capacity: int, loss_capacity: int
    ) -> tuple[int, int]:
        """Return the length and loss token count of the example's longest next piece that fits the given capacity."""
        start = self._starts[example_index]
        remaining_prompt_tokens = max(self._prompts[example_index] - start, 0)
        length = min(
            self._lengths[example_index] - start,
            token_capacity,
            remaining_prompt_tokens + loss_capacity,
        )
        return length, max(length - remaining_prompt_tokens, 0)


def _encode_examples(
    batch: pa.RecordBatch, tokenizer: str, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize a batch and return the flattened token ids, example offsets and prompt lengths."""
    encoder = text_encoder(tokenizer)
    prompts = encoder.encode(batch["prompt"])
    texts = encoder.encode(batch["text"], end_id)
    empty_separator = pa.scalar(b"", pa.large_binary())
    data, byte_offsets = flatten_binary_array(
        pc.binary_join_element_wise(
            to_binary_array(*prompts), to_binary_array(*texts), empty_separator
        )
    )
    return (
        np.frombuffer(data, TOKEN_ID_DTYPE),
        byte_offsets // TOKEN_ID_DTYPE.itemsize,
        np.diff(prompts[1]),
    )
