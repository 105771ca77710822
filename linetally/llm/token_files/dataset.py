"""Read and write a corpus as a folder of token files, with a ``manifest`` table that lists them in order."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.support import files
from linetally.llm.support.arrays import to_binary_array, lengths_to_offsets, records
from linetally.llm.support.columns import sanitize_text
from linetally.llm.support.tasks import (
    Columns,
    to_record_batch,
    map_partitions,
    prepare_task_schema,
)
from linetally.llm.support.tokens import TextEncoder, text_encoder
from linetally.llm.token_files.blocks import (
    DOCUMENT_DTYPE,
    Block,
    read_blocks,
    write_block,
)
from linetally.storage import paths

_FILE_SCHEMA = "file string, blocks bigint, ids bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    min_block_tokens: int = 3_000_000,
) -> None:
    """Tokenize every text, append ``end_id``, and write the ids to a new folder in ascending ``doc_id`` order.

    The vocabulary file at ``tokenizer_path`` must exist on every executor. Each task writes one range partition and
    flushes a block after the batch that brings it to ``min_block_tokens``. The manifest is written last, so a folder
    without one is incomplete. A null or empty text produces only ``end_id``. Duplicate rows are kept; rows that share
    a ``doc_id`` are ordered by a hash of their text, and a null ``doc_id`` sorts last. Other columns are ignored.
    """
    location = files.create_folder(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = text_encoder(tokenizer_path)
        blocks = _coalesce_blocks(
            (_encode_batch(batch, encoder, end_id) for batch in batches),
            min_block_tokens,
        )
        if (block := next(blocks, None)) is None:
            return
        filename = files.make_attempt_filename(TaskContext.get().partitionId(), "ids")
        block_sizes = []
        with files.create_file(location, filename) as file:
            while block is not None:
                write_block(file, block, max(encoder.vocabulary_size, end_id + 1))
                block_sizes.append(len(block.ids))
                block = next(blocks, None)
        yield {
            "file": [filename],
            "blocks": [len(block_sizes)],
            "ids": [sum(block_sizes)],
        }

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    manifest_df = map_partitions(
        texts_df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")),
        write_partition,
        _FILE_SCHEMA,
    )
    # An unpartitioned window is safe here: there is at most one row per task.
    start_offset = F.sum("ids").over(Window.orderBy("file")) - F.col("ids")
    manifest_df.withColumn("start", start_offset).write.parquet(
        paths.join(folder, "manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``[doc_id, start, ids]``: each document's global token offset and ids as little-endian 32-bit integers.

    A corrupt or truncated file fails the job.
    """
    location = files.qualify_path(spark, folder)
    schema = prepare_task_schema(spark, _DOCUMENT_SCHEMA)

    def read_partition(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in manifest_batches for row in batch.to_pylist()):
            start_offset = entry["start"]
            with files.open_file(location, entry["file"]) as file:
                for documents, ids in read_blocks(file, entry["blocks"]):
                    offsets = lengths_to_offsets(documents["length"])
                    doc_id = pa.array(
                        documents["doc_id"].copy(), mask=documents["no_id"].copy()
                    )
                    columns = {
                        "doc_id": doc_id,
                        "start": start_offset + offsets[:-1],
                        "ids": to_binary_array(ids, offsets),
                    }
                    yield to_record_batch(columns, schema)
                    start_offset += len(ids)

    manifest_df = spark.read.parquet(paths.join(folder, "manifest"))
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _encode_batch(batch: pa.RecordBatch, encoder: TextEncoder, end_id: int) -> Block:
    ids, offsets = encoder.encode(batch["text"], end_id)
    doc_id = batch["doc_id"].fill_null(0)
    is_null_id = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    return Block(
        records(
            DOCUMENT_DTYPE,
            doc_id=doc_id.to_numpy(),
            no_id=is_null_id,
            length=np.diff(offsets),
        ),
        ids,
    )


def _coalesce_blocks(blocks: Iterator[Block], min_tokens: int) -> Iterator[Block]:
    """Merge consecutive blocks until each has at least ``min_tokens`` ids. The last block may be smaller."""
    for first_block in blocks:
        buffer = [first_block]
        while sum(len(block.ids) for block in buffer) < min_tokens and (
            next_block := next(blocks, None)
        ):
            buffer.append(next_block)
        merged_block = Block(*map(np.concatenate, zip(*buffer)))
        buffer.clear()
        yield merged_block
