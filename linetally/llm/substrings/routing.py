"""Select the reference passages and route each candidate duplicate to the reference shard it must be matched against.

Matching every document against every shard would be quadratic in corpus size, so the word windows of all documents are
first grouped by hash. The earliest window with each hash becomes a reference, and later ones become *probes* of the
shard that holds it. The automaton then verifies that the words really match and occur earlier.

Documents are ordered by ``rank``, with ``tie`` as the tiebreaker. All reference passages from one document share a
``home`` value, a hash used as their shard key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linetally.llm.support.arrays import (
    to_binary_array,
    merge_spans,
    ranges,
    records,
    run_starts,
)
from linetally.llm.support.membership import KeyFilter
from linetally.llm.support.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    apply_per_shard,
    assign_shards,
    deserialize_records,
    serialize_by_shard,
)
from linetally.llm.support.tasks import (
    Columns,
    map_batches,
    map_partitions,
    settle,
    estimate_shard_count,
)
from linetally.llm.support.words import hash_ngrams, split_words

DOCUMENT_KEY_COLUMNS = ["rank", "tie"]

_WINDOW_DTYPE = np.dtype(
    [("hash", np.uint64), ("start", np.int32), ("tie", np.int32), ("rank", np.int64)]
)
_SPAN_DTYPE = np.dtype(
    [
        *_WINDOW_DTYPE.descr[1:],
        ("home", np.int32),
        ("is_probe", np.bool_),
        ("length", np.int32),
    ]
)
_PASSAGE_SCHEMA = (
    "rank bigint, tie int, start int, home int, is_probe boolean, text string"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def route_passages(docs: DataFrame, window_size: int) -> DataFrame:
    """Extract references and probes from ``[rank, tie, text]`` as ``[rank, tie, start, home, is_probe, text]``."""
    num_shards = estimate_shard_count(docs)

    def shard_by_document(spans: np.ndarray) -> Columns:
        return serialize_by_shard(
            spans, assign_shards(_hash_document_keys(spans), num_shards)
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Deduplicate windows map-side, so each batch shuffles a window only once however often it occurs."""
        for batch in batches:
            earliest, spans = _match_windows(
                _hash_windows(batch, window_size), window_size
            )
            unresolved_windows = serialize_by_shard(
                earliest, assign_shards(earliest["hash"], num_shards)
            )
            for is_resolved, blocks in (
                (False, unresolved_windows),
                (True, shard_by_document(spans)),
            ):
                yield {**blocks, "settled": [is_resolved] * len(blocks["shard"])}

    def match_shard(parcels: pa.Table) -> Columns:
        _, spans = _match_windows(
            deserialize_records(parcels.filter(~pc.field("settled")), _WINDOW_DTYPE),
            window_size,
        )
        return shard_by_document(
            np.concatenate(
                [
                    spans,
                    deserialize_records(
                        parcels.filter(pc.field("settled")), _SPAN_DTYPE
                    ),
                ]
            )
        )

    # Sort so that a retried task sees the same batches.
    windows = map_partitions(
        docs.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS),
        scan_partition,
        f"{SHUFFLE_BLOCK_SCHEMA}, settled boolean",
    )
    matched = apply_per_shard(windows, match_shard, SHUFFLE_BLOCK_SCHEMA)
    spans = settle(
        apply_per_shard(
            matched, _group_spans_by_document, "rank bigint, tie int, spans binary"
        )
    )
    candidates, _ = KeyFilter.of(spans, "rank").split(docs, "rank")
    return settle(
        map_batches(
            candidates.join(spans, DOCUMENT_KEY_COLUMNS),
            _extract_passages,
            _PASSAGE_SCHEMA,
        )
    )


def _hash_windows(batch: pa.RecordBatch, window_size: int) -> np.ndarray:
    words = split_words(batch["text"])
    counts = words.window_counts(window_size)
    return records(
        _WINDOW_DTYPE,
        hash=hash_ngrams(words.hashes, window_size)[words.window_starts(window_size)],
        start=ranges(np.zeros_like(counts), counts),
        **{name: np.repeat(batch[name], counts) for name in DOCUMENT_KEY_COLUMNS},
    )


def _match_windows(
    windows: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest window for each hash, and the reference and probe spans for all later occurrences."""
    hash_order = np.argsort(windows["hash"].copy())
    same_hash = np.diff(windows["hash"][hash_order]) == 0
    duplicates = hash_order[
        (np.append(same_hash, False) | np.append(False, same_hash))[: len(windows)]
    ]
    duplicates = duplicates[
        np.lexsort(
            [windows[name][duplicates] for name in ("start", "tie", "rank", "hash")]
        )
    ]
    group_starts = run_starts(windows["hash"][duplicates])
    probe_indices = np.delete(duplicates, group_starts)

    references = windows.take(duplicates[group_starts])
    probes = windows.take(probe_indices)
    shard_keys = _hash_document_keys(references) >> 33
    spans = [
        records(
            _SPAN_DTYPE,
            **{name: subset[name] for name in ("start", *DOCUMENT_KEY_COLUMNS)},
            home=keys,
            is_probe=is_probe,
            length=window_size,
        )
        for subset, keys, is_probe in (
            (references, shard_keys, False),
            (
                probes,
                np.repeat(
                    shard_keys, np.diff(group_starts, append=len(duplicates)) - 1
                ),
                True,
            ),
        )
    ]
    return windows.take(
        np.delete(np.arange(len(windows)), probe_indices)
    ), _merge_document_spans(np.concatenate(spans))


def _merge_document_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans that have the same document, ``home`` and ``is_probe``.

    The result is sorted by document.
    """
    keys = ("is_probe", "home", "tie", "rank")
    spans = spans.take(np.lexsort([spans[name] for name in ("start", *keys)]))
    group_gaps = np.zeros(len(spans), np.int64)
    group_gaps[run_starts(*[spans[name] for name in keys])] = 1 << 32
    starts = np.cumsum(group_gaps) + spans["start"]
    first_indices, ends = merge_spans(starts, starts + spans["length"])
    merged = spans.take(first_indices)
    merged["length"] = ends - starts[first_indices]
    return merged


def _group_spans_by_document(parcels: pa.Table) -> Columns:
    spans = _merge_document_spans(deserialize_records(parcels, _SPAN_DTYPE))
    doc_starts = run_starts(*[spans[name] for name in DOCUMENT_KEY_COLUMNS])
    packed_spans = to_binary_array(
        spans.view(np.uint8), np.append(doc_starts, len(spans)) * _SPAN_DTYPE.itemsize
    )
    return {
        **{name: spans[name][doc_starts] for name in DOCUMENT_KEY_COLUMNS},
        "spans": packed_spans,
    }


def _extract_passages(batch: pa.RecordBatch) -> Columns:
    packed_spans = batch["spans"].to_pylist()
    texts = []
    for text, doc_spans in zip(
        batch["text"].cast(pa.binary()).to_pylist(), packed_spans
    ):
        words = text.split()
        for start, length in np.frombuffer(doc_spans, _SPAN_DTYPE)[
            ["start", "length"]
        ].tolist():
            texts.append(b" ".join(words[start : start + length]))
    spans = np.frombuffer(b"".join(packed_spans), _SPAN_DTYPE)
    return {**{name: spans[name].copy() for name in _SPAN_DTYPE.names}, "text": texts}


def _hash_document_keys(rows: np.ndarray) -> np.ndarray:
    return (rows["rank"] + rows["tie"]).view(np.uint64) * _HASH_MULTIPLIER
