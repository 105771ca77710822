"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

The k-gram with the minimum hash in each window of words is selected as a fingerprint. Identical windows have the same
fingerprint, so joining documents and benchmark items on fingerprints finds every shared window. Each match is then
extended word by word in both directions and kept if it spans at least a full window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.support.arrays import (
    group_indices_by_label,
    ranges,
    run_starts,
    slice_by_size,
)
from linetally.llm.support.columns import sanitize_text, unique_column_name
from linetally.llm.support.tasks import (
    Columns,
    add_columns,
    map_partitions,
    settle,
    total,
)
from linetally.llm.support.words import (
    ALPHANUMERIC_TABLE,
    HashedWords,
    hash_ngrams,
    split_words,
)
from linetally.operators.skew import salted_join
from linetally.session import get_broadcast_threshold

_CONTAMINATION_SCHEMA = "n_words bigint, n_hit bigint, item_ids array<string>"
_FINGERPRINT_SCHEMA = "key bigint, window int, fingerprint bigint"

# Size estimates: the maximum index size per byte of benchmark data, and the per-item overhead.
_INDEX_BYTES_PER_BYTE = 16
_ITEM_BYTES = 8
_HIT_BATCH_SIZE = 2**19


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` by matching an ``[item_id, text]`` benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A word counts as a hit if it
    is in a span matching ``window`` consecutive words of an item, or all of a shorter item. ``item_ids`` lists the
    distinct matched IDs, sorted as strings. Items without words match nothing; items with a null ID produce hits but
    are not listed. Null text has no words and is not contaminated.

    The benchmark's fingerprints are broadcast if its measured size allows; otherwise a shuffle join is used.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    benchmark_bytes = total(
        items, F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_BYTES
    )
    find_matches = (
        _find_by_broadcast
        if benchmark_bytes * _INDEX_BYTES_PER_BYTE <= get_broadcast_threshold(spark)
        else _find_by_shuffle
    )
    return find_matches(docs, items, window).withColumn(
        "contaminated", F.col("n_hit") > 0
    )


def winnow(words: HashedWords, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of each window's minimum-hash k-gram, choosing the leftmost on ties."""
    grams_per_window = _grams_per_window(window)
    gram_hashes = hash_ngrams(words.hashes, window - grams_per_window + 1)
    num_windows = max(len(gram_hashes) - grams_per_window + 1, 0)
    min_hashes = gram_hashes[:num_windows].copy()
    offsets = np.zeros(num_windows, np.int32)
    for step in range(1, grams_per_window):
        candidate_hashes = gram_hashes[step : step + num_windows]
        np.maximum(
            offsets, (candidate_hashes < min_hashes) * np.int32(step), out=offsets
        )
        np.minimum(min_hashes, candidate_hashes, out=min_hashes)
    starts = words.window_starts(window)
    positions = starts + offsets[starts]
    positions = positions[run_starts(positions)]
    return positions, gram_hashes[positions]


class _ItemIndex:
    """A sorted index of benchmark item fingerprints, grouped by window size."""

    def __init__(self, items: pa.Table, window: int):
        self._ids = items["item_id"].to_pylist()
        self._words = _words(items["text"].combine_chunks())
        self._fingerprints = {}
        window_sizes = np.minimum(self._words.lengths, window)
        for size in set(window_sizes.tolist()) - {0}:
            positions, hashes = winnow(self._words, size)
            indices = np.flatnonzero(
                window_sizes[self._words.text_at(positions)] == size
            )
            indices = indices[np.argsort(hashes[indices])]
            self._fingerprints[size] = positions[indices], hashes[indices]

    def findings(self, texts: pa.Array) -> Columns:
        words = _words(texts)
        hit_mask = np.zeros(len(words.hashes), bool)
        matched_ids = [set() for _ in range(len(texts))]
        for window in self._fingerprints:
            for doc_positions, item_positions in self._join(words, window):
                starts, lengths = self._extend(
                    words, doc_positions, item_positions, window
                )
                is_full_match = lengths >= window
                hit_mask[ranges(starts[is_full_match], lengths[is_full_match])] = True
                item_indices = self._words.text_at(item_positions[is_full_match])
                for doc_index, match_indices in group_indices_by_label(
                    words.text_at(doc_positions[is_full_match])
                ):
                    matched_ids[doc_index].update(
                        self._ids[item_index]
                        for item_index in np.unique(item_indices[match_indices])
                    )
        return {
            "n_words": words.lengths,
            "n_hit": np.bincount(
                words.text_at(np.flatnonzero(hit_mask)), minlength=len(texts)
            ),
            "item_ids": [sorted(ids - {None}) for ids in matched_ids],
        }

    def _join(
        self, words: HashedWords, window: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the document and item positions of matching fingerprints in bounded batches."""
        item_positions, item_hashes = self._fingerprints[window]
        doc_positions, doc_hashes = winnow(words, window)
        match_starts = np.searchsorted(item_hashes, doc_hashes)
        has_match = item_hashes.take(match_starts, mode="clip") == doc_hashes
        doc_positions = doc_positions[has_match]
        match_starts = match_starts[has_match]
        match_counts = (
            np.searchsorted(item_hashes, doc_hashes[has_match], side="right")
            - match_starts
        )
        for batch in slice_by_size(match_counts, _HIT_BATCH_SIZE):
            yield np.repeat(doc_positions[batch], match_counts[batch]), item_positions[
                ranges(match_starts[batch], match_counts[batch])
            ]

    def _extend(
        self,
        words: HashedWords,
        doc_positions: np.ndarray,
        item_positions: np.ndarray,
        window: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start and length, extended within the windows that could contain its fingerprint."""
        doc_indices = words.text_at(doc_positions)
        item_indices = self._words.text_at(item_positions)

        def count_consecutive_matches(
            offsets: range, max_steps: np.ndarray
        ) -> np.ndarray:
            counts = np.zeros(len(doc_positions), np.int64)
            for step, offset in enumerate(offsets):
                active = np.flatnonzero((counts == step) & (step < max_steps))
                counts[active] += (
                    words.hashes[doc_positions[active] + offset]
                    == self._words.hashes[item_positions[active] + offset]
                )
            return counts

        max_left = np.minimum(
            doc_positions - words.bounds[doc_indices],
            item_positions - self._words.bounds[item_indices],
        )
        max_right = np.minimum(
            words.bounds[doc_indices + 1] - doc_positions,
            self._words.bounds[item_indices + 1] - item_positions,
        )
        left_lengths = count_consecutive_matches(
            range(-1, -_grams_per_window(window), -1), max_left
        )
        return doc_positions - left_lengths, left_lengths + count_consecutive_matches(
            range(window), max_right
        )


def _find_by_broadcast(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(
        _ItemIndex(items.toArrow(), window)
    )
    return add_columns(
        docs,
        lambda batch: index.value.findings(batch["text"]),
        _CONTAMINATION_SCHEMA,
        text=sanitize_text("text"),
    )


def _find_by_shuffle(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Join each document to the items that share a fingerprint with it, then verify the matches by extending them."""

    def compute_window_sizes(batch: pa.RecordBatch) -> Columns:
        return {"window": np.minimum(_words(batch["text"]).lengths, window)}

    items = settle(
        add_columns(
            items, compute_window_sizes, "window int", text=F.col("text")
        ).withColumn("key", F.xxhash64("text"))
    )
    window_sizes = [
        row.window
        for row in items.filter(F.col("window") > 0)
        .select("window")
        .distinct()
        .collect()
    ]

    def compute_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = _words(batch["text"])
            for size in window_sizes:
                positions, hashes = winnow(words, size)
                keys = batch["key"].take(words.text_at(positions))
                yield {
                    "key": keys,
                    "window": np.full(len(keys), size),
                    "fingerprint": hashes.view(np.int64),
                }

    def find_matches(batch: pa.RecordBatch) -> Columns:
        candidate_items = (
            pa.Table.from_struct_array(batch["items"].flatten())
            .group_by(["item_id", "text"])
            .aggregate([])
        )
        return _ItemIndex(candidate_items, window).findings(batch["text"])

    doc_key = F.xxhash64("doc_id", "text")
    key_col = unique_column_name(docs, "key")
    items_col = unique_column_name(docs, "items")
    doc_fingerprints = map_partitions(
        docs.select(doc_key.alias("key"), sanitize_text("text").alias("text")),
        compute_fingerprints,
        _FINGERPRINT_SCHEMA,
    )
    item_fingerprints = (
        map_partitions(items, compute_fingerprints, _FINGERPRINT_SCHEMA)
        .join(items, ["key", "window"], "left_semi")
        .distinct()
    )
    matches = salted_join(
        doc_fingerprints.withColumnRenamed("key", key_col),
        item_fingerprints,
        ["window", "fingerprint"],
    )
    candidate_pairs = salted_join(
        settle(matches.select(key_col, "key").distinct()), items.distinct(), ["key"]
    )
    items_by_doc = candidate_pairs.groupBy(key_col).agg(
        F.collect_list(F.struct("item_id", "text")).alias(items_col)
    )
    docs_with_items = docs.join(items_by_doc, doc_key == F.col(key_col), "left")
    return add_columns(
        docs_with_items,
        find_matches,
        _CONTAMINATION_SCHEMA,
        text=sanitize_text("text"),
        items=F.col(items_col),
    ).drop(key_col, items_col)


def _words(texts: pa.Array) -> HashedWords:
    return split_words(texts, ALPHANUMERIC_TABLE)


def _grams_per_window(window: int) -> int:
    """Return the number of k-grams per window. For example, a ten-word window has five 6-grams."""
    return max(window // 2, 1)
