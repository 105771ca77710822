"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Each text is treated as one sentence: it is split on ASCII whitespace, lowercased (A-Z only) and terminated with an end
token. Start tokens pad the context of the first words. The probability of a word given its context is

    p(word | context) = (count - discount(count) + discount_mass * p(word | shorter context)) / total

where ``total`` is the sum of the counts of all n-grams with that context and ``discount_mass`` is the sum of their
discounts. Lower orders use continuation counts: the number of distinct words that precede the n-gram. The shortest
context backs off to a uniform distribution over the vocabulary plus one unknown token.
"""

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.language_model.hash_arrays import HashArrays, write_shard
from linetally.llm.support import files
from linetally.llm.support.arrays import lengths_to_offsets, ranges, records
from linetally.llm.support.columns import sanitize_text
from linetally.llm.support.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    apply_per_shard,
    assign_shards,
    deserialize_records,
    serialize_by_shard,
)
from linetally.llm.support.tasks import (
    Columns,
    add_columns,
    map_batches,
    settle,
    estimate_shard_count,
)
from linetally.llm.support.words import LOWERCASE_TABLE, hash_ngrams, split_words
from linetally.storage import paths

# Words never contain spaces, so these sentinels cannot be confused with real words.
_START, _END = (
    xxhash.xxh3_64_intdigest(name) for name in ("start of text", "end of text")
)

# Column indices of the n-gram statistics. The highest order stores only occurrences, which also serve as its count.
_OCCURRENCES, _COUNT, _TOTAL, _SPARE = range(4)
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SHARD_SCHEMA = (
    "shard int, file string, occurrences bigint, count bigint, with_count array<bigint>"
)
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, unigram_score double, score double"
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class _NgramTable:
    """The n-grams of one order. ``with_count`` holds the number of n-grams with a count of 0, 1, 2, 3, 4 and 5+."""

    table: HashArrays
    occurrences: int
    count: int
    with_count: list[int]

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for counts of 0, 1, 2 and 3+."""
        n = self.with_count
        if all(n[1:5]):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *_FALLBACK_DISCOUNTS])

    def discount(self, counts: np.ndarray) -> np.ndarray:
        return self.discounts[np.minimum(counts, 3).astype(np.intp)]


class _Sentences(NamedTuple):
    """Token hashes for a batch of texts. ``predicted`` holds the positions of all tokens except the start tokens."""

    hashes: np.ndarray
    predicted: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "_Sentences":
        words = split_words(texts, LOWERCASE_TABLE)
        offsets = lengths_to_offsets(words.lengths + order)
        hashes = np.full(offsets[-1], _START, np.uint64)
        hashes[ranges(offsets[:-1] + order - 1, words.lengths)] = words.hashes
        hashes[offsets[1:] - 1] = _END
        return cls(
            hashes,
            ranges(offsets[:-1] + order - 1, words.lengths + 1),
            words.lengths + 1,
        )

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams and the indices of those that end with a predicted token."""
        return hash_ngrams(self.hashes, n), self.predicted - (n - 1)


@dataclass(frozen=True)
class NgramModel:
    """A trained model. Holds only file names and summary statistics; the n-grams are stored in the model's folder."""

    orders: tuple[_NgramTable, ...]

    @classmethod
    def train(cls, docs: DataFrame, folder: str, order: int = 3) -> "NgramModel":
        """Train an unpruned model on the ``text`` column and write it to a new folder accessible to all executors.

        Null texts are treated as empty sentences, duplicate rows are each counted, and other columns are ignored. A
        model trained on an empty DataFrame has only the unknown token and assigns every text a probability of 1.
        """
        if order < 1:
            raise ValueError(f"order must be at least 1, not {order}")
        spark = docs.sparkSession
        texts = docs.select(sanitize_text("text").alias("text"))
        model_path = files.create_folder(spark, folder)
        num_shards = estimate_shard_count(texts)
        summaries, higher_order = [], None
        for n in range(order, 0, -1):
            summaries.insert(
                0, _count_ngrams(texts, model_path, num_shards, n, order, higher_order)
            )
            higher_order = _load_ngram_table(model_path, summaries[0])
        paths.create_text(spark, folder, _METADATA_FILE, json.dumps(summaries))
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        summaries = json.loads(
            paths.read_text(spark, paths.join(folder, _METADATA_FILE))
        )
        return cls(
            tuple(
                _load_ngram_table(files.qualify_path(spark, folder), summary)
                for summary in summaries
            )
        )

    @property
    def train_tokens(self) -> int:
        return self.orders[0].occurrences

    @property
    def vocabulary_size(self) -> int:
        return sum(self.orders[0].with_count[1:])

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of the text, and ``perplexity``, without a shuffle.

        Also adds ``n_tokens``, ``n_known`` (the number of in-vocabulary tokens) and a baseline ``unigram_score`` with
        add-one smoothing. A null text is scored as just the end token.
        """
        scored = add_columns(
            docs, self._score_batch, _SCORE_SCHEMA, text=sanitize_text("text")
        )
        return scored.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )

    def _score_batch(self, batch: pa.RecordBatch) -> Columns:
        sentences = _Sentences.of(batch["text"], len(self.orders))
        unigrams = self.orders[0]
        probs = np.full(len(sentences.predicted), 1 / (self.vocabulary_size + 1))
        total = unigrams.count
        discount_mass = (
            unigrams.discount(np.arange(len(unigrams.with_count))) @ unigrams.with_count
        )
        for n, ngram_table in enumerate(self.orders, 1):
            ngrams, indices = sentences.grams(n)
            stats = ngram_table.table.look_up(ngrams)
            counts = _counts(stats)[indices]
            np.divide(
                counts - ngram_table.discount(counts) + discount_mass * probs,
                total,
                out=probs,
                where=total > 0,
            )
            if ngram_table is unigrams:
                occurrences = stats[indices, _OCCURRENCES]
            if n < len(self.orders):
                total = stats[indices - 1, _TOTAL]
                discount_mass = stats[indices - 1, _SPARE]
        per_token = {
            "n_known": (occurrences > 0).astype(np.int64),
            "unigram_score": np.log10(
                (occurrences + 1) / (self.train_tokens + self.vocabulary_size + 1)
            ),
            "score": np.log10(probs),
        }
        starts = lengths_to_offsets(sentences.lengths)[:-1]
        return {"n_tokens": sentences.lengths} | {
            name: np.add.reduceat(values, starts) for name, values in per_token.items()
        }


def _count_ngrams(
    texts: DataFrame,
    folder: str,
    num_shards: int,
    n: int,
    order: int,
    higher_order: _NgramTable | None,
) -> dict:
    """Count and write the n-grams of one order and return a summary. Batches are pre-aggregated before the shuffle."""
    width = 4 if higher_order else 1
    record_dtype = np.dtype([("hash", np.uint64), ("figures", np.float64, (width,))])

    def count_batch(batch: pa.RecordBatch) -> Columns:
        hashes, stats = _sum_by_hash(
            *_compute_count_contributions(
                _Sentences.of(batch["text"], order), n, higher_order
            )
        )
        return serialize_by_shard(
            records(record_dtype, hash=hashes, figures=stats),
            assign_shards(hashes, num_shards),
        )

    def store_shard(shuffle_blocks: pa.Table) -> Columns:
        shard = shuffle_blocks["shard"][0].as_py()
        partial_stats = deserialize_records(shuffle_blocks, record_dtype)
        hashes, stats = _sum_by_hash(
            partial_stats["hash"].copy(), partial_stats["figures"]
        )
        stats[:, :_SPARE], stats[:, _SPARE:] = stats[:, :_SPARE].round(), stats[
            :, _SPARE:
        ].round(9)
        filename = files.make_attempt_filename(shard, f"{n}-grams")
        write_shard(
            folder,
            filename,
            num_shards,
            hashes,
            stats,
            np.uint64 if n == 1 else np.uint32,
        )
        counts = _counts(stats).astype(np.int64)
        return {
            "shard": [shard],
            "file": [filename],
            "occurrences": [int(stats[:, _OCCURRENCES].sum())],
            "count": [counts.sum()],
            "with_count": [np.bincount(np.minimum(counts, 5), minlength=6)],
        }

    shard_summaries = settle(
        apply_per_shard(
            map_batches(texts, count_batch, SHUFFLE_BLOCK_SCHEMA),
            store_shard,
            _SHARD_SCHEMA,
        )
    ).collect()
    return {
        "shards": num_shards,
        "width": width,
        "files": sorted((row["shard"], row["file"]) for row in shard_summaries),
        "occurrences": sum(row["occurrences"] for row in shard_summaries),
        "count": sum(row["count"] for row in shard_summaries),
        "with_count": [
            sum(row["with_count"][count] for row in shard_summaries)
            for count in range(6)
        ],
    }


def _compute_count_contributions(
    sentences: _Sentences, n: int, higher_order: _NgramTable | None
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each occurrence's contribution to the statistics of the n-grams of order ``n``.

    Each distinct (n+1)-gram contributes once to its suffix and once to its context. Splitting that contribution evenly
    across its occurrences makes every statistic a plain sum, which avoids skew: no task has to collect all neighbours
    of a very frequent word.
    """
    ngrams, indices = sentences.grams(n)
    if not higher_order:
        return ngrams[indices], np.ones((len(indices), 1))
    higher_ngrams, higher_indices = sentences.grams(n + 1)
    higher_stats = higher_order.table.look_up(higher_ngrams[higher_indices])
    weights = 1 / np.maximum(higher_stats[:, _OCCURRENCES], 1)
    counts = _counts(higher_stats)
    stats = np.zeros((len(ngrams), 4))
    stats[indices, _OCCURRENCES], stats[indices, _COUNT] = 1, weights
    stats[indices - 1, _TOTAL], stats[indices - 1, _SPARE] = (
        counts * weights,
        higher_order.discount(counts) * weights,
    )
    nonzero_indices = np.flatnonzero(stats[:, _OCCURRENCES] + stats[:, _TOTAL] > 0)
    return ngrams[nonzero_indices], stats.take(nonzero_indices, axis=0)


def _sum_by_hash(
    hashes: np.ndarray, stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    return unique_hashes, np.stack(
        [np.bincount(inverse, column) for column in stats.T], axis=1
    )


def _counts(stats: np.ndarray) -> np.ndarray:
    return stats[:, _COUNT if stats.shape[1] > 1 else _OCCURRENCES]


def _load_ngram_table(folder: str, summary: dict) -> _NgramTable:
    table = HashArrays(
        folder, summary["shards"], dict(summary["files"]), summary["width"]
    )
    return _NgramTable(
        table, summary["occurrences"], summary["count"], summary["with_count"]
    )
