"""Exact substring deduplication that keeps only the first occurrence of each repeated passage."""

import re
from collections.abc import Callable, Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.substrings.automaton import Passage, SuffixAutomaton
from linetally.llm.substrings.routing import DOCUMENT_KEY_COLUMNS, route_passages
from linetally.llm.support.arrays import group_indices_by_label, merge_spans
from linetally.llm.support.columns import sanitize_text, unique_column_name
from linetally.llm.support.membership import KeyFilter
from linetally.llm.support.parcels import cogroup_shards, apply_per_shard
from linetally.llm.support.tasks import (
    Columns,
    add_columns,
    get_batch_bytes,
    map_batches,
    settle,
    total,
)
from linetally.operators.counting import count_by_key
from linetally.session import get_broadcast_threshold

_SPANS = "rank bigint, tie int, start int, end int"
_RESULT = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>, kept_text string"

_WORD_AND_SPACE = re.compile(rb"\S+\s*")
# Approximate memory needed to build an automaton, as a multiple of its text size.
_AUTOMATON_GROWTH = 8
# Each Python worker on an executor holds its own copy of a broadcast variable.
_WORKERS_PER_EXECUTOR = 4


def remove_duplicate_substrings(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove repeated passages, adding ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it falls in a window
    of ``min_words`` words that also occurs earlier, either in a document with a smaller ``doc_id`` or in the same text.
    All matching uses the original input. Spans are zero-based, end-exclusive word ranges. Retained words keep their
    trailing whitespace.

    Null text is treated as empty. Rows with the same ID and text count as one document and get the same result. Other
    rows that share an ID are ordered by a hash of their text, and null IDs sort last.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be at least 1, not {min_words}")
    aliases = {
        name: unique_column_name(docs, name)
        for name in (*DOCUMENT_KEY_COLUMNS, "spans")
    }
    keyed_docs = _add_document_keys(docs, aliases)
    texts = keyed_docs.select(
        *[F.col(aliases[name]).alias(name) for name in DOCUMENT_KEY_COLUMNS],
        sanitize_text("text").alias("text"),
    )
    duplicates = _find_duplicate_spans(route_passages(texts, min_words), min_words)

    spans = settle(
        duplicates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans")
        )
    )
    candidates, unmatched = KeyFilter.of(spans, "rank").split(
        keyed_docs, aliases["rank"]
    )
    joined = candidates.join(
        spans.withColumnsRenamed(aliases),
        [aliases[name] for name in DOCUMENT_KEY_COLUMNS],
        "left",
    )
    with_spans = joined.unionByName(unmatched, allowMissingColumns=True)
    return add_columns(
        with_spans,
        _remove_spans_from_batch,
        _RESULT,
        text=sanitize_text("text"),
        spans=F.col(aliases["spans"]),
    ).drop(*aliases.values())


def _add_document_keys(docs: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Add each document's rank and tiebreaker under the column names in ``aliases``.

    Both are shuffled with every window and hashes do not compress, so the tiebreaker is 0 unless the rank may be
    duplicated.
    """
    rank_col = aliases["rank"]
    tie_col = aliases["tie"]
    ranked = docs.withColumn(
        rank_col, F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    )
    duplicate_filter = KeyFilter.of(
        count_by_key(ranked, rank_col).filter(F.col("cnt") > 1), rank_col
    )
    return duplicate_filter.mark(ranked, rank_col, tie_col).withColumn(
        tie_col, F.when(F.col(tie_col), F.hash(sanitize_text("text"))).otherwise(0)
    )


def _find_duplicate_spans(passages: DataFrame, min_words: int) -> DataFrame:
    """Build an automaton for each reference shard and stream that shard's probes through it.

    The automata with the highest probe load are broadcast if their measured size fits the broadcast budget. The rest
    are built in the tasks that cogroup references with probes, because an automaton is several times larger than its
    text.
    """
    spark = passages.sparkSession
    references, probes = passages.filter(~F.col("is_probe")), passages.filter(
        F.col("is_probe")
    )
    num_shards = (
        total(references, F.octet_length("text"))
        * _AUTOMATON_GROWTH
        // get_batch_bytes(spark)
        + 1
    )
    references, probes = (
        df.withColumn("shard", F.col("home") % num_shards)
        for df in (references, probes)
    )

    loads = settle(
        probes.groupBy("shard").agg(
            (F.sum(F.octet_length("text")) / get_batch_bytes(spark)).alias("load")
        )
    )
    broadcast_budget = get_broadcast_threshold(spark) // _WORKERS_PER_EXECUTOR
    hot_shards = loads.orderBy(F.desc("load"), "shard").limit(
        broadcast_budget // get_batch_bytes(spark)
    )
    hot_references = references.join(F.broadcast(hot_shards), "shard", "left_semi")
    automata = settle(
        apply_per_shard(
            hot_references, _build_automaton, "shard int, size bigint, automaton binary"
        )
    )
    max_size = automata.agg(F.max("size")).first()[0] or 1
    broadcast_shards = hot_shards.orderBy(F.desc("load"), "shard").limit(
        broadcast_budget // max_size
    )
    automaton_rows = automata.join(
        F.broadcast(broadcast_shards), "shard", "left_semi"
    ).collect()
    broadcast_automata = spark.sparkContext.broadcast(
        {row.shard: bytes(row.automaton) for row in automaton_rows}
    )
    is_broadcast = F.col("shard").isin([row.shard for row in automaton_rows])

    def match_broadcast(batch: pa.RecordBatch) -> Columns:
        return _match_probes(
            batch,
            lambda shard: SuffixAutomaton.from_bytes(broadcast_automata.value[shard]),
            min_words,
        )

    def match_cogrouped(batch: pa.Table, shard_references: pa.Table) -> Columns:
        return _match_probes(
            batch,
            lambda _: SuffixAutomaton.of(_to_passages(shard_references)),
            min_words,
        )

    broadcast_spans = map_batches(
        probes.filter(is_broadcast).sortWithinPartitions("shard"),
        match_broadcast,
        _SPANS,
    )
    cogrouped_spans = cogroup_shards(
        probes.filter(~is_broadcast),
        references.filter(~is_broadcast),
        loads,
        match_cogrouped,
        _SPANS,
    )
    return broadcast_spans.union(cogrouped_spans)


def _to_passages(rows: pa.Table | pa.RecordBatch) -> Iterable[Passage]:
    ranks, tiebreakers, starts, texts = (
        rows[name].to_pylist() for name in (*DOCUMENT_KEY_COLUMNS, "start", "text")
    )
    return map(Passage, zip(ranks, tiebreakers), starts, texts)


def _build_automaton(references: pa.Table) -> Columns:
    data = SuffixAutomaton.of(_to_passages(references)).to_bytes()
    return {
        "shard": [references["shard"][0].as_py()],
        "size": [len(data)],
        "automaton": [data],
    }


def _match_probes(
    probes: pa.Table | pa.RecordBatch,
    get_automaton: Callable[[int], SuffixAutomaton],
    min_words: int,
) -> Columns:
    """Return the maximal spans of each probe that are covered by matches of at least ``min_words`` words."""
    span_rows = []
    for shard, indices in group_indices_by_label(probes["shard"].to_numpy()):
        automaton = get_automaton(shard)
        for probe in _to_passages(probes.take(indices)):
            match_lengths = np.array(automaton.matching_statistics(probe))
            ends = np.flatnonzero(match_lengths >= min_words) + 1
            spans = _merge_into_maximal_spans(
                probe.start + ends - match_lengths[ends - 1], probe.start + ends
            )
            span_rows += [(*probe.document, *span) for span in spans]
    return dict(
        zip(
            (*DOCUMENT_KEY_COLUMNS, "start", "end"),
            np.array(span_rows, np.int64).reshape(-1, 4).T,
        )
    )


def _merge_into_maximal_spans(
    starts: np.ndarray, ends: np.ndarray
) -> list[tuple[int, int]]:
    first_indices, ends = merge_spans(starts, ends)
    return list(zip(starts[first_indices].tolist(), ends.tolist()))


def _remove_spans_from_batch(batch: pa.RecordBatch) -> Columns:
    rows = map(
        _remove_spans,
        batch["text"].cast(pa.binary()).to_pylist(),
        batch["spans"].to_pylist(),
    )
    return dict(
        zip(
            ("n_words", "n_removed", "removed_spans", "kept_text"),
            map(list, zip(*rows)),
        )
    )


def _remove_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    if not spans:
        return len(text.split()), 0, [], text
    words = _WORD_AND_SPACE.findall(text)
    removed_spans = _merge_into_maximal_spans(*np.array(spans).T)
    for start, end in removed_spans:
        words[start:end] = [b""] * (end - start)
    return (
        len(words),
        sum(end - start for start, end in removed_spans),
        removed_spans,
        b"".join(words),
    )
