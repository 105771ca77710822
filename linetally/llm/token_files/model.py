"""Compress a block of token ids with an adaptive mix of order-0, order-1 and order-2 context models.

The block is split into contiguous segments that are coded in parallel as the lanes of a range coder. The model starts
untrained and is refit on the ids coded in all lanes, frequently at first and then at fixed intervals. The decoder
replays the same updates, so no frequency table is stored. All arithmetic is on integers, so results are identical on
every machine.

An *n-gram* is an id together with the preceding ids, its *context*. Each order counts every observed n-gram at its
*position* in a sorted table, where n-grams that share a context form a *row*. In order 0, an id is its own position.
In higher orders, an n-gram is keyed by two lower-order positions: that of its context, which is its row index, and
that of its *suffix* (stored as ``ending``), the n-gram without its oldest id. Probabilities are intervals of integer
*slots*, out of a total of ``parts``. Within a row, an id gets ``unit`` slots for each time it followed the context,
plus ``weight`` times its lower-order interval.

The encoder and decoder are both seeded with one all-zero n-gram, so that the lanes' initial context has position 0.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from linetally.llm.support.arrays import lengths_to_offsets, run_starts
from linetally.llm.support.tokens import TOKEN_ID_DTYPE
from linetally.llm.token_files.range_coder import RangeDecoder, RangeEncoder

_ID_BITS = 20
# Order 0 reserves one slot per id and needs spare slots to allocate by frequency.
MAX_VOCABULARY = (1 << _ID_BITS) - (1 << 16)

# Total interpolation weight, split between a context's own counts and the lower-order model.
_SHARES = 64
# A context gets half the weight once it has been seen this many times per distinct successor id.
_BACKOFF_FACTOR = 3

_IDS_PER_LANE = 1000
_MAX_LANES = 4096
_REFIT_STEPS = 64

# Counts, positions and interval starts all fit in 32 bits. Narrow tables stay in the CPU cache and divide much faster.
_ENTRY_DTYPE = np.dtype("<u4")
_ONE = _ENTRY_DTYPE.type(1)
# A span is an interval packed as ``end << 32 | start``, so that both bounds are scaled and added in one operation.
_SPAN_DTYPE = np.dtype("<u8")
_LOW_HALF = (1 << 32) - 1
_BOTH_HALVES = 1 << 32 | 1
# The decoder's fields for one n-gram, stored contiguously so that a single memory read fetches them all.
_NGRAM_DTYPE = np.dtype(
    {
        "span": (_SPAN_DTYPE, 0),
        "start": (_ENTRY_DTYPE, 0),
        "end": (_ENTRY_DTYPE, 4),
        "ending": (_ENTRY_DTYPE, 8),
        "guide": (_ENTRY_DTYPE, 12),
    }
)
# Approximate number of n-grams processed per chunk, which keeps the intermediate arrays in the CPU cache.
_CACHED_GRAMS = 1 << 14
# Maximum extra steps to scan back from a guide entry before falling back to a binary search of the whole table.
_STEPS_BACK = 4

# Table positions of the same n-grams in each order, starting at order 0.
_Positions = list[np.ndarray]


class _UnigramModel:
    """Order-0 model that sizes each id's interval by its frequency."""

    parts = 1 << _ID_BITS

    def __init__(self, vocabulary: int):
        self.counts = np.zeros(vocabulary, np.int64)
        self.counts[0] = 1

    def fit(self) -> None:
        counts = self.counts
        spare_slots = self.parts - len(counts)
        pseudocount = 1 + np.count_nonzero(counts)
        self._sizes = 1 + (
            counts * spare_slots + pseudocount * spare_slots // len(counts)
        ) // (counts.sum() + pseudocount)
        offsets = lengths_to_offsets(self._sizes)
        self.spans = (offsets[1:] << 32 | offsets[:-1]).astype(_SPAN_DTYPE)


class _EncodingFrequencies(_UnigramModel):
    def __init__(self, ids: np.ndarray, vocabulary: int):
        super().__init__(vocabulary)
        self.places = ids

    def code(self, chunk: slice) -> np.ndarray:
        self.fit()
        ids = self.places[chunk].astype(np.intp)
        np.add.at(self.counts, ids, 1)
        return self.spans[ids]


class _EncoderContextModel:
    """Order-1 or order-2 encoder model that precomputes the table position of every n-gram in the block's ``ids``."""

    def __init__(
        self,
        lower_model: "_EncodingFrequencies | _EncodingMix",
        ids: np.ndarray,
        n_lanes: int,
    ):
        self._lower = lower_model
        self.parts = lower_model.parts * _SHARES
        self._contexts = np.pad(lower_model.places[:-n_lanes], (n_lanes, 0))
        ngram_keys = np.multiply(self._contexts, ids.max() + 1, dtype=np.uint64)
        ngram_keys += ids
        self.places, first_indices = _dense_rank(ngram_keys)
        self._is_new = np.zeros(len(ids), bool)
        self._is_new[first_indices] = True
        self._bounds = lengths_to_offsets(
            np.bincount(self._contexts.compress(self._is_new))
        )
        self._counts, self._variety = np.zeros(
            len(first_indices), _ENTRY_DTYPE
        ), np.zeros(len(self._bounds) - 1, _ENTRY_DTYPE)
        self._counts[0] = self._variety[0] = 1

    def code(self, chunk: slice) -> np.ndarray:
        """Compute the span of each id in ``chunk``, then update the n-gram counts."""
        cum_counts = _prefix_sums(self._counts)
        row_cum_counts = cum_counts[self._bounds]
        unit, weight = _compute_interpolation_weights(
            np.diff(row_cum_counts), self._variety, self._lower.parts
        )

        positions = self.places[chunk].astype(np.intp)
        rows = self._contexts[chunk].astype(np.intp)
        # Gather the cumulative counts before and after each n-gram together, and view them as the two halves of a span.
        index_pairs = np.empty((len(positions), 2), np.intp)
        index_pairs[:, 0], index_pairs[:, 1] = positions, positions + 1
        count_spans = cum_counts[index_pairs.ravel()].view(_SPAN_DTYPE)
        row_base, unit = (
            np.stack([row_cum_counts[:-1], unit], axis=1)
            .take(rows, axis=0, mode="clip")
            .T
        )
        count_spans -= row_base.astype(_SPAN_DTYPE) * _BOTH_HALVES
        count_spans *= unit
        spans = self._lower.code(chunk)
        spans *= weight.astype(np.uint8)[rows]
        spans += count_spans

        np.add.at(self._counts, positions, _ONE)
        np.add.at(self._variety, rows.compress(self._is_new[chunk]), _ONE)
        return spans


class _DecodingFrequencies(_UnigramModel):
    def fit(self) -> None:
        super().fit()
        self._id_at = np.repeat(
            np.arange(len(self.counts), dtype=np.min_scalar_type(len(self.counts))),
            self._sizes,
        )

    def with_endings(self, ids: np.ndarray) -> _Positions:
        return [ids]

    def find(
        self, contexts: _Positions, slots: np.ndarray
    ) -> tuple[_Positions, np.ndarray]:
        ids = self._id_at.take(slots).astype(np.intp)
        return [ids], self.spans[ids]


class _DecoderContextModel:
    """Order-1 or order-2 decoder model whose table grows as new n-grams are decoded.

    An unseen n-gram has the negative position ``~n``, where ``n`` is its insertion point within its row.

    To look up a slot without a binary search, each row's slots are split into as many equal *buckets* as it has
    n-grams. Each bucket has a *guide* entry, the last n-gram that starts in or before it. The target is rarely more
    than two positions before the guide.
    """

    def __init__(self, lower_model: "_DecodingFrequencies | _DecodingMix"):
        self._lower = lower_model
        self.parts = lower_model.parts * _SHARES
        self.counts = np.ones(1, _ENTRY_DTYPE)
        self._endings = np.zeros(1, _ENTRY_DTYPE)
        # An extra sentinel row stays empty and is shared by all contexts not yet in the lower-order table.
        self._variety = np.pad(self.counts, (0, len(lower_model.counts)))

    def renumber(self, position_map: np.ndarray) -> None:
        """Remap references to lower-order n-grams using ``position_map``, which maps old positions to new ones."""
        distinct_counts = np.zeros(len(self._lower.counts) + 1, _ENTRY_DTYPE)
        distinct_counts[position_map] = self._variety[:-1]
        self._variety, self._endings = (
            distinct_counts,
            position_map.astype(_ENTRY_DTYPE)[self._endings],
        )

    def learn(
        self, positions: np.ndarray, rows: np.ndarray, suffixes: np.ndarray
    ) -> np.ndarray:
        """Upsert counts at the positions returned by ``find``. Return a mask of the new table's pre-existing n-grams."""
        np.add.at(self.counts, positions.compress(positions >= 0), _ONE)
        unseen = np.flatnonzero(positions < 0)
        positions = positions[unseen]
        rows = rows[unseen]
        suffixes = suffixes[unseen]
        # Insertion points are monotonic in the n-gram key, so the two arrays stay aligned when sorted separately.
        ngram_keys = np.sort(rows << 32 | suffixes)
        insertion_points = np.sort(_prefix_sums(self._variety)[rows] + ~positions)
        first_indices = run_starts(ngram_keys)
        new_keys = ngram_keys[first_indices]
        new_positions = insertion_points[first_indices] + np.arange(len(first_indices))
        is_existing = np.ones(len(self.counts) + len(new_keys), bool)
        is_existing[new_positions] = False

        def merge_values(old_values: np.ndarray, new_values: np.ndarray) -> np.ndarray:
            values = np.empty(len(is_existing), _ENTRY_DTYPE)
            values[is_existing], values[new_positions] = old_values, new_values.astype(
                _ENTRY_DTYPE
            )
            return values

        self.counts = merge_values(
            self.counts, np.diff(first_indices, append=len(ngram_keys))
        )
        self._endings = merge_values(self._endings, new_keys & _LOW_HALF)
        np.add.at(self._variety, new_keys >> 32, _ONE)
        return is_existing

    def places_of(self, rows: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return the current positions of n-grams that are already in the table."""
        ngram_keys = (
            np.repeat(np.arange(len(self._variety)) << 32, self._variety)
            | self._endings
        )
        return ngram_keys.searchsorted(rows << 32 | suffixes)

    def with_endings(self, positions: np.ndarray) -> _Positions:
        return [
            *self._lower.with_endings(self._endings[positions].astype(np.intp)),
            positions,
        ]

    @property
    def spans(self) -> np.ndarray:
        return self._table["span"].copy()

    def fit(self) -> None:
        """Compute each n-gram's interval and each bucket's guide entry."""
        self._lower.fit()
        table_size = len(self.counts)
        row_offsets = lengths_to_offsets(self._variety)
        cum_counts = _prefix_sums(self.counts)
        row_cum_counts, self._lower_spans = cum_counts[row_offsets], self._lower.spans
        unit, weight = _compute_interpolation_weights(
            np.diff(row_cum_counts), self._variety, self._lower.parts
        )
        # Empty rows share a sentinel bucket at the end of the table.
        row_starts = np.where(self._variety, row_offsets[:-1], table_size)
        scale = self._variety * ((1 << 32) // self.parts)
        self._rows, self._weight = row_starts << 32 | scale, weight.astype(np.uint8)
        self._table, self._marks = np.empty(table_size + 1, _NGRAM_DTYPE), np.empty(
            table_size, np.int64
        )
        self._table[table_size] = 0, 0, 0, 0, table_size - 1

        weight = weight.astype(_SPAN_DTYPE)
        for start_row, end_row in pairwise(
            sorted(
                set(
                    row_offsets.searchsorted(
                        [*range(0, table_size, _CACHED_GRAMS), table_size]
                    )
                )
            )
        ):
            chunk = slice(row_offsets[start_row], row_offsets[end_row])
            rows = np.repeat(
                np.arange(start_row, end_row), self._variety[start_row:end_row]
            )
            table = self._table[chunk]
            suffixes = self._endings[chunk]
            units = unit[rows]
            spans = self._lower_spans[suffixes.astype(np.intp)]
            spans *= weight[rows]
            starts, ends = spans.view(_ENTRY_DTYPE).reshape(-1, 2).T
            slot_offsets = (cum_counts[chunk] - row_cum_counts[rows]) * units
            starts += slot_offsets
            ends += slot_offsets + self.counts[chunk] * units
            self._marks[chunk] = search_keys = _marks(self._rows[rows], starts)
            bucket_counts = np.bincount(
                (search_keys >> 32) - chunk.start, minlength=len(rows)
            )
            bucket_counts[0] += chunk.start - 1
            table["span"], table["ending"], table["guide"] = (
                spans,
                suffixes,
                bucket_counts.cumsum(),
            )

    def find(
        self, contexts: _Positions, slots: np.ndarray
    ) -> tuple[_Positions, np.ndarray]:
        """Return the positions and span of the n-gram whose interval contains each slot in its context."""
        rows = np.maximum(contexts[-1], -1)
        table, packed_rows = self._table, self._rows[rows]
        row_starts = packed_rows >> 32
        candidates = self._last_started(_marks(packed_rows, slots), slots, row_starts)
        spans = table["span"][candidates]
        suffixes = table["ending"][candidates].astype(np.intp)
        ranks = candidates - row_starts

        # Ids unseen in a context fall in the gaps between the seen ones, so back off to the lower-order model.
        unseen = ((ranks < 0) | (slots > table["end"][candidates] - _ONE)).nonzero()[0]
        weight = self._weight[rows[unseen]]
        ranks = np.maximum(ranks[unseen] + 1, 0)
        slot_offsets = (
            spans[unseen] - weight * self._lower_spans[suffixes[unseen]] >> 32
        ) * (ranks > 0)
        lower_contexts = [context[unseen] for context in contexts[:-1]]
        lower_positions, lower_spans = self._lower.find(
            lower_contexts,
            (slots[unseen] - slot_offsets.astype(_ENTRY_DTYPE)) // weight,
        )
        spans[unseen] = slot_offsets * _BOTH_HALVES + weight * lower_spans
        positions = [*self._lower.with_endings(suffixes), candidates]
        for order_positions, backoff_positions in zip(
            positions, [*lower_positions, ~ranks]
        ):
            order_positions[unseen] = backoff_positions
        return positions, spans

    def _last_started(
        self, search_keys: np.ndarray, slots: np.ndarray, row_starts: np.ndarray
    ) -> np.ndarray:
        """Return the position of each row's last n-gram starting at or before the slot, or one before the row if none."""
        starts = self._table["start"]
        positions = self._table["guide"][search_keys >> 32].astype(np.intp)
        positions -= starts[positions] > slots
        pending = ((starts[positions] > slots) & (positions >= row_starts)).nonzero()[0]
        probes = positions[pending] - 1
        slots = slots[pending]
        for _ in range(_STEPS_BACK):
            probes -= starts[probes] > slots
        positions[pending] = probes
        unresolved = pending[starts[probes] > slots]
        positions[unresolved] = (
            self._marks.searchsorted(search_keys[unresolved], "right") - 1
        )
        return positions


def _marks(packed_rows: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Map slots to table-wide search keys whose high half is the bucket. Rows are packed as ``row_start << 32 | scale``."""
    search_keys = packed_rows & _LOW_HALF
    search_keys *= slots
    search_keys += packed_rows & ~_LOW_HALF
    return search_keys


def _unpack_intervals(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack spans into starts and sizes. Handles an end of 2**32, which is possible in order 2 and wraps to 0."""
    starts = spans & _LOW_HALF
    return starts, (spans - (1 << 32) >> 32) + 1 - starts


def _compute_interpolation_weights(
    total_counts: np.ndarray, distinct_counts: np.ndarray, n_lower_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's unit and weight. More distinct successors shift more weight to the lower-order model."""
    pseudocount = _BACKOFF_FACTOR * distinct_counts + 1
    weight = np.minimum(
        _SHARES * pseudocount // (total_counts + pseudocount) + 1, _SHARES
    )
    return (_SHARES - weight) * n_lower_slots // np.maximum(total_counts, 1), weight


def _prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``counts``, followed by the grand total."""
    totals = np.empty(len(counts) + 1, _ENTRY_DTYPE)
    totals[0] = 0
    counts.cumsum(dtype=_ENTRY_DTYPE, out=totals[1:])
    return totals


def _dense_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's dense rank and the index of each distinct key's first occurrence. Overwrites ``keys``."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits <= 64:
        # Sorting keys with their index packed into the low bits is several times faster than ``argsort``.
        keys <<= index_bits
        keys |= np.arange(len(keys), dtype=_ENTRY_DTYPE)
        keys.sort()
        sort_order = (keys & (1 << index_bits) - 1).view(np.int64)
        keys >>= index_bits
    else:
        sort_order = keys.argsort(kind="stable")
        keys = keys.take(sort_order)
    is_new_key = keys[1:] != keys[:-1]
    ranks = np.empty(len(keys), _ENTRY_DTYPE)
    ranks[sort_order] = _prefix_sums(is_new_key)
    return ranks, sort_order.compress(np.append(True, is_new_key))


def compress(ids: np.ndarray, vocabulary: int) -> np.ndarray:
    """Compress ``ids`` into range coder words. Every id must be less than ``vocabulary``."""
    if not 0 < vocabulary <= MAX_VOCABULARY or ids.max(initial=0) >= vocabulary:
        raise ValueError(
            f"ids must lie below a vocabulary size of at most {MAX_VOCABULARY}"
        )
    n_steps, n_lanes = _get_coding_shape(len(ids))
    interleaved = np.zeros(1 + n_steps * n_lanes, TOKEN_ID_DTYPE)
    interleaved[1:].reshape(n_steps, n_lanes)[:] = (
        np.pad(ids, (0, n_steps * n_lanes - len(ids))).reshape(n_lanes, n_steps).T
    )
    model = _EncoderContextModel(
        _EncoderContextModel(
            _EncodingFrequencies(interleaved, vocabulary), interleaved, n_lanes
        ),
        interleaved,
        n_lanes,
    )
    encoder = RangeEncoder(n_lanes, n_steps)
    for phase in _iter_refit_phases(n_steps):
        for spans in model.code(
            slice(1 + phase.start * n_lanes, 1 + phase.stop * n_lanes)
        ).reshape(-1, n_lanes):
            encoder.put(*_unpack_intervals(spans), model.parts)
            encoder.refill()
    return encoder.finish()


def decompress(words: np.ndarray, n_tokens: int, vocabulary: int) -> np.ndarray:
    """Decode ``n_tokens`` ids from the ``words`` produced by ``compress``."""
    n_steps, n_lanes = _get_coding_shape(n_tokens)
    decoded = np.empty((n_steps, n_lanes), TOKEN_ID_DTYPE)
    decoder = RangeDecoder(n_lanes, words)
    unigram_model = _DecodingFrequencies(vocabulary)
    bigram_model = _DecoderContextModel(unigram_model)
    trigram_model = _DecoderContextModel(bigram_model)
    # Table positions in each order: the last step of the previous phase, followed by the steps of the current one.
    history = np.zeros((3, _REFIT_STEPS + 1, n_lanes), np.intp)
    for phase in _iter_refit_phases(n_steps):
        trigram_model.fit()
        for step in range(len(phase)):
            positions, spans = trigram_model.find(
                history[:-1, step],
                decoder.peek(trigram_model.parts).astype(_ENTRY_DTYPE),
            )
            decoder.take(*_unpack_intervals(spans))
            decoder.refill()
            history[0, step + 1], history[1, step + 1], history[2, step + 1] = positions
        ids, bigram_positions, trigram_positions = (
            positions[: len(phase) + 1].ravel() for positions in history
        )
        decoded[phase.start : phase.stop] = ids[n_lanes:].reshape(-1, n_lanes)
        if phase.stop == n_steps:
            break

        np.add.at(unigram_model.counts, ids[n_lanes:], 1)
        position_map = np.flatnonzero(
            bigram_model.learn(
                bigram_positions[n_lanes:], ids[:-n_lanes], ids[n_lanes:]
            )
        )
        unseen = np.flatnonzero(bigram_positions < 0)
        bigram_positions = position_map.take(bigram_positions, mode="clip")
        bigram_positions[unseen] = bigram_model.places_of(
            ids[unseen - n_lanes], ids[unseen]
        )
        trigram_model.renumber(position_map)
        trigram_model.learn(
            trigram_positions[n_lanes:],
            bigram_positions[:-n_lanes],
            bigram_positions[n_lanes:],
        )
        history[:-1, 0] = ids[-n_lanes:], bigram_positions[-n_lanes:]
    return decoded.T.ravel()[:n_tokens]


def _get_coding_shape(n_tokens: int) -> tuple[int, int]:
    """Return the number of steps and lanes used to code ``n_tokens`` ids."""
    n_lanes = min(n_tokens // _IDS_PER_LANE + 1, _MAX_LANES)
    return -(-n_tokens // n_lanes), n_lanes


def _iter_refit_phases(n_steps: int) -> Iterator[range]:
    """Yield the ranges of steps between model refits."""
    start = 0
    while start < n_steps:
        end = min(max(2 * start, 1), start + _REFIT_STEPS, n_steps)
        yield range(start, end)
        start = end
