"""Tests for the token ID compression model, using synthetic sequences."""

import sys
import tracemalloc
import zlib

import numpy as np
import pytest

from linetally.llm.support.tokens import TOKEN_ID_DTYPE
from linetally.llm.token_files import model
from linetally.llm.token_files.model import MAX_VOCABULARY, compress, decompress


def bits_per_id(ids, vocab_size):
    compressed = compress(ids.astype(TOKEN_ID_DTYPE), vocab_size)
    assert np.array_equal(decompress(compressed, len(ids), vocab_size), ids)
    return 8 * compressed.nbytes / len(ids)


def test_learns_bigrams_with_uniform_token_frequencies():
    cycle = np.random.default_rng(0).permutation(4096)
    assert bits_per_id(np.tile(cycle, 100), 4096) < 2


def test_learns_trigrams_across_thousands_of_contexts():
    # Each ID has about 40 successors, but each bigram averages just over one.
    cycle = np.random.default_rng(0).integers(0, 200, 8009)
    assert bits_per_id(np.tile(cycle, 60), 200) < 3


def test_learns_pattern_after_constant_prefix():
    # The first third of each 1,000-ID block is constant.
    block = np.concatenate([np.zeros(330, int), 1 + np.arange(670) % 50])
    assert bits_per_id(np.tile(block, 100)[:-1], 64) < 2


@pytest.mark.parametrize("vocabulary", [1, 2, 50_000, MAX_VOCABULARY])
@pytest.mark.parametrize("count", [0, 1, 3, 2500])
def test_min_and_max_token_ids_round_trip(vocabulary, count):
    ids = (
        np.random.default_rng(0)
        .integers(-vocabulary, 2 * vocabulary, count)
        .clip(0, vocabulary - 1)
        .astype(TOKEN_ID_DTYPE)
    )
    assert np.array_equal(decompress(compress(ids, vocabulary), count, vocabulary), ids)


@pytest.mark.parametrize(
    ("vocabulary", "checksum"),
    [
        (1, 3128675780),
        (300, 3828657729),
        (50257, 2703143026),
        (MAX_VOCABULARY, 2295076595),
    ],
)
def test_compressed_format_is_backward_compatible(vocabulary, checksum):
    positions = np.arange(30_001)
    ids = (positions**3 % 1_000_003 % vocabulary >> positions % 7 * 3).astype(
        TOKEN_ID_DTYPE
    )
    compressed = compress(ids, vocabulary)
    assert zlib.crc32(compressed) == checksum
    assert np.array_equal(decompress(compressed, len(ids), vocabulary), ids)


def test_decode_call_count_does_not_scale_with_successor_count():
    def count_decode_c_calls(num_successors):
        ids = np.zeros(40_000, TOKEN_ID_DTYPE)
        ids[::2] = np.random.default_rng(0).integers(0, num_successors, len(ids) // 2)
        compressed = compress(ids, 50_000)
        events = []
        original_profiler = sys.getprofile()
        sys.setprofile(lambda frame, event, arg: events.append(event))
        try:
            decoded = decompress(compressed, len(ids), 50_000)
        finally:
            sys.setprofile(original_profiler)
        assert np.array_equal(decoded, ids)
        return events.count("c_call")

    assert count_decode_c_calls(50_000) < 1.1 * count_decode_c_calls(2)


def test_compression_peak_memory_per_token_is_bounded():
    ids = np.random.default_rng(0).integers(0, 30, 500_000).astype(TOKEN_ID_DTYPE)
    tracemalloc.start()
    try:
        compress(ids, 30)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 48 * len(ids)


@pytest.mark.parametrize("bits", [20, 61, 62, 64])
def test_dense_rank_with_and_without_bit_packed_positions(bits):
    max_value = 2**bits - 1
    ranks, first_indices = model._dense_rank(
        np.array([max_value, 5, max_value, 0, 5], np.uint64)
    )
    assert (ranks.tolist(), first_indices.tolist()) == ([2, 1, 2, 0, 1], [3, 1, 0])
