"""Split batches of texts into words and compute 64-bit word and n-gram hashes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linetally.llm.support.arrays import to_binary_array, flatten_binary_array, ranges

# Tables for ``bytes.translate``, applied before splitting on ASCII whitespace. Both lowercase A-Z.
# The second also treats every non-alphanumeric ASCII character as a delimiter.
LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWERCASE_TABLE
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """A flat array of word hashes for a batch of texts, with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def window_counts(self, size: int) -> np.ndarray:
        """Return the number of sliding windows of ``size`` words in each text."""
        return np.maximum(self.lengths - size + 1, 0)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start positions of all windows of ``size`` words that do not cross a text boundary."""
        return ranges(self.bounds[:-1], self.window_counts(size))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1


def split_words(texts: pa.Array, translation_table: bytes | None = None) -> HashedWords:
    data, byte_offsets = flatten_binary_array(texts)
    translated = to_binary_array(
        np.frombuffer(data.to_pybytes().translate(translation_table), np.uint8),
        byte_offsets,
    )
    word_lists = pc.ascii_split_whitespace(translated.view(pa.large_string()))
    words = word_lists.flatten().dictionary_encode()
    distinct_words = words.dictionary.view(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    # Drop the empty strings produced by leading or trailing whitespace.
    codes = words.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero(codes == words.dictionary.index("").as_py())
    return HashedWords(
        hashes[np.delete(codes, empty_indices)],
        offsets - np.searchsorted(empty_indices, offsets),
    )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` words, ignoring text boundaries."""
    count = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + count]
    return ngram_hashes
