"""Batch tokenization with a cache, so that each distinct word is tokenized only once."""

import functools
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from linetally.llm.support.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL = 100
_SLOT_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Bit flags that classify UTF-8 bytes. No whitespace character starts with a ``_VISIBLE`` byte.
_BLANK, _VISIBLE, _LETTER, _STOP = 1, 2, 4, 8
_BYTE_CLASS_MEMBERS = {
    _BLANK: b" \n",
    _VISIBLE: (string.ascii_letters + string.digits + '("|').encode()
    + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)]),
    _LETTER: string.ascii_letters.encode(),
    _STOP: b'.,;:!?)"#$%&*',
}
_BYTE_CLASS_TABLE = bytes(
    sum(flag for flag, members in _BYTE_CLASS_MEMBERS.items() if byte in members)
    for byte in range(256)
)

_VALIDATION_TEXT = "It's 10 o'clock,  Zoë said.\n\nNew York (1)!"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` but is several times faster.

    Texts are pre-tokenized where a BPE tokenizer that splits on words and punctuation always starts a new token: before
    the whitespace preceding a word, and between a letter and punctuation. Other tokenizer types are rejected.
    """

    def __init__(self, path: str):
        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        tokens = [
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self.vocabulary_size)
        ]
        self._opens_word = np.array([token.startswith("Ġ") for token in tokens])
        self._closes_word = np.array([token.endswith("</w>") for token in tokens])
        self._forget()
        if (
            self.encode(pa.array([_VALIDATION_TEXT]))[0].tolist()
            != self._ids([_VALIDATION_TEXT])[0].tolist()
        ):
            raise ValueError(
                f"{path}: this tokenizer does not treat each word on its own"
            )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        pretokens, text_offsets = _pretokenize(texts)
        dict_encoded = pretokens.dictionary_encode()
        end_ids = np.array([] if end_id is None else [end_id], TOKEN_ID_DTYPE)
        id_lookup = pa.concat_arrays(
            [
                self._look_up(dict_encoded.dictionary),
                to_binary_array(end_ids, np.array([0, len(end_ids)])),
            ]
        )
        data, byte_offsets = flatten_binary_array(
            id_lookup.take(
                np.insert(
                    dict_encoded.indices.to_numpy(),
                    text_offsets[1:],
                    len(id_lookup) - 1,
                )
            )
        )
        return (
            np.frombuffer(data, TOKEN_ID_DTYPE),
            byte_offsets[text_offsets + np.arange(len(text_offsets))]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _forget(self) -> None:
        self._pieces, self._piece_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )
        self._slots = np.empty(0, np.uint32)

    def _look_up(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of distinct pre-tokens as bytes, encoding and caching any misses."""
        if self._pieces.nbytes + self._piece_ids.nbytes > _CACHE_BYTES:
            self._forget()
        # Compare only entries that share a hash slot with a requested pre-token, which skips most of the cache.
        slots = _slots(pretokens)
        slot_mask = np.zeros(1 << _SLOT_BITS, bool)
        slot_mask[slots] = True
        candidates = np.flatnonzero(slot_mask[self._slots])
        input_indices = (
            pc.index_in(self._pieces.take(candidates), value_set=pretokens)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pretokens), -1)
        cache_indices[input_indices[hits]] = candidates[hits]

        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(pretokens.take(misses), r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        words = pretokens.take(misses[is_word])
        non_words = pretokens.take(misses[~is_word])
        misses = np.concatenate([misses[is_word], misses[~is_word]])
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_ids = [self._encode_words(words), self._encode_each(non_words)]
        self._pieces, self._slots = pa.concat_arrays(
            [self._pieces, words, non_words]
        ), np.append(self._slots, slots[misses])
        self._piece_ids = pa.concat_arrays(
            [self._piece_ids, *[ids.cast(pa.binary()) for ids in new_ids]]
        )
        return self._piece_ids.take(cache_indices).cast(pa.large_binary())

    def _encode_each(self, pretokens: pa.Array) -> pa.Array:
        return to_binary_array(*self._ids(pretokens.to_pylist()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words as concatenated text, which is twice as fast, then split on word-start or word-end tokens."""
        data, word_offsets = flatten_binary_array(words)
        chunks = to_binary_array(
            np.frombuffer(data, np.uint8),
            np.append(word_offsets[:-1:_WORDS_PER_CALL], word_offsets[-1]),
        )
        ids, _ = self._ids(chunks.view(pa.large_string()).to_pylist())
        token_offsets = np.flatnonzero(
            np.append(self._opens_word[ids], True)
            | np.append(True, self._closes_word[ids])
        )
        return (
            to_binary_array(ids, token_offsets)
            if len(token_offsets) == len(word_offsets)
            else self._encode_each(words)
        )

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), TOKEN_ID_DTYPE
        ), lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))


@functools.lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """Return the per-worker encoder, whose word cache is reused across tasks."""
    return TextEncoder(path)


def _slots(pretokens: pa.Array) -> np.ndarray:
    """Compute each pre-token's hash slot from its first and last eight bytes."""
    data, offsets = flatten_binary_array(pretokens)
    byte_windows = np.ndarray(
        len(data) + 1, "<u8", data.to_pybytes() + bytes(8), strides=1
    )
    read_lengths = np.minimum(np.diff(offsets), 8)
    # Shift out the bytes that belong to the next pre-token.
    excess_bits = (64 - 8 * read_lengths).astype(np.uint64)
    prefixes = byte_windows[offsets[:-1]] << excess_bits
    suffixes = byte_windows[offsets[1:] - read_lengths] << excess_bits
    return (
        (prefixes * _HASH_MULTIPLIER + suffixes) * _HASH_MULTIPLIER >> 64 - _SLOT_BITS
    ).astype(np.uint32)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pre-tokens and return it with per-text offsets."""
    data, text_offsets = flatten_binary_array(texts)
    byte_classes = np.frombuffer(
        data.to_pybytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    # Shifting the next byte's flags by one bit aligns ``_VISIBLE`` with ``_BLANK`` and ``_STOP`` with ``_LETTER``.
    pair_flags = byte_classes[:-1] & byte_classes[1:] >> 1
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[:-2] = pair_flags & _BLANK != 0
    is_boundary[1:-1] |= pair_flags & _LETTER != 0
    is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    pretokens = (
        to_binary_array(np.frombuffer(data, np.uint8), split_offsets)
        .view(pa.large_string())
        .cast(pa.string())
    )
    return pretokens, np.searchsorted(split_offsets, text_offsets)
