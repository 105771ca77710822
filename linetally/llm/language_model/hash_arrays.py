"""A read-only lookup table from 64-bit hashes to numeric rows, stored as sorted arrays in memory-mapped files.

Each file stores one hash range as a single Arrow record of four arrays. ``keys`` lists the hashes in ascending order,
and ``directory`` holds the start offset of each bucket in the range, so a lookup scans only a few keys. Because the
bucket encodes a hash's high bits, keys may be truncated to the low 32 bits, at a false positive rate of about one per
billion lookups. Few value rows are distinct, so they are dictionary-encoded: ``codes`` indexes into ``figures``.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linetally.llm.support import files
from linetally.llm.support.arrays import lengths_to_offsets, group_indices_by_label
from linetally.llm.support.parcels import assign_shards

_KEYS_PER_BUCKET = 4


class _ShardArrays(NamedTuple):
    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    figures: np.ndarray


class HashArrays:
    """A sharded lookup table. ``filenames`` maps non-empty shards to files, which are memory-mapped on first use."""

    def __init__(
        self, folder: str, shards: int, filenames: Mapping[int, str], width: int
    ):
        self._folder = folder
        self._shards = shards
        self._names = filenames
        self._width = width
        self._mapped: dict[int, _ShardArrays] = {}

    def __reduce__(self):
        return HashArrays, (self._folder, self._shards, self._names, self._width)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of values for each hash, or zeros if the hash is missing."""
        values = np.zeros((len(hashes), self._width))
        for shard, query_indices in group_indices_by_label(
            assign_shards(hashes, self._shards)
        ):
            if shard in self._names:
                arrays = self._map(shard)
                hits, key_indices = _lookup_hashes(
                    arrays, hashes[query_indices], self._shards
                )
                values[query_indices[hits]] = arrays.figures.reshape(
                    -1, self._width
                ).take(arrays.codes[key_indices], axis=0)
        return values

    def _map(self, shard: int) -> _ShardArrays:
        if shard not in self._mapped:
            record = pa.ipc.open_file(
                files.memory_map_file(self._folder, self._names[shard])
            ).get_batch(0)
            self._mapped[shard] = _ShardArrays(
                *[column.values.to_numpy() for column in record.columns]
            )
        return self._mapped[shard]


def write_shard(
    folder: str,
    filename: str,
    shards: int,
    hashes: np.ndarray,
    values: np.ndarray,
    key_type: type,
) -> None:
    """Write one shard's ``hashes``, which must be sorted in ascending order, and their rows of ``values``."""
    num_buckets = len(hashes) // _KEYS_PER_BUCKET + 1
    rows = pa.Array.from_buffers(
        pa.binary(values[0].nbytes), len(values), [None, pa.py_buffer(values)]
    )
    encoded = rows.dictionary_encode()
    arrays = _ShardArrays(
        directory=lengths_to_offsets(
            np.bincount(
                _get_bucket_indices(hashes, shards, num_buckets), minlength=num_buckets
            )
        ).astype(np.uint32),
        keys=hashes.astype(key_type),
        codes=encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        ),
        figures=np.frombuffer(
            encoded.dictionary.buffers()[1],
            values.dtype,
            len(encoded.dictionary) * values.shape[1],
        ),
    )
    record = pa.record_batch(
        [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays],
        arrays._fields,
    )
    with files.create_file(folder, filename) as file, pa.ipc.new_file(
        file, record.schema
    ) as writer:
        writer.write_batch(record)


def _get_bucket_indices(
    hashes: np.ndarray, shards: int, num_buckets: int
) -> np.ndarray:
    return (((hashes >> 32) * shards & 0xFFFFFFFF) * num_buckets >> 32).view(np.int64)


def _lookup_hashes(
    arrays: _ShardArrays, hashes: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``hashes`` and in ``arrays.keys``, using one vectorized bucket scan."""
    buckets = _get_bucket_indices(hashes, shards, len(arrays.directory) - 1)
    keys = hashes.astype(arrays.keys.dtype)
    starts = arrays.directory[buckets].astype(np.int64)
    lengths = arrays.directory[buckets + 1] - starts
    query_indices = np.repeat(np.arange(len(hashes)), lengths)
    key_indices = (
        np.arange(len(query_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[query_indices]
    )
    hits = np.flatnonzero(arrays.keys[key_indices] == keys[query_indices])
    return query_indices[hits], key_indices[hits]
