"""Vectorized range coders that process many independent *lanes* at once, one per array element.

Each lane keeps a 64-bit range and renormalizes by emitting a 32-bit word whenever the range drops below 2**32. Words
from all lanes are interleaved in the order the decoder reads them. Between two calls to ``refill``, the product of the
coded intervals' totals must not exceed 2**32.
"""

import numpy as np

WORD_DTYPE = np.dtype("<u4")

_WORD_BITS = 32
_WORD_VALUES = 1 << _WORD_BITS


class RangeEncoder:
    def __init__(self, n_lanes: int, n_steps: int):
        self._low = np.zeros(n_lanes, np.uint64)
        self._range = np.full(n_lanes, 2**64 - 1, np.uint64)
        self._carry = np.zeros(n_lanes, bool)
        # Buffer words as 64-bit so each can hold a carry until ``finish`` propagates it to the lane's previous word.
        self._words = np.zeros(n_lanes * (n_steps + 2), np.uint64)
        self._before = np.zeros(len(self._words), np.intp)
        self._before[n_lanes : 2 * n_lanes] = np.arange(n_lanes)
        self._last = np.arange(n_lanes, 2 * n_lanes)
        self._used = 2 * n_lanes

    def put(self, start: np.ndarray, size: np.ndarray, total: np.ndarray | int) -> None:
        """Narrow each lane's range to the interval ``[start, start + size)`` out of ``total`` equal slots."""
        slot_width = self._range // total
        offset = slot_width * start
        self._low += offset
        self._carry |= self._low < offset
        self._range = slot_width * size

    def refill(self) -> None:
        lanes = (self._range < _WORD_VALUES).nonzero()[0]
        low = self._low[lanes]
        last_indices = self._last[lanes]
        end = self._used + len(lanes)
        self._words[self._before[last_indices]] = (
            low >> _WORD_BITS | self._carry[lanes].astype(np.uint64) << _WORD_BITS
        )
        self._before[self._used : end] = last_indices
        self._last[lanes], self._used = np.arange(self._used, end), end
        self._carry[lanes] = False
        self._low[lanes] = low << _WORD_BITS
        self._range[lanes] <<= _WORD_BITS

    def finish(self) -> np.ndarray:
        words = self._words[: self._used]
        words[self._before[self._last]] = (
            self._low >> _WORD_BITS | self._carry.astype(np.uint64) << _WORD_BITS
        )
        words[self._last] = self._low % _WORD_VALUES
        overflow_indices = np.flatnonzero(words >= _WORD_VALUES)
        while len(overflow_indices):
            words[overflow_indices] -= _WORD_VALUES
            carry_indices = self._before[overflow_indices]
            words[carry_indices] += 1
            overflow_indices = carry_indices[words[carry_indices] >= _WORD_VALUES]
        return words.astype(WORD_DTYPE)


class RangeDecoder:
    def __init__(self, n_lanes: int, words: np.ndarray):
        self._code = (
            words[:n_lanes].astype(np.uint64) << _WORD_BITS
            | words[n_lanes : 2 * n_lanes]
        )
        self._range = np.full(n_lanes, 2**64 - 1, np.uint64)
        self._unread = words[2 * n_lanes :]

    def peek(self, total: np.ndarray | int) -> np.ndarray:
        """Divide each lane's range into ``total`` slots and return the encoded slot. Must be followed by ``take``."""
        self._range //= total
        return (self._code // self._range).view(np.int64)

    def take(self, start: np.ndarray, size: np.ndarray) -> None:
        """Narrow each lane's range to the interval containing the slot returned by ``peek``."""
        self._code -= self._range * start
        self._range *= size

    def refill(self) -> None:
        lanes = (self._range < _WORD_VALUES).nonzero()[0]
        self._code[lanes] = self._code[lanes] << _WORD_BITS | self._unread[: len(lanes)]
        self._range[lanes] <<= _WORD_BITS
        self._unread = self._unread[len(lanes) :]
