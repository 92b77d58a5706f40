"""Rising number sequences in little more memory than their entropy, searched without unpacking them."""

from __future__ import annotations

import mmap

import numpy as np


def mapped(values: np.ndarray) -> np.ndarray:
    """A copy of ``values`` in a memory map of its own, which the system gets back as soon as nothing refers to it."""
    if not values.nbytes:
        return values
    area = np.frombuffer(mmap.mmap(-1, values.nbytes), values.dtype)
    area[:] = values
    return area


class EliasFano:
    """A non-decreasing sequence of integers below ``universe``.

    The low bits of each value are stored as they are, the high bits as gaps in unary: the i-th set bit stands at
    the value's high part plus i.
    """

    def __init__(self, values: np.ndarray, universe: int):
        self.length = len(values)
        self.shift = max(0, (max(universe, 1) // max(self.length, 1)).bit_length() - 1)
        values = values.astype(np.uint64)
        kind = next(k for k, bits in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 64)) if self.shift <= bits)
        self.low = mapped((values & np.uint64((1 << self.shift) - 1)).astype(kind))
        self.buckets = (max(universe, 1) - 1 >> self.shift) + 1
        bits = np.zeros(-(-(self.length + self.buckets + 1) // 64) * 64, bool)
        bits[(values >> np.uint64(self.shift)).astype(np.int64) + np.arange(self.length)] = True
        self.high = mapped(np.packbits(bits, bitorder="little").view(np.uint64))
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])
        self.ones, self.zeros = ones, 64 * np.arange(len(ones)) - ones

    def _select(self, counts: np.ndarray, k: np.ndarray, ones: bool) -> np.ndarray:
        """Position of the k-th set (or clear) bit, counted from 0."""
        word = np.searchsorted(counts, k, "right") - 1
        found = self.high[word] if ones else ~self.high[word]
        rest, place = k - counts[word], np.zeros(len(k), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(found & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = rest >= below
            rest = np.where(beyond, rest - below, rest)
            place += np.where(beyond, width, 0)
            found = np.where(beyond, found >> np.uint64(width), found)
        return 64 * word + place

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        high = (self._select(self.ones, index, True) - index).astype(np.uint64)
        return high << np.uint64(self.shift) | self.low[index].astype(np.uint64)

    def _before(self, bucket: np.ndarray) -> np.ndarray:
        """How many values have a high part below ``bucket``."""
        return np.where(bucket > 0, self._select(self.zeros, np.maximum(bucket - 1, 0), False) + 1 - bucket, 0)

    def find(self, values: np.ndarray, first: np.ndarray | int = 0, last: np.ndarray | int | None = None) -> np.ndarray:
        """Index of each value within ``[first, last)``, or -1: the successor is searched among those of the same high part."""
        if not self.length:
            return np.full(len(values), -1)
        bucket = (values >> np.uint64(self.shift)).astype(np.int64)
        low = (values & np.uint64((1 << self.shift) - 1)).astype(self.low.dtype)
        start = np.maximum(self._before(bucket), first)
        end = np.minimum(self._before(bucket + 1), self.length if last is None else last)
        left, right = start, np.maximum(end, start)
        while (open_ := left < right).any():
            middle = (left + right) >> 1
            smaller = open_ & (self.low[np.minimum(middle, self.length - 1)] < low)
            left, right = np.where(smaller, middle + 1, left), np.where(open_ & ~smaller, middle, right)
        return np.where((left < end) & (self.low[np.minimum(left, self.length - 1)] == low), left, -1)
