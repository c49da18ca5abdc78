"""Texts of an Arrow batch as numpy bytes, cut into words without a Python loop.

Every operator that reads whole texts works on slices of about two megabytes, so
a task's memory does not grow with the batch.  Words are runs of bytes other than
the six ASCII white-space characters; null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Lower-cases A to Z only, as bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class TextSlice(NamedTuple):
    """Texts ``first`` to ``last`` (exclusive) of a batch; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word k is data[start[k]:end[k]]; text i holds words bounds[i] to bounds[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of ``column`` in slices of at most ``limit`` bytes, or of one longer text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield TextSlice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of each text; a word never runs over the end of its text."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that their top bits are as good as random."""
    keys = keys ^ (keys >> np.uint64(32))
    keys *= np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(29))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal bytes wherever they stand.

    Differences of one running polynomial sum give every span's hash in a few
    array operations.  Two different words of a corpus of a billion distinct words
    share a hash with a chance of a few percent.
    """
    if len(_powers[0]) <= len(data):
        for k, factor in enumerate((_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(max(len(data), SLICE_BYTES) + 1, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    total = np.zeros(len(data) + 1, np.uint64)
    part = data.astype(np.uint64)
    part += np.uint64(1)
    part *= _powers[0][:len(data)]
    np.cumsum(part, out=total[1:])
    return mixed((total[end] - total[start]) * _powers[1][start])


class HashIndex:
    """Numbers by 64-bit key; finds and adds whole arrays of keys at a time."""

    def __init__(self, bits: int = 16):
        self.bits, self.count = bits, 0
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.full(1 << bits, -1, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, or -1."""
        slot, last = self._slots(keys), len(self.keys) - 1
        value = self.values[slot]
        left = np.flatnonzero((self.keys[slot] != keys) & (value >= 0))
        while len(left):
            slot[left] = (slot[left] + 1) & last
            at = slot[left]
            value[left] = self.values[at]
            left = left[(self.keys[at] != keys[left]) & (self.values[at] >= 0)]
        return value

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys that are distinct and not yet here."""
        if 2 * (self.count + len(keys)) > len(self.keys):
            held = self.values >= 0
            old = self.keys[held], self.values[held]
            self.__init__(int(2 * (self.count + len(keys))).bit_length())
            self.add(*old)
        slot, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            at = slot[left]
            free = self.values[at] < 0
            self.keys[at[free]] = keys[left[free]]
            self.values[at[free]] = values[left[free]]
            left = left[~free | (self.keys[at] != keys[left])]
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)
        self.count += len(keys)


class WordTable:
    """Numbers the distinct words a worker meets, so that each is looked at once.

    Subclasses keep what they make of a word: ``learn`` gets the spans of the new
    words, in the order of their numbers.  A full table starts afresh, which costs time but
    changes no result.
    """

    LIMIT = 1 << 20

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.index, self.size = HashIndex(), 0

    def learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        raise NotImplementedError

    def numbers(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Each word's number."""
        keys = hash_spans(data, start, end)
        found = self.index.find(keys)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            if self.size and self.size + len(new) > self.LIMIT:
                self.forget()
                return self.numbers(data, start, end)
            spans = missing[first]
            self.learn(data, start[spans], end[spans])
            self.index.add(new, np.arange(self.size, self.size + len(new), dtype=np.int32))
            found[missing] = self.size + back
            self.size += len(new)
        return found


def ragged_positions(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for length[0] positions, then the same for the next run."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of values[bounds[i]:bounds[i + 1]] for each i."""
    total = np.zeros(len(values) + 1, np.result_type(values.dtype, np.int64) if values.dtype.kind in "iub" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def row_sums(at: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """A table of ``size`` rows holding the sum of ``rows`` at each number in ``at``."""
    order, total = np.argsort(at, kind="stable"), np.zeros((size, rows.shape[1]), np.float32)
    first = np.flatnonzero(np.diff(at[order], prepend=-1))
    total[at[order][first]] = np.add.reduceat(rows[order], first, axis=0)
    return total
