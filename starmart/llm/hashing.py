"""Hashes of byte spans, and a hash table over them, in whole arrays.

Texts arrive as Arrow batches, whose string columns already are one byte buffer
with offsets. Everything here works on such buffers, so no Python object is made
for a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
#: A random 64-bit value for each byte, and the odd multiplier between neighbouring bytes.
BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, np.uint64)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_powers = np.ones(1, np.uint64)


def powers(count: int) -> np.ndarray:
    """The first ``count`` powers of the multiplier, modulo 2**64."""
    global _powers
    while len(_powers) < count:
        _powers = np.concatenate([_powers, _powers * (_powers[-1:] * MULTIPLIER)])
    return _powers[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; spans are in order, do not overlap and are not empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    ends = np.cumsum(lengths)
    if ends[-1] > 1 << 20 and len(starts) > 1:  # in parts, to keep the work arrays small
        cut = min(max(1, int(np.searchsorted(ends, ends[-1] // 2))), len(starts) - 1)
        return np.concatenate([span_hashes(data, starts[:cut], lengths[:cut]), span_hashes(data, starts[cut:], lengths[cut:])])
    within = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
    values = BYTE_VALUES[data[within + np.repeat(starts, lengths)]] * powers(int(lengths.max()))[within]
    return mix(np.add.reduceat(values, ends - lengths) + lengths.astype(np.uint64))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts (with the end as last entry). Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(offsets: np.ndarray, most: int = 1 << 19):
    """Ranges of rows of about ``most`` bytes each, so that work arrays stay small; a longer row is alone."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


class HashIndex:
    """Numbers distinct 64-bit hashes from 0 in the order they are added."""

    def __init__(self, bits: int = 16):
        self.bits = bits
        self.keys = np.zeros(1 << bits, np.uint64)
        self.numbers = np.full(1 << bits, -1, np.int64)
        self.size = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 if it is unknown."""
        slots = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        found = self.numbers[slots]
        open_ = np.flatnonzero((found >= 0) & (self.keys[slots] != hashes))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            at = slots[open_]
            found[open_] = self.numbers[at]
            open_ = open_[(found[open_] >= 0) & (self.keys[at] != hashes[open_])]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Number new, distinct hashes."""
        while 2 * (self.size + len(hashes)) > len(self.keys):
            known = self.numbers >= 0
            keys, numbers = self.keys[known], self.numbers[known]
            self.bits += 1
            self.keys = np.zeros(1 << self.bits, np.uint64)
            self.numbers = np.full(1 << self.bits, -1, np.int64)
            self._put(keys, numbers)
        self._put(hashes, np.arange(self.size, self.size + len(hashes)))
        self.size += len(hashes)

    def _put(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        slots = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(hashes):
            free = np.flatnonzero(self.numbers[slots] < 0)
            self.numbers[slots[free]] = numbers[free]
            won = self.numbers[slots] == numbers
            self.keys[slots[won]] = hashes[won]
            hashes, numbers, slots = hashes[~won], numbers[~won], (slots[~won] + 1) & (len(self.keys) - 1)
