"""Words of a text column as numpy arrays, read straight from the UTF-8 bytes of an Arrow batch.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Every function covers whole texts; a null text has no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes hashed at a time, so that the working arrays stay in the processor's cache.
BLOCK = 1 << 18
#: Spans from this length on get a cryptographic hash: sums of powers modulo 2**64 are equal for some well-known
#: long texts, such as Thue-Morse strings of 1,024 letters.
LONG = 256


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, extended as longer inputs come."""

    def __init__(self, base: int):
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (
                np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, b), dtype=np.uint64)])
                for b in (self.base, self.inverse)
            )
        return self.up[:n], self.down[:n]


BYTES = Powers(0x9E3779B97F4A7C15)
WORDS = Powers(0xD6E8FEB86659FD93)
WORDS_AGAIN = Powers(0xA0761D6478BD642F)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (xor-shift and multiply)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text each; a longer text is a part of its own."""
    bounds, _ = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text begins and ends, and the bytes of all texts one after the other."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(1, np.int64), np.empty(0, np.uint8)
    _, places, data = texts.buffers()
    bounds = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return bounds - bounds[0], data[bounds[0] : bounds[-1]]


@dataclass
class Words:
    """Words of several texts in order; ``start`` and ``end`` are places in ``data``."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    count: np.ndarray
    hash: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.count)), self.count)


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of every text with a 64-bit hash each; ``lower`` folds A-Z first."""
    bounds, data = text_bytes(texts)
    if lower:
        data = LOWER[data]
    solid = ~SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    count = np.diff(np.searchsorted(start, bounds))
    return Words(data, bounds, start, end, count, span_hashes(data, start, end))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are in order and do not overlap."""
    out, i = np.empty(len(start), np.uint64), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK, "right")))
        at, n = start[i], int(end[j - 1] - start[i])
        up, down = BYTES.upto(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data[at : at + n].astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
        out[i:j] = (sums[end[i:j] - at] - sums[start[i:j] - at]) * down[start[i:j] - at]
        i = j
    out = mix(out)
    for i in np.flatnonzero(end - start >= LONG):
        out[i] = int.from_bytes(hashlib.blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest())
    return out


def windows(values: np.ndarray, width: int, powers: Powers = WORDS) -> np.ndarray:
    """A hash of each run of ``width`` values that follow one another, by the place of its first."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[: len(values) - width + 1])
