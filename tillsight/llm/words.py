"""Words and shingles of many texts at once, as numpy arrays.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
Texts are handled in slices of half a megabyte, so memory does not depend on
the size of an Arrow batch; a single longer text forms its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 1 << 64, 256, dtype=np.uint64)
_LOWERED_VALUES = _BYTE_VALUES.copy()
_LOWERED_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
for _values in (_BYTE_VALUES, _LOWERED_VALUES):
    _values[_IS_SPACE] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; equal inputs give equal outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values, in order (for integers much faster than np.unique)."""
    x = np.sort(x)
    fresh = np.ones(len(x), dtype=bool)
    fresh[1:] = x[1:] != x[:-1]
    return x[fresh]


_power_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64 (kept and grown as needed)."""
    have = _power_tables.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        have[0] = 1
        _power_tables[base] = have = np.multiply.accumulate(have)
    return have[:n]


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring 64-bit values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[width:] - sums[:n]) * _powers(_INVERSE, n))


@dataclass
class Words:
    """The words of one slice of texts."""

    first: int               # position of the slice's first text
    data: bytes              # the texts, each followed by a line feed
    start: np.ndarray        # byte offsets of words in data
    end: np.ndarray
    hash: np.ndarray         # 64-bit hash of each word
    offsets: np.ndarray      # text i owns words offsets[i] to offsets[i + 1]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_index(self) -> np.ndarray:
        """For each word, its text's position in the slice."""
        return np.repeat(np.arange(len(self)), self.counts())

    def windows(self, width: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``width`` words within one text."""
        rolled = rolling(self.hash if hashes is None else hashes, width)
        left = np.repeat(self.offsets[1:], self.counts())[:len(rolled)] - np.arange(len(rolled))
        inside = np.flatnonzero(left >= width)
        return inside, rolled[inside]


def each_text(column: pa.Array) -> Iterator[str]:
    """The texts of an Arrow column, a few at a time in Python; null is empty."""
    for low in range(0, len(column), 100):
        for text in column.slice(low, 100).to_pylist():
            yield text or ""
    pa.default_memory_pool().release_unused()


def slices(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Split texts into words, slice by slice; null counts as empty.

    lower: hash words as if A to Z were a to z.
    """
    batch: list[bytes] = []
    first = size = 0
    for i, text in enumerate(each_text(column)):
        raw = text.encode("utf-8", "surrogatepass")
        if batch and size + len(raw) > SLICE_BYTES:
            yield _split(batch, first, lower)
            batch, first, size = [], i, 0
        batch.append(raw)
        size += len(raw) + 1
    if batch:
        yield _split(batch, first, lower)


def _split(batch: list[bytes], first: int, lower: bool) -> Words:
    data = b"\n".join(batch) + b"\n"
    codes = np.frombuffer(data, dtype=np.uint8)
    space = _IS_SPACE[codes]
    before = np.empty_like(space)
    before[0] = True
    before[1:] = space[:-1]
    start = np.flatnonzero(~space & before)
    end = np.flatnonzero(space & ~before)
    values = (_LOWERED_VALUES if lower else _BYTE_VALUES)[codes]
    values *= _powers(_BASE, len(codes))
    sums = np.cumsum(values)
    if len(start):
        ahead = np.where(start > 0, sums[start - 1], np.uint64(0))
        hashes = mix((sums[end - 1] - ahead) * _powers(_INVERSE, len(codes))[start])
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    ends = np.cumsum([len(x) + 1 for x in batch])
    offsets = np.concatenate([[0], np.searchsorted(start, ends)])
    return Words(first, data, start, end, hashes, offsets)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``width`` words of each text, and each text's offsets in them.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    at, hashes = words.windows(width)
    text = np.searchsorted(words.offsets, at, side="right") - 1
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        # the number of words is part of the hash, so "a" never equals "a b"
        whole = [int(mix(rolling(words.hash[words.offsets[i]:words.offsets[i + 1]], int(counts[i])) + np.uint64(counts[i]))[0])
                 for i in short]
        text = np.concatenate([text, short])
        hashes = np.concatenate([hashes, np.array(whole, dtype=np.uint64)])
        order = np.argsort(text, kind="stable")
        text, hashes = text[order], hashes[order]
    ends = np.searchsorted(text, np.arange(len(words) + 1))
    for low, high in zip(ends[:-1], ends[1:], strict=True):
        hashes[low:high].sort()
    fresh = np.ones(len(text), dtype=bool)
    fresh[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    text, hashes = text[fresh], hashes[fresh]
    return hashes, np.searchsorted(text, np.arange(len(words) + 1))
