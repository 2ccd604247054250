"""Whole-batch word hashing with numpy: words are the runs between ASCII white space.

Hashes are 64 bits wide and depend on the bytes of the word alone, so they agree between
executors, runs and Python versions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed together up to this many bytes, which bounds the scratch arrays of a task.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# White space, and also every ASCII character that is neither letter nor digit.
SPACE_ONLY = _SPACE
MARKS_TOO = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them may serve as a sort or shard key."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, np.uint64(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if base not in _POWERS or len(_POWERS[base]) < n:
        made = powers(base, max(n, CHUNK_BYTES + 1))
        if n > CHUNK_BYTES + 1:
            return made
        _POWERS[base] = made
    return _POWERS[base][:n]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its n + 1 offsets; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def row_chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each, or of one longer row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = last


@dataclass
class Words:
    """Words of the rows ``first`` .. of a batch: hashes, byte positions and each row's word range."""

    first: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def batch_words(column: pa.Array, lower: bool = False, between: np.ndarray = SPACE_ONLY) -> Iterator[Words]:
    """Hash every word of a text column, a bounded number of bytes at a time.

    ``between`` says for each byte value whether it separates words.

    ``starts`` and ``ends`` count from the beginning of the row's text; ``lower`` folds A-Z.
    """
    data, offsets = text_buffers(column)
    for first, last in row_chunks(offsets):
        base, edges = offsets[first], offsets[first : last + 1] - offsets[first]
        raw = data[base : base + edges[-1]]
        if lower:
            raw = _LOWER[raw]
        inside = ~between[raw]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = edges[:-1][edges[:-1] < len(raw)]
        begins[cuts] = inside[cuts]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        tails = edges[1:][edges[1:] > edges[:-1]] - 1
        stops[tails] = inside[tails]
        s, e = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(raw)), out=total[1:])
        h = mix((total[e] - total[s]) * _powers(_INVERSE, len(raw) + 1)[s])
        bounds = np.searchsorted(s, edges)
        row = np.repeat(edges[:-1], np.diff(bounds))
        yield Words(first, h, s - row, e - row, bounds)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words; empty when there are fewer words."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    m = len(hashes) - n + 1
    h = np.zeros(m, np.uint64)
    for i in range(n):
        h = h * np.uint64(_BASE) + hashes[i : i + m]
    return mix(h)
