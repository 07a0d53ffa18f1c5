"""Words of many texts at once, as numpy arrays over an Arrow string column.

Inside a task, an Arrow string column is one byte buffer with offsets.  Words
are found and hashed over the whole buffer, so no Python object is made per
word.  A word is a run of bytes other than the ASCII white space (0x20 and
0x09-0x0D); A-Z count as a-z.  Texts are cut into slices of whole documents of
about ``SLICE_BYTES``, which bounds the memory of the arrays; a longer document
is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_KEY = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_POWERS = np.ones(1, np.uint64)


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd 64-bit constant."""
    global _POWERS
    if n > len(_POWERS):
        steps = np.full(2 * n, 0xD6E8FEB86659FD93, np.uint64)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS[:n]


class TextSlice(NamedTuple):
    """Whole documents ``first`` to ``last - 1`` of a batch."""

    first: int
    last: int
    data: np.ndarray  # their bytes
    offsets: np.ndarray  # where each document starts in ``data``, and the end


class Words(NamedTuple):
    doc: np.ndarray  # number of the document within the slice
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray  # 64-bit hash of the lower-cased word
    bounds: np.ndarray  # words of document i are bounds[i]:bounds[i + 1]


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole documents; null counts as empty."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        _, offsets, data = chunk.buffers()
        if not len(chunk):
            continue
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(chunk):
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), len(chunk))
            yield TextSlice(first, last, data[offsets[first]:offsets[last]],
                            offsets[first:last + 1] - offsets[first])
            first = last


def words_of(part: TextSlice, lower: bool = True, separators: np.ndarray = _SPACE) -> Words:
    """Find and hash the words of a slice; ``separators`` marks the bytes between words."""
    data, offsets = part.data, part.offsets
    n = len(data)
    inside = ~separators[data]
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    length = end - start
    key = np.zeros(0, np.uint64)
    if len(start):
        low = _LOWER[data[inside]] if lower else data[inside]
        first = np.cumsum(length) - length
        at = np.arange(len(low)) - np.repeat(first, length)
        key = mix(np.add.reduceat(_BYTE_KEY[low] * _powers(int(length.max()))[at], first)
                  + length.astype(np.uint64))
    bounds = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Words(doc, start, end, key, bounds)


def runs(key: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word keys."""
    n = len(key) - size + 1
    total = np.zeros(max(n, 0), np.uint64)
    for i in range(size if n > 0 else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + key[i:i + n]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingles(words: Words, size: int = 5) -> Iterator[np.ndarray]:
    """For each document of a slice, the sorted distinct hashes of its word runs.

    A document with fewer words has one shingle, its whole sequence; one
    without words has none.
    """
    all_runs = runs(words.key, size)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        yield distinct(all_runs[a:b - size + 1]) if b - a >= size else runs(words.key[a:b], b - a)[:b - a]
