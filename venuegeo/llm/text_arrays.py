"""Whole batches of texts as flat numpy arrays: bytes, words, hashes, shingles.

The functions take the buffers of an Arrow string column and work on all texts of a
slice at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(7)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse, modulo 2**64."""
    if len(_POWERS[kind]) < n:
        table = np.full(max(n, 1 << 20), _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        table[0] = 1
        _POWERS[kind] = np.cumprod(table)
    return _POWERS[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; no two values meet."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class PrefixHashes:
    """Polynomial hashes of any strings of ``data``, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _powers("up", len(data)), out=self.sums[1:])
        self.down = _powers("down", len(data) + 1)

    def of(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the strings at ``starts``, each of its ``length``."""
        return mix((self.sums[starts + length] - self.sums[starts]) * self.down[starts])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets of each (null: empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Batches cut so that their texts hold about ``limit`` bytes each; a longer
    text comes alone."""
    for batch in batches:
        _, offsets = text_buffers(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and how many words come before each text.

    Words are runs of bytes other than ASCII white space; they end with their text."""
    inside = _WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, A-Z taken as a-z."""
    return PrefixHashes(_LOWER[data]).of(starts, ends - starts)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's windows of ``width`` words.

    A text with fewer words has its whole sequence as its only shingle; a text
    without words has none."""
    codes = mix(np.arange(1, width + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    n = len(words) - width + 1
    if n > 0:
        windows = words[:n] * codes[0]
        for k in range(1, width):
            windows += words[k:n + k] * codes[k]
        windows = mix(windows)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            found.append(np.unique(windows[a:b - width + 1]))
        elif b > a:
            found.append(mix((words[a:b] * codes[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def text_shingles(column: pa.Array, width: int = 5) -> list[np.ndarray]:
    """:func:`shingle_sets` of an Arrow column of texts."""
    data, offsets = text_buffers(column)
    starts, ends, bounds = word_spans(data, offsets)
    return shingle_sets(word_hashes(data, starts, ends), bounds, width)


def long_lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow column of lists of longs from one flat array of 64-bit values."""
    return pa.ListArray.from_arrays(pa.array(np.asarray(bounds, np.int32)), pa.array(values.view(np.int64)))
