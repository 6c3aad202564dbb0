"""Hashes of words and word shingles, computed for whole Arrow batches of texts at once.

A word is a run of bytes other than white space (``\\x20``, ``\\x09`` to ``\\x0D``), so
words are the same whether a text is seen as bytes or as code points.  All functions
work on the concatenated UTF-8 bytes of many texts; nothing loops over single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_random = np.random.default_rng(20240607)
_BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = _random.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n, kept for the next slice."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices ``(first row, end row, bytes, offsets)``; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for every text the index of its first word."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(SPACE[data], out=inside[:-1])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[inside[cuts] & inside[cuts - 1]]
    starts[joined] = ends[joined] = True
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends), np.searchsorted(first, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of every word; with ``fold_case``, A-Z count as a-z."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_BYTE_FOLDED if fold_case else _BYTE)[data] * _power(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from every word on, across text borders (mask those out)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:n] * _STEP[0]
    for i in range(1, width):
        total += words[i : i + n] * _STEP[i]
    return mix(total)


def shingle_sets(words: np.ndarray, first: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For every text its sorted distinct shingles; a shorter text is one shingle, an empty one has none."""
    windows = window_hashes(words, width)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        n = end - start
        if n >= width:
            found = np.sort(windows[start : end - width + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        elif n:
            yield mix(np.sum(words[start:end] * _STEP[width : width + n], keepdims=True, dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
