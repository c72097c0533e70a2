"""Vectorized word and shingle hashing over Arrow string columns.

A word is a run of bytes other than space and the control characters 9 to 13
(tab, line feed, vertical tab, form feed, carriage return).  All functions work
on slices of whole texts that are about a megabyte large, so memory stays
bounded by the slice or by the single longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GAP_BYTES = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 20

IS_GAP = np.zeros(256, bool)
IS_GAP[list(GAP_BYTES)] = True

_RANDOM = np.random.Generator(np.random.PCG64(20_240_229))
# A random 64-bit value per byte; upper- and lower-case ASCII letters share theirs in the folded table.
_BYTE_VALUE = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Slice:
    """Whole texts ``first`` to ``last`` (exclusive) of a column as one run of bytes."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash's base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if n > 2 * SLICE_BYTES:  # a single very long text: not worth keeping
            return tuple(made)
        _powers = tuple(made)
    return _powers


def word_bounds(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each text (and the end) its first word's number."""
    word = ~IS_GAP[part.data]
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False)) if len(word) else np.zeros(0, np.int64)
    starts, ends = edges[0::2], edges[1::2]
    # A run that crosses from one text into the next is two words.
    inner = part.offsets[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(word))])
    inner = inner[word[inner] & word[inner - 1]]
    if len(inner):
        starts = np.insert(starts, np.searchsorted(starts, inner), inner)
        ends = np.insert(ends, np.searchsorted(ends, inner), inner)
    return starts, ends, np.searchsorted(starts, part.offsets)


def span_hashes(part: Slice, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; with ``fold_case``, A-Z hash as a-z."""
    power, inverse = powers(len(part.data) + 1)
    sums = np.zeros(len(part.data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUE if fold_case else _BYTE_VALUE)[part.data] * power[:len(part.data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def distinct_shingles(part: Slice, size: int, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and the offsets of the texts in them.

    A shingle is ``size`` consecutive words; a text with fewer words has its
    whole word sequence as one, a text without words has none.
    """
    starts, ends, first = word_bounds(part)
    words = span_hashes(part, starts, ends, fold_case)
    counts = np.diff(first)
    running = words.copy()
    for k in range(1, size):
        # Texts shorter than a shingle stop at their last word.
        more = words[k:]
        last = np.repeat(first[1:], counts)[:len(more)] if k else None
        fits = np.arange(len(more)) + k < last
        running[:len(more)][fits] = mix(running[:len(more)][fits] * np.uint64(0xD6E8FEB86659FD93) + more[fits])
    n_shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(n_shingles)])
    keep = np.arange(begin[-1]) - np.repeat(begin[:-1], n_shingles) + np.repeat(first[:-1], n_shingles)
    shingles = running[keep]
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[begin[:-1][n_shingles > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[begin]
