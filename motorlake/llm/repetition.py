"""Quality rules for documents, built on a suffix array of their words.

For each text the suffixes of its word sequence are sorted by prefix doubling.
Neighbours in that order share the longest prefixes, so their common prefix
lengths give every maximal repeated passage.  The passages' spans are united,
and a document is rejected when they cover too much of it or when one of them
is too long.  All texts of a slice are sorted together in numpy; a word never
matches one of another text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motorlake.llm.words import IS_GAP, Slice, mix, slices, span_hashes, word_bounds

_STEP = 0xA24BAED4963EE407 | 1
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Limits:
    """What a document must keep to.

    ``most_repeated``: percent of words in three-word windows that occur again;
    ``passage_words``: length from which a repeated passage counts for the last two;
    ``most_covered``: percent of words in such passages;
    ``longest_repeat``: percent of the words that a single passage may hold;
    ``most_symbols``: symbols per hundred characters in words.
    """

    least_words: int = 50
    most_repeated: int = 50
    passage_words: int = 10
    most_covered: int = 40
    longest_repeat: int = 40
    most_symbols: int = 10


def longest_repeats(symbols: np.ndarray, ends: np.ndarray, least: int = 3) -> np.ndarray:
    """For each position, how many symbols from there on occur elsewhere in its text; 0 if under ``least``.

    ``symbols`` are 64-bit values that equal each other only within a text;
    ``ends`` has the end of each position's text.
    """
    n = len(symbols)
    out = np.zeros(n, np.int64)
    if n < 2:
        return out
    order = np.argsort(symbols)
    new = np.ones(n + 1, bool)
    new[1:n] = symbols[order[1:]] != symbols[order[:-1]]
    rank = np.empty(n, np.uint64)
    rank[order] = np.maximum.accumulate(np.where(new[:n], np.arange(n), 0))
    open_at = np.flatnonzero(~(new[:n] & new[1:]))
    step = 1
    while len(open_at):
        suffix = order[open_at]
        later = suffix + step
        inside = later < ends[suffix]
        second = np.where(inside, rank[np.where(inside, later, 0)] + np.uint64(1), np.uint64(0))
        key = (rank[suffix] << np.uint64(32)) | second
        by_key = np.argsort(key)
        suffix, key = suffix[by_key], key[by_key]
        order[open_at] = suffix
        new = np.ones(len(key) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        rank[suffix] = np.maximum.accumulate(np.where(new[:-1], open_at, 0))
        open_at = open_at[~(new[:-1] & new[1:])]
        step *= 2

    scale = np.full(n + 1, _STEP, np.uint64)
    back = np.full(n + 1, _STEP_INVERSE, np.uint64)
    scale[0] = back[0] = 1
    np.multiply.accumulate(scale, out=scale)
    np.multiply.accumulate(back, out=back)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(symbols * scale[:n], out=sums[1:])
    same = lambda a, b, length: (sums[a + length] - sums[a]) * back[a] == (sums[b + length] - sums[b]) * back[b]

    a, b = order[:-1], order[1:]
    room = np.minimum(ends[a] - a, ends[b] - b)
    pairs = np.flatnonzero((room >= least) & (symbols[a] == symbols[b]))
    pairs = pairs[same(a[pairs], b[pairs], least)]
    a, b, room = a[pairs], b[pairs], room[pairs]
    common = np.full(len(pairs), least)
    bit = 1 << int(room.max()).bit_length() if len(room) else 0
    while bit:
        longer = common + bit
        fits = np.flatnonzero(longer <= room)
        fits = fits[same(a[fits], b[fits], longer[fits])]
        common[fits] = longer[fits]
        bit >>= 1
    out[a] = common
    out[b] = np.maximum(out[b], common)
    # A suffix in the middle of three is `a` of one pair and `b` of another.
    out[a] = np.maximum(out[a], common)
    return out


def _covered(length: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie in a repeat of at least ``least`` symbols."""
    at = np.flatnonzero(length >= least)
    change = np.bincount(at, minlength=len(length) + 1) - np.bincount(at + length[at], minlength=len(length) + 1)
    return np.cumsum(change[:-1]) > 0


def _repeated_lines(part: Slice, is_word: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    cut = np.zeros(len(part.data) + 1, bool)
    cut[1:] = part.data == ord("\n")
    cut[part.offsets] = True
    cuts = np.flatnonzero(cut)
    starts, ends = cuts[:-1], cuts[1:].copy()
    ends[part.data[ends - 1] == ord("\n")] -= 1
    text = np.searchsorted(part.offsets, starts, "right") - 1
    filled = np.concatenate([[0], np.cumsum(is_word)])
    keep = filled[ends] > filled[starts]
    starts, ends, text = starts[keep], ends[keep], text[keep]
    keys = mix(span_hashes(part, starts, ends) + text.astype(np.uint64) * np.uint64(_STEP))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=len(part)) - np.bincount(text[first], minlength=len(part))


def measure(part: Slice, limits: Limits) -> dict[str, np.ndarray]:
    """The figures and the verdict of each text of a slice."""
    starts, ends, first = word_bounds(part)
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(part)), n_words)
    symbols = mix(span_hashes(part, starts, ends) + text.astype(np.uint64) * np.uint64(_STEP))
    length = longest_repeats(symbols, np.repeat(first[1:], n_words))

    is_word = ~IS_GAP[part.data]
    per_byte = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[part.offsets])
    per_word = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[first])

    longest = np.zeros(len(part), np.int64)
    if len(length):
        longest[n_words > 0] = np.maximum.reduceat(length, first[:-1][n_words > 0])
    repeated = per_word(_covered(length, 3))
    covered = per_word(_covered(length, limits.passage_words))
    failed = (n_words < limits.least_words) | (100 * repeated > limits.most_repeated * n_words)
    longest = np.where(longest >= limits.passage_words, longest, 0)
    good = (100 * covered <= limits.most_covered * n_words) & (100 * longest <= limits.longest_repeat * n_words)
    word_chars, symbols = per_byte(is_word & ((part.data & 0xC0) != 0x80)), per_byte(_IS_SYMBOL[part.data])
    good &= 100 * symbols <= limits.most_symbols * word_chars
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": symbols,
        "n_dup_lines": _repeated_lines(part, is_word, text) if len(part.data) else np.zeros(len(part), np.int64),
        "n_repeat_words": repeated,
        "n_covered_words": covered,
        "longest_repeat": longest,
        "base_failed": failed,
        "kept": good & ~failed,
    }


def rate_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``doc_id`` and the figures of every document's whole text, with ``base_failed`` and ``kept``.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters
    ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words in three-word windows found twice or more);
    ``n_covered_words`` and ``longest_repeat`` (words in repeated passages of at
    least ``limits.passage_words``, and in the longest); ``base_failed`` (too few
    words or too many repeated ones) and ``kept`` (within all limits).  A null
    text counts as empty, has zeros and fails.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                found = measure(part, limits)
                ids = batch.column("doc_id").slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], ["doc_id", *found])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "n_covered_words long, longest_repeat long, base_failed boolean, kept boolean")


def keep_good(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is within all limits, unchanged and with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [measure(part, limits)["kept"] for part in slices(batch.column("text"))]
            yield batch.filter(pa.array(np.concatenate(kept))) if kept else batch

    return docs.mapInArrow(run, docs.schema)
