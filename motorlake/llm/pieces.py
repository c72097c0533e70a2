"""Encode texts as SentencePiece ids and back, by a streaming search over piece paths.

The models served are byte-fallback BPE models with identity normalization.  In
such a model every prefix of a text has exactly one encoding, so the search
keeps one backpointer per position: the longest piece ending there that may
follow the piece its start points back to.  Whether two pieces may stand side
by side follows from the order of the merges that built them.  Positions older
than the longest piece can't be pointed to any more; as soon as the paths from
all positions within that window meet in one boundary, everything before it is
final and is given out.  Memory is bounded by the window, not by the text.

Texts are cut before words (no piece spans a word's end), and each distinct
stretch of a slice is encoded once: short ones all together, letter by letter
in numpy, where each has room in the window as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from motorlake.llm.words import SLICE_BYTES, Slice, mix, powers, slices, span_hashes

SPACE = "▁"
_PARTS = re.compile(f"({SPACE}*)([^{SPACE}]*)")
_NORMAL, _BYTE = 1, 6
#: Stretches of up to so many letters are encoded together, longer ones by themselves.
_SHORT = 48
_WINDOW = 4096
#: Letters of stretches that are searched together.
_CELLS = 1 << 19
#: Pairs of pieces whose answer is kept.
_REMEMBERED = 1 << 18


class Pieces:
    """The pieces of a model and the rules that say which of them may follow each other."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or not model.trainer_spec.byte_fallback):
            raise ValueError(f"{path} is not a byte-fallback BPE model with identity normalization")
        self.texts = [p.piece for p in model.pieces]
        self.types = [p.type for p in model.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        normal = [i for i, kind in enumerate(self.types) if kind == _NORMAL]
        self.longest = max(len(self.texts[i]) for i in normal)
        # Runs of spaces merge after everything else, from the left; see `_spaces`.
        self.runs = {len(self.texts[i]): i for i in normal if set(self.texts[i]) == {SPACE}}
        letters = [i for i in normal if len(self.texts[i]) == 1]
        self.ids = {self.texts[i]: i for i in letters}
        self.rank = dict.fromkeys(letters, -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.may_follow: dict[tuple[int, int], bool] = {}
        merged = [i for i in normal if len(self.texts[i]) > 1 and set(self.texts[i]) != {SPACE}]
        for rank, i in enumerate(sorted(merged, key=lambda i: (-model.pieces[i].score, i))):
            halves = self._search(self.texts[i])
            if len(halves) == 2 and min(halves) >= 0:  # otherwise no sequence of merges makes this piece
                self.ids[self.texts[i]], self.rank[i], self.halves[i] = i, rank, (halves[0], halves[1])
                self.may_follow.pop((halves[0], halves[1]), None)
        self.may_follow.clear()

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge across the border of two pieces comes before those that built them."""
        limit = float("inf")
        x, y = left, right
        while True:
            joined = self.ids.get(self.texts[x] + self.texts[y])
            if joined is not None and self.rank[joined] < limit:
                return False
            # Undo the later of the merges that made the two pieces at the border.
            if self.rank[x] < 0 and self.rank[y] < 0:
                return True
            if self.rank[x] > self.rank[y]:
                limit, x = self.rank[x], self.halves[x][1]
            else:  # of equal merges the left one comes first
                limit, y = self.rank[y] + 1, self.halves[y][0]

    def _search(self, text: str) -> list[int]:
        """Ids of a text without runs of spaces; a character that is no piece is given as -1 - its code point."""
        ids, may_follow, longest = self.ids, self.may_follow, self.longest
        done: list[int] = []
        base = 0
        last, size = [-1], [0]  # the piece that ends at each position since `base`, and its length
        for end in range(1, len(text) + 1):
            for n in range(min(end - base, longest), 0, -1):
                piece = ids.get(text[end - n:end])
                if piece is None:
                    continue
                before = last[end - n - base]
                if before < 0:
                    break
                fits = may_follow.get((before, piece))
                if fits is None:
                    fits = may_follow[before, piece] = self._compatible(before, piece)
                if fits:
                    break
            else:
                n, piece = 1, -1 - ord(text[end - 1])
            last.append(piece)
            size.append(n)
            if end - base >= _WINDOW:
                alive = set(range(end - base - longest + 1, end - base + 1))
                while len(alive) > 1:
                    at = max(alive)
                    alive.remove(at)
                    alive.add(at - size[at])
                (meet,) = alive
                if meet > 0:
                    done += self._path(last, size, meet)
                    # The piece before the boundary stays, since it decides what may follow.
                    last, size, base = last[meet:], size[meet:], base + meet
                    size[0] = 0
        return done + self._path(last, size, len(last) - 1)

    @staticmethod
    def _path(last: list[int], size: list[int], at: int) -> list[int]:
        path = []
        while at > 0:
            path.append(last[at])
            at -= size[at]
        return path[::-1]

    def _spaces(self, n: int) -> list[int]:
        """Ids of ``n`` spaces in a row: the leftmost two neighbours that make a piece merge first."""
        blocks: list[int] = []
        while n or len(blocks) > 1 and blocks[-2] + blocks[-1] in self.runs:
            if len(blocks) > 1 and blocks[-2] + blocks[-1] in self.runs:
                blocks[-2:] = [blocks[-2] + blocks[-1]]
            else:
                blocks.append(1)
                n -= 1
        return [self.runs[b] for b in blocks]

    def encode(self, text: str) -> list[int]:
        """Ids of a stretch of text in which spaces are written as U+2581."""
        out: list[int] = []
        if len(self.may_follow) > _REMEMBERED:
            self.may_follow.clear()
        for spaces, rest in _PARTS.findall(text):
            found = self._search(spaces[:1] + rest) if rest else []
            alone = len(spaces) - bool(rest and spaces)
            if rest and spaces and found[0] == self.runs[1]:  # the last space did not join the word
                found, alone = found[1:], alone + 1
            out += self._spaces(alone)
            for i in found:
                if i >= 0:
                    out.append(i)
                else:
                    out += [self.bytes[b] for b in chr(-1 - i).encode()]
        return out

    def surfaces(self) -> pa.Array:
        """The bytes each id stands for; control pieces stand for nothing."""
        of_byte = {i: bytes([b]) for b, i in self.bytes.items()}
        return pa.array([of_byte.get(i, t.replace(SPACE, " ").encode() if k == _NORMAL else b"")
                         for i, (t, k) in enumerate(zip(self.texts, self.types))], pa.binary())


class PieceTables:
    """The same rules as arrays, for the many short stretches of a batch at once."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        n = len(pieces.texts)
        self.size = np.array([len(t) for t in pieces.texts])
        self.rank = np.full(n, -1, np.int64)
        self.halves = np.zeros((2, n), np.int64)
        for i, rank in pieces.rank.items():
            self.rank[i] = rank
        for i, halves in pieces.halves.items():
            self.halves[:, i] = halves
        self.letter = np.zeros(0x110000, bool)
        self.letter[[ord(t) for t in pieces.ids if len(t) == 1]] = True
        self.power, self.inverse = powers(SLICE_BYTES)
        self.hash = np.zeros(n, np.uint64)
        ids = np.array(sorted(pieces.ids.values()))
        for i in ids.tolist():
            points = np.array([ord(c) for c in pieces.texts[i]], np.uint64)
            self.hash[i] = (mix(points + np.uint64(1)) * self.power[:len(points)]).sum()
        self.recent = np.full(1 << 20, -1, np.int64)
        # A table from 20 bits of a piece's hash to the piece; the few that find their place taken are listed apart.
        self.table = np.full(1 << 20, -1, np.int32)
        slots = self._slot(self.hash[ids])
        _, first = np.unique(slots, return_index=True)
        self.table[slots[first]] = ids[first]
        apart = np.delete(ids, first)
        self.apart = apart[np.argsort(self.hash[apart])]
        self.apart_hash = np.append(self.hash[self.apart], np.uint64(0))

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the hashes are those of pieces, and the pieces' ids."""
        ids = self.table[self._slot(hashes)]
        at = np.flatnonzero(ids >= 0)
        ids, hashes = ids[at], hashes[at]
        other = np.flatnonzero(self.hash[ids] != hashes)
        if len(other):
            place = np.searchsorted(self.apart_hash[:-1], hashes[other])
            found = self.apart_hash[place] == hashes[other]
            ids[other[found]] = self.apart[place[found]]
            keep = np.ones(len(at), bool)
            keep[other[~found]] = False
            at, ids = at[keep], ids[keep]
        return at, ids

    def compatible(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """`Pieces._compatible` for pairs of pieces, remembering recent ones."""
        pairs = (x.astype(np.int64) << 32) | y
        slots = self._slot(pairs.view(np.uint64))
        new = np.flatnonzero(self.recent[slots] >> 1 != pairs)
        if len(new):
            self.recent[slots[new]] = (pairs[new] << 1) | self._decide(x[new], y[new])
            fits = (self.recent[slots] & 1).astype(bool)
            lost = np.flatnonzero(self.recent[slots] >> 1 != pairs)  # two new pairs met in one place
            fits[lost] = self._decide(x[lost], y[lost])
            return fits
        return (self.recent[slots] & 1).astype(bool)

    def _decide(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        fits = np.ones(len(x), bool)
        limit = np.full(len(x), np.iinfo(np.int64).max)
        open_at = np.arange(len(x))
        while len(open_at):
            at, joined = self.find(self.hash[x] + self.hash[y] * self.power[self.size[x]])
            early = at[self.rank[joined] < limit[at]]
            fits[open_at[early]] = False
            goes_on = (self.rank[x] >= 0) | (self.rank[y] >= 0)
            goes_on[early] = False
            open_at, x, y = open_at[goes_on], x[goes_on], y[goes_on]
            left = self.rank[x] > self.rank[y]
            limit = np.where(left, self.rank[x], self.rank[y] + 1)
            x, y = np.where(left, self.halves[1][x], x), np.where(left, y, self.halves[0][y])
        return fits

    def encode(self, points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of stretches of letters (code points one after the other), and the number of ids of each.

        Stretches of similar length are searched together, so that the tables
        hold ``_CELLS`` letters at most.
        """
        by_size = np.argsort(-sizes, kind="stable")
        begin = np.cumsum(sizes) - sizes
        totals, found, start = np.zeros(len(sizes), np.int64), [], 0
        while start < len(sizes):
            group = by_size[start:start + _CELLS // (int(sizes[by_size[start]]) + 1)]
            ids, totals[group] = self._encode_group(points, begin[group], sizes[group])
            found.append(ids)
            start += len(group)
        if not found:
            return np.zeros(0, np.int32), totals
        in_order = (np.cumsum(totals[by_size]) - totals[by_size])[np.argsort(by_size)]
        return np.concatenate(found)[_spread(in_order, totals)], totals

    def _encode_group(self, points: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """`encode` for stretches that begin at ``first``, the longest one first."""
        longest = int(sizes[0])
        # How many stretches have a letter number k; sorted by size, those are the first ones.
        alive = np.searchsorted(-sizes, -np.arange(longest + 2), "right")
        sums = np.zeros((longest + 1, len(sizes)), np.uint64)
        chosen, back, count = (np.zeros((longest + 1, len(sizes)), np.int32) for _ in range(3))
        for k in range(1, longest + 1):  # all stretches move on by one letter
            m = alive[k]
            sums[k, :m] = sums[k - 1, :m] + mix(points[first[:m] + (k - 1)] + np.uint64(1)) * self.power[k - 1]
            found = [self.find((sums[k, :m] - sums[k - n, :m]) * self.inverse[k - n])
                     for n in range(1, min(k, self.pieces.longest) + 1)]
            start = k - np.repeat(np.arange(1, len(found) + 1), [len(at) for at, _ in found])
            at, piece = map(np.concatenate, zip(*found))
            inner = np.flatnonzero(start > 0)
            fits = np.ones(len(at), bool)
            fits[inner] = self.compatible(chosen[start[inner], at[inner]], piece[inner])
            at, piece, start = at[fits], piece[fits], start[fits]
            chosen[k, at], back[k, at], count[k, at] = piece, start, count[start, at] + 1
        totals = count[sizes, np.arange(len(sizes))].astype(np.int64)
        out = np.zeros(int(totals.sum()), np.int32)
        begin = np.cumsum(totals) - totals
        at, k = np.arange(len(sizes)), sizes
        while len(at):
            out[begin[at] + count[k, at] - 1] = chosen[k, at]
            k = back[k, at]
            at, k = at[k > 0], k[k > 0]
        return out, totals


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of spans, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def _encode_slice(part: Slice, tables: PieceTables) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a slice one after the other, and the number of ids of each."""
    filled = np.diff(part.offsets) > 0
    data = np.insert(part.data, part.offsets[:-1][filled], 0x20)  # a text begins with a space of its own
    part = Slice(part.first, part.last, data, part.offsets + np.concatenate([[0], np.cumsum(filled)]))
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(part), np.int64)
    # No piece spans the end of a word or touches a line feed, so a stretch ends there or with its text.
    space, line = data == 0x20, data == 0x0A
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = line[1:] | line[:-1] | (space[1:] & ~space[:-1])
    cut[part.offsets] = True
    bounds = np.flatnonzero(cut)
    starts, sizes = bounds[:-1], np.diff(bounds)
    keys = span_hashes(part, starts, bounds[1:])
    order = np.argsort(keys)
    new = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])
    first, which = order[new], np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    starts_once, sizes_once = starts[first], sizes[first]

    taken = data[_spread(starts_once, sizes_once)]
    points = np.frombuffer(taken.tobytes().decode().replace(" ", SPACE).encode("utf-32-le"), np.uint32)
    letters = np.add.reduceat((taken & 0xC0) != 0x80, np.cumsum(sizes_once) - sizes_once, dtype=np.int64)
    begin = np.cumsum(letters) - letters
    double = np.concatenate([(points[1:] == ord(SPACE)) & (points[:-1] == ord(SPACE)), [False]])
    double[begin + letters - 1] = False
    plain = ~np.logical_or.reduceat(double | ~tables.letter[points], begin) & (letters <= _SHORT)
    counts = np.zeros(len(letters), np.int64)
    ids, counts[plain] = tables.encode(points[_spread(begin[plain], letters[plain])], letters[plain])
    rest = np.flatnonzero(~plain)
    others = [tables.pieces.encode(points[a:a + n].tobytes().decode("utf-32-le"))
              for a, n in zip(begin[rest].tolist(), letters[rest].tolist())]
    counts[rest] = [len(x) for x in others]
    at = np.zeros(len(letters), np.int64)
    at[plain] = np.cumsum(counts[plain]) - counts[plain]
    at[rest] = len(ids) + np.cumsum(counts[rest]) - counts[rest]
    ids = np.concatenate([ids, *(np.array(x, np.int32) for x in others)])
    total = np.concatenate([[0], np.cumsum(counts[which])])
    return ids[_spread(at[which], counts[which])], np.diff(total[np.searchsorted(starts, part.offsets)])


def _with(rows: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*rows.schema.fields, T.StructField(name, kind)])


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int): the whole ``text`` in the ids of a SentencePiece model.

    The ids are those the model's own library gives.  A null or empty text has
    an empty array.  Other columns stay; one named ``token_ids`` is replaced.
    """
    docs = docs.drop("token_ids")
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(model_path))  # bounded by the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = PieceTables(shared.value)
        for batch in batches:
            for part in slices(batch.column("text"), SLICE_BYTES):
                texts = pc.replace_substring(batch.column("text").slice(part.first, len(part)), SPACE, " ")
                (written,) = slices(texts, 1 << 62)
                ids, sizes = _encode_slice(written, tables)
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                rows = batch.slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(offsets, pa.array(ids))],
                                                 [*batch.schema.names, "token_ids"])

    return docs.mapInArrow(run, _with(docs, "token_ids", T.ArrayType(T.IntegerType())))


def decode_ids(rows: DataFrame, model_path: str) -> DataFrame:
    """``rows`` with ``decoded``: the text that ``token_ids`` stand for.

    Gives back the text that was encoded, except that U+2581 comes back as a
    space.  Null ids give null.  Other columns stay; one named ``decoded`` is replaced.
    """
    rows = rows.drop("decoded")
    shared = rows.sparkSession.sparkContext.broadcast(Pieces(model_path).surfaces())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.slice(at, 512)
                ids = some.column("token_ids")
                sizes = pc.fill_null(pc.list_value_length(ids), 0)
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes.to_numpy(zero_copy_only=False))]), pa.int32())
                texts = pc.binary_join(pa.ListArray.from_arrays(offsets, shared.value.take(ids.flatten())), b"")
                texts = pc.utf8_slice_codeunits(texts.cast(pa.string()), 1)  # without the space put before the text
                texts = pc.if_else(ids.is_null(), pa.scalar(None, pa.string()), texts)
                yield pa.RecordBatch.from_arrays([*some.columns, texts], [*batch.schema.names, "decoded"])

    return rows.mapInArrow(run, _with(rows, "decoded", T.StringType()))
