"""The best documents for each of a set of search texts, by term impacts.

A document is a vector with one integer impact for each term, a search text
one with its terms' counts, and a score is their inner product.  Each task
sorts its documents by vector length and cuts them into buckets.

1. By Cauchy-Schwarz, no score in a bucket exceeds the length of its first
   vector times that of the search text.  Once this is below the worst score
   still wanted, all later buckets are skipped.
2. Inside a bucket, the largest impact of each term bounds what the term can
   add.  Documents are looked up under the terms that can add most, until the
   other terms together can't lift a document without them far enough.
3. Documents that may still be good enough are scored exactly.

One in ``FIRST_WAVE`` documents is searched first.  The scores found there are
the least that the others have to reach, so tasks return few rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlake.operators.ids import materialize
from motorlake.session import scratch_path

#: Search texts are handled in blocks of about this many bytes; each block reads the documents once.
BLOCK_BYTES = 1 << 23
FIRST_WAVE = 32
BUCKET = 2048
#: Vectors are sorted and searched in runs of whole documents with about this many impacts.
RUN_IMPACTS = 1 << 21
PIECE_BYTES = 1 << 22

Batches = Iterator[pa.RecordBatch]

# Terms are runs of letters, digits and all characters beyond ASCII; A-Z count as a-z.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _terms(text: str | None, piece: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The terms of a text, in pieces of about ``piece`` bytes."""
    data = (text or "").encode().translate(_FOLD)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + piece)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _count_terms(wanted: dict[bytes, int]) -> Callable[[Batches], Batches]:
    """Number of terms of each document, and how often it holds each of the ``wanted`` ones."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            sizes, ends, numbers, counts = [], [0], [], []
            for text in batch.column("text"):
                found, size = Counter(), 0
                for terms in _terms(text.as_py(), PIECE_BYTES):
                    size += len(terms)
                    found.update(map(wanted.get, terms))
                found.pop(None, None)
                numbers.extend(found.keys())
                counts.extend(found.values())
                sizes.append(size)
                ends.append(len(numbers))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
                     for values, kind in ((numbers, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists],
                                             ["doc_id", "size", "terms", "counts"])
    return run


class _Searches:
    """A block of search texts: the terms of all of them in one array, with each one's part of it."""

    def __init__(self, texts: list[Counter], numbers: dict[bytes, int], weights: np.ndarray, top: int):
        self.top = top
        self.weights = weights
        self.terms = np.array([numbers[t] for c in texts for t in c], np.int64)
        self.counts = np.array([n for c in texts for n in c.values()], np.int64)
        self.starts = np.cumsum([0] + [len(c) for c in texts])
        self.lengths = np.sqrt(np.add.reduceat(self.counts.astype(float) ** 2, self.starts[:-1]))


def _concatenated(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of several ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class _Best:
    """The best documents so far for each search text, and the least score that is still wanted."""

    def __init__(self, least: np.ndarray, top: int):
        self.least, self.top = least.copy(), top
        self.scores = [np.zeros(0, np.int64)] * len(least)
        self.ids = [np.zeros(0, np.int64)] * len(least)

    def add(self, search: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[search], scores]), np.concatenate([self.ids[search], ids])
        best = np.lexsort((ids, -scores))[:self.top]
        self.scores[search], self.ids[search] = scores[best], ids[best]
        if len(best) == self.top:
            self.least[search] = max(self.least[search], scores[best[-1]])


def _search_run(ids: np.ndarray, sizes: np.ndarray, offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                searches: _Searches, n_docs: int, n_terms: int, best: _Best, bucket_size: int) -> None:
    """Search a run of documents; their terms and counts lie one after the other, cut at ``offsets``."""
    rows = np.repeat(np.arange(len(ids)), np.diff(offsets))
    norms = np.array([75 + 25 * n * n_docs // n_terms for n in sizes.tolist()], np.int64)
    impacts = searches.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * norms[rows]))
    lengths = np.sqrt(np.bincount(rows, impacts.astype(float) ** 2, len(ids)))
    order = np.argsort(-lengths, kind="stable")
    order = order[:np.count_nonzero(lengths)]
    place = np.full(len(ids), len(order), np.int64)
    place[order] = np.arange(len(order))
    entries = np.flatnonzero(impacts)
    n_words = len(searches.weights)
    entries = entries[np.argsort(place[rows[entries]] // bucket_size * n_words + terms[entries], kind="stable")]
    bucket_of = place[rows[entries]] // bucket_size
    wanted = np.zeros(n_words, np.int64)  # the current search text as a vector
    for bucket in range(-(-len(order) // bucket_size)):
        docs = order[bucket * bucket_size:(bucket + 1) * bucket_size]
        # A little slack for rounding; bounds may only be too high.
        active = searches.lengths * lengths[docs[0]] * (1 + 1e-9) >= best.least
        if not active.any():
            break
        inside = entries[slice(*np.searchsorted(bucket_of, [bucket, bucket + 1]))]
        bucket_terms, slots, values = terms[inside], place[rows[inside]] - bucket * bucket_size, impacts[inside]
        begins = np.flatnonzero(np.diff(bucket_terms, prepend=-1))
        first, last, most = (np.zeros(n_words, np.int64) for _ in range(3))
        first[bucket_terms[begins]] = begins
        last[bucket_terms[begins]] = np.append(begins[1:], len(inside))
        most[bucket_terms[begins]] = np.maximum.reduceat(values, begins)
        gains = most[searches.terms] * searches.counts
        active &= np.add.reduceat(gains, searches.starts[:-1]) >= best.least
        for search in np.flatnonzero(active).tolist():
            own = slice(searches.starts[search], searches.starts[search + 1])
            gain, term, count = gains[own], searches.terms[own], searches.counts[own]
            by_gain = np.argsort(-gain)
            rest = gain.sum() - np.cumsum(gain[by_gain])  # what the terms after each one can add
            looked_up = int(np.argmax(rest < best.least[search])) + 1
            found = np.zeros(len(docs), np.int64)
            for i in by_gain[:looked_up].tolist():
                part = slice(first[term[i]], last[term[i]])
                found[slots[part]] += count[i] * values[part]
            likely = np.flatnonzero(found + rest[looked_up - 1] >= best.least[search])
            if not len(likely):
                continue
            likely = docs[likely]
            wanted[term] = count
            n_impacts = offsets[likely + 1] - offsets[likely]
            at = _concatenated(offsets[likely], n_impacts)
            scores = np.add.reduceat(wanted[terms[at]] * impacts[at], np.cumsum(n_impacts) - n_impacts)
            wanted[term] = 0
            good = scores >= best.least[search]
            best.add(search, scores[good], ids[likely[good]])


def _search(searches: _Searches, n_docs: int, n_terms: int, least: np.ndarray) -> Callable[[Batches], Batches]:
    """The best documents of a task for each search text, of those that reach its ``least`` score."""
    def run(batches: Batches) -> Batches:
        best = _Best(least, searches.top)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            sizes = batch.column("size").to_numpy()
            offsets = batch.column("terms").offsets.to_numpy().astype(np.int64)
            terms, counts = (batch.column(c).values.to_numpy() for c in ("terms", "counts"))
            start = 0
            while start < len(ids):
                end = int(np.searchsorted(offsets, offsets[start] + RUN_IMPACTS, "right")) - 1
                end = min(max(end, start + 1), len(ids))
                part = slice(offsets[start], offsets[end])
                _search_run(ids[start:end], sizes[start:end], offsets[start:end + 1] - offsets[start],
                            terms[part], counts[part], searches, n_docs, n_terms, best, BUCKET)
                start = end
        found = [len(s) for s in best.scores]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(found)), found)), pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))],
            ["search", "doc_id", "score"])
    return run


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("search").orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, items: list, top: int) -> DataFrame | None:
    """The ranking for some search texts, rows of ``item_id`` and ``text``."""
    spark = docs.sparkSession
    texts = [Counter(t for terms in _terms(item["text"]) for t in terms) for item in items]
    items, texts = zip(*[pair for pair in zip(items, texts) if pair[1]]) if any(texts) else ((), ())
    numbers = {term: i for i, term in enumerate(dict.fromkeys(t for c in texts for t in c))}
    if not numbers:
        return None
    path = scratch_path(spark, "impacts")
    counted = docs.mapInArrow(_count_terms(numbers), "doc_id long, size long, terms array<int>, counts array<long>")
    counted.withColumn("wave", (F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_WAVE)) > 0).cast("int")) \
        .where("size > 0").write.partitionBy("wave").parquet(path)
    vectors = spark.read.schema("doc_id long, size long, terms array<int>, counts array<long>, wave int").parquet(path)
    n_docs, n_terms = vectors.agg(F.count(F.lit(1)), F.sum("size")).first()
    if not n_docs:
        return None
    weights = np.zeros(len(numbers), np.int64)
    for term, holders in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    searches = _Searches(texts, numbers, weights, top)

    def wave(number: int, least: np.ndarray) -> DataFrame:
        part = vectors.where(F.col("wave") == number).select("doc_id", "size", "terms", "counts")
        return part.mapInArrow(_search(searches, n_docs, n_terms, least), "search long, doc_id long, score long")

    least = np.ones(len(texts), np.int64)
    first = materialize(_ranked(wave(0, least), top))
    for row in first.where(F.col("rank") == top).collect():
        least[row["search"]] = row["score"]
    names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)], "search long, item_id long")
    best = _ranked(first.drop("rank").unionByName(wave(1, least)), top)
    return best.join(F.broadcast(names), "search").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` (long) and ``text``, ``items`` has ``item_id``
    (long) and ``text``; other columns are ignored.  Equal scores rank by
    ascending ``doc_id``.  An item or document without terms, with a null
    text or in an empty table gives no row.  Repeated documents each count and
    can each be ranked.  A repeated item counts once; different texts under one
    ``item_id`` are ranked apart.  Documents with a null ``doc_id`` count in the
    statistics, rank behind equal ones and come out as null.

    A term held by ``df`` of ``N`` documents weighs ``floor(1000 * ln((2N + 2) /
    (2df + 1)))``.  In a document with ``n`` terms where the mean is ``L / N``, it
    has an impact of that times ``10**9 * tf div (1000 * tf + 12 * m)``, with
    ``m = 75 + 25 * n * N div L``.
    """
    spark = docs.sparkSession
    no_id = (1 << 63) - 1
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(no_id)).alias("doc_id"), "text")
    items = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-n_bytes // BLOCK_BYTES)
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(n_blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        found = _search_block(docs, mine.orderBy("item_id", "text").collect(), top)
        result = result if found is None else result.unionByName(found)
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(no_id)))
