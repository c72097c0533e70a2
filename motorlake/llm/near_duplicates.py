"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

1. One pass over the texts sketches each document: the number of distinct
   word shingles, a 128-bit digest of the shingle set, the low four bits of
   each of 96 minima packed into six longs, and 24 band keys made from the
   full minima, four to a band.  Two sets that are 80% alike miss each other
   in all bands about three times in a million.
2. Documents with equal sets become one class, whatever their number.
3. The class with the most neighbours leads a bucket (the classes that share a
   band key) and all others are compared with it alone, so a bucket of any
   size costs as many pairs as it has members.  Packed signatures give a
   collision-corrected estimate of the similarity that rules out most pairs;
   the others are confirmed on their whole texts, which also tells by which
   shingles a class differs from its leader.  Links join classes into components.
4. Two classes of one bucket that are still apart can only be alike if they
   depart from their leader in the same way.  The shingles that they have and
   the leader lacks bring such pairs together, and exact bounds on their
   common shingles leave few to confirm.  So a family of edited copies of one
   text costs no comparison of each copy with each other, and no candidate
   link that could join two components is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.llm.components import connected_components
from motorlake.llm.words import distinct_shingles, mix, slices
from motorlake.operators.ids import materialize

BANDS = 24
ROWS_PER_BAND = 4
LOW_BITS = 4
MINIMA = BANDS * ROWS_PER_BAND
_PER_LONG = 64 // LOW_BITS
_LONGS = MINIMA // _PER_LONG

_rng = np.random.Generator(np.random.PCG64(1_729))
_FLIP = _rng.integers(0, 1 << 64, MINIMA, dtype=np.uint64)
_FACTOR = _rng.integers(0, 1 << 64, MINIMA, dtype=np.uint64) | np.uint64(1)


def _minima(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One row per hash function: the least hash of each (non-empty) set."""
    out = np.empty((MINIMA, len(begin)), np.uint64)
    for k in range(MINIMA):
        out[k] = np.minimum.reduceat((shingles ^ _FLIP[k]) * _FACTOR[k], begin)
    return out


def _sketch(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                shingles, offsets = distinct_shingles(part, size)
                counts = np.diff(offsets)
                full = counts > 0
                digest = np.zeros((2, len(part)), np.uint64)
                packed = np.zeros((len(part), _LONGS), np.uint64)
                bands = np.zeros((int(full.sum()), BANDS), np.uint64)
                if full.any():
                    begin = offsets[:-1][full]
                    digest[0, full] = np.add.reduceat(mix(shingles), begin)
                    digest[1, full] = np.add.reduceat(mix(shingles + np.uint64(0x5851F42D4C957F2D)), begin)
                    minima = _minima(shingles, begin)
                    low = minima & np.uint64((1 << LOW_BITS) - 1)
                    for k in range(MINIMA):
                        packed[full, k // _PER_LONG] |= low[k] << np.uint64(LOW_BITS * (k % _PER_LONG))
                    for b in range(BANDS):
                        key = np.full(len(begin), b + 1, np.uint64)
                        for r in range(ROWS_PER_BAND):
                            key = mix(key * np.uint64(0xD6E8FEB86659FD93) + minima[b * ROWS_PER_BAND + r])
                        bands[:, b] = key
                rows = batch.slice(part.first, len(part))
                lists = lambda values, sizes: pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_hash"), pa.array(counts, pa.int64()),
                     pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                     lists(packed, np.full(len(part), _LONGS)), lists(bands, full * BANDS)],
                    ["doc_id", "text_hash", "n_shingles", "set_1", "set_2", "signature", "bands"])
    return run


def _compare(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each pair of texts: whether it is linked, how many shingles only b has, and those that only a has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                sides = []
                for name in ("text_a", "text_b"):
                    sets = []
                    for part in slices(some.column(name)):
                        shingles, offsets = distinct_shingles(part, size)
                        sets += np.split(shingles, offsets[1:-1])
                    sides.append(sets)
                linked, lost, added = [], [], []
                for x, y in zip(*sides):
                    new = x[~np.isin(x, y, assume_unique=True, kind="sort")]
                    both = len(x) - len(new)
                    linked.append(100 * both >= percent * (len(x) + len(y) - both))
                    lost.append(len(y) - both)
                    added.append(new.view(np.int64))
                ends = np.cumsum([0, *map(len, added)])
                yield pa.RecordBatch.from_arrays(
                    [some.column("a"), some.column("b"), pa.array(linked, pa.bool_()), pa.array(lost, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(added)))],
                    ["a", "b", "linked", "lost", "added"])
    return run


def _estimate(x: str, y: str) -> Column:
    """Similarity of two sets from their packed signatures, corrected for equal low bits of unequal minima."""
    differ = F.lit(0)
    for i in range(_LONGS):
        bits = F.col(f"{x}.signature")[i].bitwiseXOR(F.col(f"{y}.signature")[i])
        any_bit = bits
        for s in range(1, LOW_BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(bits, s))
        differ += F.bit_count(any_bit.bitwiseAND(F.lit(int("1" * _PER_LONG, 16))))
    chance = 1 / (1 << LOW_BITS)
    return (1 - differ / MINIMA - chance) / (1 - chance)


def _plausible(x: str, y: str, percent: int) -> Column:
    """Whether two sets may reach the threshold: their sizes allow it and the estimate is within five deviations."""
    t = percent / 100
    slack = 5 * math.sqrt(t * (1 - t) / MINIMA)
    small, large = F.least(f"{x}.n_shingles", f"{y}.n_shingles"), F.greatest(f"{x}.n_shingles", f"{y}.n_shingles")
    return (100 * small >= percent * large) & (_estimate(x, y) >= t - slack)


def _led_buckets(classes: DataFrame) -> DataFrame:
    """``node``, ``bucket`` and ``leader`` for all buckets of several classes; the one with most neighbours leads."""
    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(buckets.join(sizes, "bucket"))
    neighbours = shared.groupBy("node").agg(F.sum("n").alias("neighbours"))
    leaders = (shared.join(neighbours, "node").groupBy("bucket")
               .agg(F.max(F.struct("neighbours", "node"))["node"].alias("leader")))
    return materialize(shared.join(leaders, "bucket").select("node", "bucket", "leader"))


def _alike_edits(led: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Pairs in different parts that were compared with one leader and may be linked with each other.

    Of a leader's shingles, two classes share at most those that the one
    which lost more still has; beyond these they share what both added.  A
    pair can come more than once.
    """
    leader = placed.select(F.col("node").alias("b"), F.col("part").alias("main"), F.col("n_shingles").alias("n_leader"))
    edits = (led.join(placed.withColumnRenamed("node", "a"), "a").join(leader, "b")
             .withColumn("away", F.col("part") != F.col("main")))
    divided = edits.where("away").groupBy("b").agg(F.count(F.lit(1)).alias("n_away")).drop("n_away")
    edits = materialize(edits.join(divided, "b"))
    facts = ["b", "a", "part", "n_shingles", "n_leader", "lost"]
    apart = (F.col("x.part") != F.col("y.part")) & (~F.col("y.away") | (F.col("x.a") > F.col("y.a")))
    total = F.col("x.n_shingles") + F.col("y.n_shingles")
    kept = F.col("x.n_leader") - F.greatest("x.lost", "y.lost")

    def enough(common: Column) -> Column:
        return (100 + percent) * common >= percent * total

    # With rare additions first, the first one that two classes share tells how many more they can share.
    added = edits.select(*facts, "away", F.size("added").alias("n_added"), F.explode("added").alias("shingle"))
    spread = added.groupBy("b", "shingle").agg(F.count(F.lit(1)).alias("classes"))
    rare_first = Window.partitionBy("b", "a").orderBy("classes", "shingle")
    added = materialize(added.join(spread, ["b", "shingle"])
                        .withColumn("left", F.col("n_added") - F.row_number().over(rare_first) + 1)
                        .where("classes > 1").drop("classes", "n_added"))
    alike = (added.where("away").alias("x").join(
        added.alias("y"), (F.col("x.b") == F.col("y.b")) & (F.col("x.shingle") == F.col("y.shingle")) & apart
        & enough(kept + F.least("x.left", "y.left")))
        .select(F.col("x.a").alias("a"), F.col("y.a").alias("b")))

    # Without a common addition, only a class that barely missed its leader can be linked with a shorter one.
    shortest = edits.groupBy("b").agg(F.min("n_shingles").alias("shortest"))
    barely = edits.where("away").join(shortest, "b").where(
        (100 + percent) * (F.col("n_leader") - F.col("lost")) >= percent * (F.col("n_shingles") + F.col("shortest")))
    shorter = (barely.select(*facts).alias("x").join(
        edits.select(*facts, "away").alias("y"), (F.col("x.b") == F.col("y.b")) & (F.col("x.part") != F.col("y.part")) & enough(kept))
        .select(F.col("x.a").alias("a"), F.col("y.a").alias("b")))
    return alike.unionByName(shorter)


def _far_from_leader(members: DataFrame, led: DataFrame, placed: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket in different parts of which one was too unlike the leader to be compared with it."""
    known = led.select(F.col("a").alias("node"), F.col("b").alias("leader"))
    far = members.where("node <> leader").join(known, ["node", "leader"], "left_anti").select("node", "bucket")
    details = placed.select("node", "part").join(sketches, "node")
    others = members.join(far.select("bucket").distinct(), "bucket").select("node", "bucket").join(details, "node")
    return (far.join(details, "node").alias("x").join(
        others.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.part") != F.col("y.part")) & _plausible("x", "y", percent))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The rows of ``near_duplicate_groups`` with ``component``, a number of each group; null for texts without words."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = materialize(docs.mapInArrow(
        _sketch(shingle_words),
        docs.select("doc_id", "text_hash").schema.simpleString()[7:-1].replace(":", " ")
        + ", n_shingles long, set_1 long, set_2 long, signature array<long>, bands array<long>"))
    classes = materialize(
        rows.where("n_shingles > 0").groupBy("set_1", "set_2")
        .agg(F.min("doc_id").alias("doc_id"),
             F.min(F.struct("doc_id", "text_hash")).alias("shown_by"), F.first("n_shingles").alias("n_shingles"),
             F.first("signature").alias("signature"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()))
    sketches = classes.select("node", "n_shingles", "signature")

    def compared(pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` of classes with what their whole texts tell."""
        pairs = materialize(pairs)
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = wanted.join(classes, "node").select("node", "shown_by.*")
        same = (F.col("w.doc_id").eqNullSafe(F.col("d.doc_id"))) & (F.col("w.text_hash") == F.col("d.text_hash"))
        texts = docs.alias("d").join(wanted.alias("w"), same).groupBy("node").agg(F.first("text").alias("text"))
        texts = materialize(texts)
        sides = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        sides = sides.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        return materialize(sides.mapInArrow(_compare(shingle_words, percent),
                                            "a long, b long, linked boolean, lost long, added array<long>"))

    def plausible(pairs: DataFrame, percent: int = percent) -> DataFrame:
        return (pairs.join(sketches.alias("x"), F.col("a") == F.col("x.node"))
                .join(sketches.alias("y"), F.col("b") == F.col("y.node"))
                .where(_plausible("x", "y", percent)).select("a", "b"))

    members = _led_buckets(classes)
    led = members.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    # A class can be linked with one that is linked with the leader at up to twice the distance.
    led = compared(plausible(led, max(0, 2 * percent - 100)))
    links = led.where("linked").select("a", "b")
    parts = connected_components(links)
    placed = materialize(classes.join(parts, "node", "left")
                         .select("node", "n_shingles", F.coalesce("component", "node").alias("part")))
    apart = _alike_edits(led, placed, percent).unionByName(_far_from_leader(members, led, placed, sketches, percent))
    apart = apart.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.unionByName(compared(plausible(apart)).where("linked").select("a", "b"))

    parts = connected_components(links)
    named = classes.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "component").select("set_1", "set_2", "component", "component_id")
    return (rows.drop("signature", "bands").join(named, ["set_1", "set_2"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "text_hash", "n_shingles", "component", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))

def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are at least ``percent`` % alike (intersection over union).

    Reads ``doc_id`` and ``text`` and returns one row per input row: ``doc_id``,
    ``text_hash`` (xxhash64 of the text), ``n_shingles``, ``component_id`` (the
    smallest doc_id reachable over links) and ``kept`` (doc_id = component_id).
    A-Z compare as a-z.  A text with fewer words than a shingle has its whole
    word sequence as its only shingle.  A null or empty text, or one without
    words, is linked with nothing and kept.  Rows that share a doc_id are
    compared like any others.  A null doc_id never names a group unless all
    of the group's are null.  Other columns are ignored; an empty table gives
    an empty result.
    """
    return _grouped(docs, shingle_words, percent).drop("component")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Keeps all columns.  Rows without words are no duplicates of anything and
    all stay.  A null doc_id comes after all others.  Of rows that tie for the
    smallest doc_id, one stays.
    """
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    chosen = (_grouped(docs, shingle_words, percent).where("n_shingles > 0").groupBy("component").agg(least.alias("least"))
              .select(F.col("least.doc_id").alias("_id"), F.col("least.text_hash").alias("_hash")))
    wordless = F.coalesce(F.col("text"), F.lit("")).rlike(r"\A[\x20\x09-\x0D]*\z")
    worded = docs.where(~wordless).withColumn("_text_hash", F.xxhash64("text"))
    kept = worded.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")))
    kept = kept.dropDuplicates(["_id", "_hash"])
    return kept.select(*docs.columns).unionByName(docs.where(wordless))
