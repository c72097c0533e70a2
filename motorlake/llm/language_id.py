"""Language identification with Bloom filters of letter trigrams, one bit for each language.

All languages share one array of bit masks.  The places of a trigram are set
in the bits of every language in which it is common, so one lookup of a
trigram gives all languages that have it.  A text's language is the one with
most of its trigrams, after taking off those that its filter is expected to
have by chance.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.words import mix

UNKNOWN = "und"
#: About so many texts of each language are learned from.
TEXTS_PER_LANGUAGE = 5000
#: A trigram is common if it makes up at least this share of a language's trigrams; so each has 5,000 at most.
COMMON_SHARE = 1 / 5000
HASHES = 3
SLICE_CHARS = 1 << 20

Batches = Iterator[pa.RecordBatch]


@functools.cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _pieces(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Numbers and lower-case parts of texts, about ``SLICE_CHARS`` characters at a time."""
    numbers, parts, size = [], [], 0
    for number, text in enumerate(texts):
        text = f" {(text.as_py() or '').lower()} "
        for start in range(0, len(text) - 2, SLICE_CHARS):
            part = text[start:start + SLICE_CHARS + 2]
            numbers.append(number)
            parts.append(part)
            size += len(part)
            if size >= SLICE_CHARS:
                yield numbers, parts
                numbers, parts, size = [], [], 0
    if parts:
        yield numbers, parts


def trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every letter of each text with its neighbours as one number, and the number of its text.

    Characters that are no letters count as spaces.
    """
    for numbers, parts in _pieces(texts):
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        codes[~_is_letter()[codes]] = 0
        # The two spaces between texts keep their letters apart.
        middle = np.flatnonzero(codes[1:-1])
        owner = np.repeat(numbers, [len(p) for p in parts])[middle + 1]
        yield codes[middle] << np.uint64(42) | codes[middle + 1] << np.uint64(21) | codes[middle + 2], owner


def _count_trigrams(batches: Batches) -> Batches:
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        names, of_text = languages.dictionary, languages.indices.to_numpy()
        for grams, owner in trigrams(batch.column("text")):
            for language in np.unique(of_text[owner]).tolist():
                found, counts = np.unique(grams[of_text[owner] == language], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[language].as_py()] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"])


class LanguageFilters:
    """The Bloom filters of all languages, as rows of bits at the same places."""

    def __init__(self, common: dict[str, np.ndarray]):
        """``common`` has each language's trigrams; the first of equally likely languages wins."""
        self.names = list(common)
        largest = max(map(len, common.values()), default=1)
        self.masks = np.zeros((1 << (16 * largest - 1).bit_length(), -(-len(common) // 64)), np.uint64)
        self.by_chance = np.zeros(len(common))
        for number, grams in enumerate(common.values()):
            bit = np.uint64(1 << number % 64)
            for places in self._places(grams):
                self.masks[places, number // 64] |= bit
            filled = np.count_nonzero(self.masks[:, number // 64] & bit) / len(self.masks)
            self.by_chance[number] = filled ** HASHES

    def _places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        for number in range(1, HASHES + 1):
            yield (mix(grams + np.uint64(number * 0x9E3779B97F4A7C15 % (1 << 64))) & np.uint64(len(self.masks) - 1)).astype(np.int64)

    def languages_of(self, grams: np.ndarray) -> np.ndarray:
        """For each trigram, the bits of the languages that (almost surely) have it."""
        return functools.reduce(np.bitwise_and, (self.masks[places] for places in self._places(grams)))

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of trigrams, and for each language the share of them that it has."""
        sizes, found = np.zeros(len(texts)), np.zeros((len(self.names), len(texts)))
        for grams, owner in trigrams(texts):
            sizes += np.bincount(owner, minlength=len(texts))
            masks = self.languages_of(grams)
            for number in range(len(self.names)):
                has = masks[:, number // 64] & np.uint64(1 << number % 64) != 0
                found[number] += np.bincount(owner[has], minlength=len(texts))
        chance = self.by_chance[:, None]
        return sizes, (found / np.maximum(sizes, 1) - chance) / (1 - chance)


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Filters from rows of ``doc_id``, ``text`` and ``lang``; rows with a null text or language are ignored.

    About ``TEXTS_PER_LANGUAGE`` texts of each language are used, chosen by a
    hash of ``doc_id``; all of them where there are fewer.
    """
    spark = labelled.sparkSession
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters({})
    shares = spark.createDataFrame([(lang, TEXTS_PER_LANGUAGE / n) for lang, n in sizes.items()], "lang string, share double")
    chosen = labelled.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    counts = chosen.select("text", "lang").mapInArrow(_count_trigrams, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).cache()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * COMMON_SHARE) \
        .groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    counts.unpersist()
    grams = {r["lang"]: np.array(r["grams"], np.int64).astype(np.uint64) for r in common}
    return LanguageFilters({lang: grams[lang] for lang in sorted(grams, key=lambda lang: (-sizes[lang], lang))})


def identify_languages(docs: DataFrame, filters: LanguageFilters, id_cols: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each text's language as ``lang_pred`` with a ``score`` from 0 to 1, beside ``id_cols``.

    The score is the share of the text's trigrams that are common in the
    language.  Null texts and texts without a letter are ``und`` with score 0,
    and so are all texts if no language was learned.  Of equally likely
    languages, also for a text whose trigrams none has, the one with most
    labelled texts is given.  Texts count whole, repeated rows each give a row,
    and an empty table gives an empty result.
    """
    def run(batches: Batches) -> Batches:
        for batch in batches:
            sizes, shares = filters.shares(batch.column("_text"))
            names, scores = np.full(len(sizes), UNKNOWN, object), np.zeros(len(sizes))
            known = np.flatnonzero(sizes) if filters.names else []
            if len(known):
                best = shares[:, known].argmax(axis=0)
                names[known] = np.array(filters.names, object)[best]
                scores[known] = shares[best, known].clip(0, 1)
            kept = [batch.column(c) for c in id_cols]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(scores)], [*id_cols, "lang_pred", "score"])

    ids = docs.select(*id_cols)
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ids.schema.fields)
    return docs.select(*id_cols, F.col("text").alias("_text")).mapInArrow(run, f"{names}, lang_pred string, score double")
