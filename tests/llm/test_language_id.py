"""Language identification: lookups against plain sets, and accuracy on texts that were not learned from."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from motorlake.llm import language_id


def plain_trigrams(text):
    letters = "".join(c if c.isalpha() else " " for c in f" {(text or '').lower()} ")
    return [letters[i - 1:i + 2] for i in range(1, len(letters) - 1) if letters[i] != " "]


def unpacked(gram):
    return "".join(chr(gram >> shift & 0x1FFFFF or 32) for shift in (42, 21, 0))


def test_trigrams_equal_plain_ones(monkeypatch):
    texts = ["The cat, the cAt!", None, "", "a", "12 é9x", "𝔘nicode ßtraße", "long words " * 50, "İz"]
    for size in (7, 1 << 20):
        monkeypatch.setattr(language_id, "SLICE_CHARS", size)
        found = [[] for _ in texts]
        for grams, owner in language_id.trigrams(pa.array(texts)):
            for gram, number in zip(grams.tolist(), owner.tolist()):
                found[number].append(unpacked(gram))
        assert found == [plain_trigrams(t) for t in texts]


def test_filters_hold_every_trigram_of_over_64_languages():
    rng = np.random.default_rng(1)
    sets = {f"l{i}": rng.integers(0, 1 << 40, 300, np.uint64) for i in range(70)}
    filters = language_id.LanguageFilters(sets)
    other = rng.integers(1 << 41, 1 << 42, 20_000, np.uint64)
    for number, grams in enumerate(sets.values()):
        bit = np.uint64(1 << number % 64)
        assert (filters.languages_of(grams)[:, number // 64] & bit != 0).all()
        by_chance = (filters.languages_of(other)[:, number // 64] & bit != 0).mean()
        assert abs(by_chance - filters.by_chance[number]) < 0.005


def test_accuracy_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    filters = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.where(held_out & F.col("text").rlike(r"\p{L}")), filters, ("doc_id", "lang"))
    right, n = found.where("lang is not null").agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 150 and right >= 0.98 * n


def test_odd_texts_and_tables(spark, docs):
    """Made-up words from two sets of syllables; nulls, texts without letters and unknown scripts."""
    rnd = random.Random(2)
    text = lambda syllables: " ".join("".join(rnd.choices(syllables, k=3)) for _ in range(50))
    labelled = [(i, text(["ka", "mo", "ti"]), "xx") for i in range(30)] + [(i, text(["sch", "ei", "un"]), "yy") for i in range(20)]
    table = spark.createDataFrame([*labelled, (60, None, "xx"), (61, "kamoti", None)], "doc_id long, text string, lang string")
    filters = language_id.learn_languages(table)
    assert filters.names == ["xx", "yy"]
    odd = [(1, "Kamoti!"), (2, "SCHEIUN"), (3, None), (4, ""), (5, "12 345"), (6, "日本"), (None, "timo"), (1, "Kamoti!")]
    odd = spark.createDataFrame([(*r, "x", "x") for r in odd], "doc_id long, text string, lang_pred string, lang string")
    rows = language_id.identify_languages(odd, filters).collect()
    assert [(r.doc_id, r.lang_pred) for r in rows] == [(1, "xx"), (2, "yy"), (3, "und"), (4, "und"), (5, "und"), (6, "xx"), (None, "xx"), (1, "xx")]
    assert all(0 <= r.score <= 1 for r in rows) and [r.score for r in rows[2:6]] == [0, 0, 0, 0]
    nothing = language_id.learn_languages(table.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}
    assert language_id.identify_languages(docs.limit(0), filters).collect() == []
