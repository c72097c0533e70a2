"""Operators on documents against plain versions of the same rules."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from motorlake.llm import mixing, near_duplicates, personal_data, pieces, repetition, training_order
from motorlake.llm.words import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(1, len(words))))}


def groups(rows, size, percent):
    """Smallest doc_id reachable for each row, by comparing all pairs."""
    sets, component = [shingles(r.text, size) for r in rows], list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    least = defaultdict(list)
    for r, c in zip(rows, component):
        least[c] += [] if r.doc_id is None else [r.doc_id]
    return [(r.doc_id, len(s), min(least[c], default=None)) for r, s, c in zip(rows, sets, component)]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(docs, size):
    found = near_duplicates.near_duplicate_groups(docs, size).collect()
    assert sorted(map(str, groups(docs.collect(), size, 80))) == sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found)


def test_edited_copies_of_one_text_equal_brute_force(spark):
    """Copies on both sides of the threshold, some of which are alike only because they share edits."""
    rnd = random.Random(5)
    base = [f"w{rnd.randrange(500)}" for _ in range(120)]

    def edited(words, n):
        words = list(words)
        for at in rnd.sample(range(len(words)), n):
            words[at] = f"e{rnd.randrange(40)}"
        return words[:rnd.choice([len(words)] * 4 + [100])]

    variants = [edited(base, 12) for _ in range(6)]
    texts = [base] + [edited(base, rnd.randrange(1, 16)) for _ in range(150)]
    texts += [edited(v, rnd.randrange(1, 8)) for v in variants for _ in range(8)]
    rnd.shuffle(texts)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, 2).collect()
    expected = groups(docs.collect(), 2, 80)
    assert sorted(expected) == sorted((r.doc_id, r.n_shingles, r.component_id) for r in found)
    assert 10 < len({c for _, _, c in expected}) < 150


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    rows = docs.collect()
    wordless = sum(not WORD.search(r.text or "") for r in rows)
    components = {c for _, n, c in groups(rows, 5, 80) if n}
    assert len(kept) == wordless + len(components)
    assert {r.doc_id for r in kept if WORD.search(r.text or "")} == components
    assert all(r in rows for r in kept)


def test_different_texts_without_an_id_of_their_own_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (7, texts[5]), (8, texts[5]), (None, texts[5])]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == [(None, t) for t in texts[:3]] + [(7, t) for t in texts[3:]]


def quality(text):
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("ab é\n\t#", max_size=60), min_size=1, max_size=20))
def test_repetition_figures_equal_plain_counts(texts):
    found = defaultdict(list)
    for part in slices(pa.array(texts), 100):
        for name, values in repetition.measure(part, repetition.Limits()).items():
            found[name] += values.tolist()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert list(zip(*(found[n] for n in names))) == [quality(t) for t in texts]


def test_longest_repeat_is_found():
    symbols = np.array([1, 2, 3, 4, 9, 1, 2, 3, 4, 8, 2, 3, 4], np.uint64)
    assert repetition.longest_repeats(symbols, np.full(13, 13)).tolist() == [4, 3, 0, 0, 0, 4, 3, 0, 0, 0, 3, 0, 0]


def test_quality_rules_keep_prose_and_drop_junk(docs):
    rated = repetition.rate_quality(docs).collect()
    assert len(rated) == docs.count()
    kept = [r.text for r in repetition.keep_good(docs).collect()]
    assert len(kept) == sum(r.kept for r in rated)
    assert "same " * 300 not in kept and None not in kept
    assert all(len(WORD.findall(t)) >= 50 for t in kept) and len(kept) > 80


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub(r"\D", "", text)
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        doubled = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


@settings(max_examples=400, deadline=None)
@given(st.text("ab12.@+- ()", max_size=60) | st.just("4111 1111-1111 1111 x@y.z@w.v 1.2.3.4.5"))
def test_personal_data_equals_patterns(text):
    plain = [(k, *m.span()) for k, p in BASE.items() for m in re.finditer(p, text) if valid(k, m[0])]
    found = personal_data.find_spans(text, personal_data._anchors())
    assert [s for s in found if s[0] in BASE] == plain


def test_further_identifiers_and_redaction(spark):
    # Made-up identifiers; the IBAN is a published example.
    text = "IBAN GB82 WEST 1234 5698 7654 32, account no. 1234567, https://me:secret@example.org/x"
    spans = personal_data.find_spans(text, personal_data._anchors())
    assert {k: text[a:b] for k, a, b in spans if k not in BASE} == {
        "iban": "GB82 WEST 1234 5698 7654 32", "account": "1234567", "login": "me:secret"}
    rows = spark.createDataFrame([(1, "to a@b.example now", 18, None), (2, None, None, "x")], "doc_id long, text string, n_chars long, spans string")
    assert [tuple(r) for r in personal_data.redact(rows).orderBy("doc_id").collect()] == [(1, "to [EMAIL] now", 14, None), (2, None, None, "x")]
    assert personal_data.find_personal_data(rows).where("size(spans) = 1").count() == 1


def test_iban_ends_before_further_words():
    # Made-up texts around published example IBANs; no real accounts.
    for iban, after in [("DE89 3704 0044 0532 0130 00", " BIC COBADEFFXXX"), ("GB82WEST12345698765432", " SWIFT ABC"),
                        ("NO93 8601 1117 947", " 2024 OSLO"), ("DE89 3704 0044 0532 0130 00", ""), ("FR14 2004 1010 0505 0001 3M02 606", " ET PUIS")]:
        text = f"IBAN {iban}{after}"
        assert [text[a:b] for kind, a, b in personal_data.find_spans(text, personal_data._anchors()) if kind == "iban"] == [iban]


def test_pieces_equal_the_library(spark, docs, piece_model):
    odd = ["▁▁ a  b", "\n\n x", " " * 1000, "x" * 10_000, "abcdefghij" * 2_000, "\x00\t☃", "the  \n the", "1234 567"]
    rows = docs.select("doc_id", "text", "token_ids").unionByName(spark.createDataFrame([(-1, t, "") for t in odd], "doc_id long, text string, token_ids string"))
    decoded = pieces.decode_ids(pieces.encode_texts(rows, piece_model), piece_model).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    for r in decoded:
        assert r.token_ids == library.encode(r.text or "")
        assert r.decoded == (r.text or "").replace(pieces.SPACE, " ")
    assert len(decoded) == rows.count()


def test_mix_meets_targets(docs):
    measured = docs.withColumn("size", mixing.word_count())
    drawn = mixing.draw_documents(measured).collect()
    assert len(drawn) == docs.count()
    sizes, taken, target = Counter(), Counter(), {}
    for r in drawn:
        words = sum(d["words"] for d in r.draws)
        assert words <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += words
        target[r.source] = r.target
    total, weights = sum(sizes.values()), dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [5, 2, 1] * 2))
    expected, full = {}, set()
    while True:  # share what is left by weight until no source is above its limit
        rest = total - sum(3 * sizes[s] for s in full)
        open_weight = sum(weights[s] for s in sizes if s not in full)
        expected = {s: 3 * sizes[s] if s in full else rest * weights[s] / open_weight for s in sizes}
        above = {s for s in sizes if expected[s] > 3 * sizes[s] * (1 + 1e-12)}
        if not above:
            break
        full |= above
    for source in sizes:
        assert target[source] == pytest.approx(expected[source])
        assert abs(taken[source] - target[source]) <= 1
    mixed = mixing.mix_documents(docs).collect()
    # Texts stay whole, so a source misses its target by half a document at most.
    assert {(r.doc_id, r.text) for r in mixed} <= {(r.doc_id, r.text) for r in drawn}
    for source in sizes:
        words = sum(len(WORD.findall(r.text)) for r in mixed if r.source == source)
        assert abs(words - target[source]) <= 1 + max(r.size for r in drawn if r.source == source) / 2
    again = mixing.mix_documents(docs.repartition(7)).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))


@pytest.mark.parametrize("size", [1, 2, 3, 64, 65, 1000])
def test_permutation_covers_every_slot(size):
    slots = training_order.permuted(np.arange(size), size, key=5)
    assert sorted(slots.tolist()) == list(range(size))


def test_training_order_keeps_every_token(spark, docs, byte_ranks, scratch_dir):
    packed = training_order.pack_sequences(docs, byte_ranks, length=64)
    total = training_order.write_training_order(packed, f"{scratch_dir}/order", per_shard=100)
    rows = training_order.read_training_order(spark, f"{scratch_dir}/order", length=64, per_shard=100).collect()
    assert sorted(r.slot for r in rows) == list(range(total)) and all(r.shard == r.slot // 100 for r in rows)
    stored = Counter(np.frombuffer(r.ids, "<u2").astype(int).tobytes() for r in packed.collect())
    assert stored == Counter(np.array(r.token_ids).tobytes() for r in rows)


def test_empty_tables(spark, docs, piece_model, byte_ranks, scratch_dir):
    none = docs.limit(0)
    for made in (near_duplicates.near_duplicate_groups(none), near_duplicates.drop_near_duplicates(none), repetition.rate_quality(none),
                 repetition.keep_good(none), personal_data.find_personal_data(none), personal_data.redact(none), mixing.mix_documents(none),
                 pieces.decode_ids(pieces.encode_texts(none, piece_model), piece_model)):
        assert made.collect() == []
    assert training_order.write_training_order(training_order.pack_sequences(none, byte_ranks), f"{scratch_dir}/none") == 0
    assert training_order.read_training_order(spark, f"{scratch_dir}/none").collect() == []


def test_training_order_leaves_no_shuffled_sequences(spark, docs, byte_ranks, scratch_dir):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        found = [files.apply(i) for i in range(files.size())]
        return {f.getName(): f.length() for f in found if f.getName().startswith("shuffle_") and f.getName().endswith(".data")}

    packed = training_order.pack_sequences(docs, byte_ranks, length=64)
    earlier = shuffled()
    total = training_order.write_training_order(packed, f"{scratch_dir}/order", per_shard=100)
    assert sum(size for name, size in shuffled().items() if name not in earlier) < total * 64 / 4
