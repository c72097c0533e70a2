"""Operators on web pages and embeddings against plain versions of the same rules."""

import base64
import hashlib
import random

import numpy as np
import pytest

from motorlake.llm import archives, embeddings, main_text, url_rules

HEAD = "<html><head><title>T</title></head><body><header>Top</header><nav><ul><li>Menu</ul></nav><div class='cookie notice'>Ok?</div>"


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: copies, nulls, repeated rows, a long page, and none but the first kind with an article tag."""
    rows = [(i, f"http://a.example/{i % 3}", f"{HEAD}<article><h1>N {i // 2}</h1><p>a &lt; b\n c<br>d</article><footer>F</footer>") for i in range(8)]
    rows += [(8, "https://b.example", None), (9, None, ""), (None, "x", "plain"), (10, "http://c.example/", "<p>\r\n\r\nWARC/1.1\r\n" + "long é " * 20_000)]
    rows += [rows[0], (11, "http://d.example/", f"{HEAD}<div class='post'><p>One<p>Two<div class='comments'>C</div></div><form>F</form>")]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, slot string")


def test_archives_give_every_page_back(spark, pages, scratch_dir):
    archives.write_archives(pages, f"{scratch_dir}/warc", chunk_bytes=1000, segment_bytes=4096)
    found = archives.read_archives(spark, f"{scratch_dir}/warc").collect()
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    largest = {}
    for page, payload in rows:
        largest[payload] = max(largest.get(payload, -1), -1 if page is None else page)
    expected = []
    for page, payload in rows:
        revisit = largest[payload] >= 0 and page != largest[payload]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, "revisit" if revisit else "response", largest[payload] if revisit else None, digest, None if revisit else payload))
    lines = [r.value for r in spark.read.text(f"{scratch_dir}/warc").where("value like 'WARC-Refers-To-Target-URI: %'").collect()]
    urls = {r.page_id: r.url for r in pages.collect()}
    named = [urls[stored] for _, _, stored, _, _ in expected if stored is not None and urls[stored]]
    assert sorted(lines) == sorted(f"WARC-Refers-To-Target-URI: {url}" for url in named) and named
    assert sorted(map(str, expected)) == sorted(str((*r[:4], r.payload and bytes(r.payload) if r.payload is not None else None)) for r in found)


def test_missing_segment_gives_no_payload(spark, scratch_dir):
    part = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <{}>\r\nWARC-Segment-Number: {}\r\n{}Content-Length: 2\r\n\r\nab"
    text = part.format("response", "x", 1, "") + "\r\n\r\n" + part.format("continuation", "y", 3, "WARC-Segment-Origin-ID: <x>\r\nWARC-Segment-Total-Length: 6\r\n")
    spark.createDataFrame([(text,)], "value string").write.option("lineSep", "\r\n\r\n").text(f"{scratch_dir}/part")
    assert [(r.record_type, r.payload) for r in archives.read_archives(spark, f"{scratch_dir}/part").collect()] == [("response", None)]


def test_main_text(pages):
    texts = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert texts[4] == "N 2\n\na < b c d"
    assert texts[8] == texts[9] == "" and texts[None] == "plain"
    assert texts[11] == "One\n\nTwo"
    assert texts[10].startswith("WARC/1.1 long é") and texts[10].count("long") == 20_000
    assert main_text.extract_main_text(pages).count() == pages.count()


def texts_of(spark, bodies):
    """The main texts of made-up pages of one host, in order."""
    rows = [(i, f"http://a.example/{i}", f"<html>{body}</html>") for i, body in enumerate(bodies)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


@pytest.mark.parametrize("start, end", [
    ("<body class='single has-sidebar'><article>", "</article>"), ("<body><div class='content no-sidebar'>", "</div>"),
    ("<body><article class='post comments-open'>", "</article>"), ("<body><div class='sidebar-right'><div class='post'>", "</div></div>"),
    ("<body><div class='menu-layout'>", "</div>")])
def test_class_words_do_not_hide_the_article(spark, start, end):
    assert texts_of(spark, [f"{start}<p>Text {i}{end}<div class='sidebar'>S</div>" for i in range(4)]) == [f"Text {i}" for i in range(4)]


def test_outer_container_of_an_article_is_taken(spark):
    for names in [("title", "body"), ("head", "text"), ("a", "b"), ("x", "y")]:
        bodies = [f"<body><div class='post'><div class='post-{names[0]}'>T{i}</div><div class='post-{names[1]}'>Body {i}</div></div>" for i in range(3)]
        assert texts_of(spark, bodies) == [f"T{i}\n\nBody {i}" for i in range(3)]


@pytest.mark.parametrize("names", [(" class='c1'", " class='c2'", " class='c3'"), ("", "", "")])
def test_repeated_parts_with_neutral_names_are_removed(spark, names):
    menu, text, foot = names
    bodies = [f"<body><div{menu}>Home<p>About</div><div{text}><h1>T{i}</h1><p>Body {i}</div><div{foot}>All rights reserved</div>" for i in range(4)]
    assert texts_of(spark, bodies) == [f"T{i}\n\nBody {i}" for i in range(4)]


COMMENTS = "<div id='comments'>" + "<article class='comment'><p>{0} is what I think of this, and at length, as always, dear writer.</p></article>" * 3 + "</div>"


@pytest.mark.parametrize("page, text", [
    ("<article class='post'><p>Story {0}.</p></article>" + COMMENTS, "Story {0}."),
    ("<article class='post'><p>Story {0}.</p>" + COMMENTS + "</article>", "Story {0}."),
    ("<div class='c1'><p>Story {0}.</p></div>" + COMMENTS, "Story {0}."),
    ("<article><section id='search'><p>How to search {0}.</p></section><section id='login'><p>And log in, {0}.</p></section></article>",
     "How to search {0}.\n\nAnd log in, {0}."),
    ("<article><p>Story {0}.</p><p class='advert'>Buy {0}!</p><p>More.</p></article>", "Story {0}.\n\nMore."),
    ("<article><p title=don't>It's {0}.</p><p>It's 'more'.</p></article>", "It's {0}.\n\nIt's 'more'."),
    ("<article><table><tr><td>One</td><td>{0}</td></tr></table></article>", "One {0}"),
    ("I have {0} and <3 cats", "I have {0} and <3 cats"),
    ("<div id='comments'><p>All {0} is in here.</p></div>", "All {0} is in here."),
])
def test_articles_stay_whole_and_comments_go(spark, page, text):
    """Made-up pages of one host, and one page alone."""
    for names in (["Ann"], ["Ann", "Bob", "Cid", "Dan"]):
        pages = spark.createDataFrame([(i, "http://a.example/", page.format(n)) for i, n in enumerate(names)], "page_id long, url string, html string")
        found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
        assert found == {i: text.format(n) for i, n in enumerate(names)}


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("example.com", "/de/", "allow")],
                                  "host string, path string, verdict string")
    cases = {
        "http://WWW.Example.net/en/1?q=/x": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://a.example.com/de/x/y#z": ("a.example.com", "/de/x/y", "example.com/de/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    judged = url_rules.judge_urls(rows.unionAll(rows), rules).orderBy("page_id").collect()
    assert [tuple(r[1:]) for r in judged[::2]] == list(cases.values()) == [tuple(r[1:]) for r in judged[1::2]]
    assert url_rules.judge_urls(rows.limit(0), rules).collect() == []
    assert {r.verdict for r in url_rules.judge_urls(rows, rules.limit(0)).collect()} == {"allow"}


def test_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((300, 16))
    vectors = [*centres, *(centres[:40] + 0.03 * rng.standard_normal((40, 16))), *(centres[0] + 0.05 * rng.standard_normal((400, 16))), centres[7], centres[7]]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.float32(vectors))]
    random.Random(1).shuffle(rows)
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [float("nan")] * 16), (2004, [None, 1.0]), (2005, [float("inf"), 1.0]), (2006, [1.0, 1.0]), (2006, [1.0, 1.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, node string")
    found = {(r.vec_id, r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(table).collect()}

    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    names = np.array([i for i, _ in rows])
    while True:
        least = np.where(linked, names, 1 << 40).min(axis=1)
        if (least == names).all():
            break
        names = least
    expected = {(i, int(n) - 1, int(c)) for (i, _), n, c in zip(rows, linked.sum(axis=1), names)}
    assert found == expected | {(i, 0, i) for i in range(2000, 2006)} | {(2006, 1, 2006)}
    assert embeddings.near_duplicate_vectors(table.limit(0)).collect() == []


def test_groups_larger_than_a_list_are_joined(spark):
    """Each vector has more neighbours in its own group than a list holds; the other group is still within reach."""
    rng = np.random.default_rng(8)
    first, second = np.eye(64)[0], 0.965 * np.eye(64)[0] + np.sqrt(1 - 0.965 ** 2) * np.eye(64)[1]
    vectors = [c + 0.005 * rng.standard_normal(64) for c in (first, second) for _ in range(20)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = unit @ unit.T >= 0.95
    assert linked[:20, 20:].any() and linked[:20, :20].all() and (unit[:20] @ unit[:20].T).min() > (unit[:20] @ unit[20:].T).max()
    found = embeddings.near_duplicate_vectors(table).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, int(n) - 1, 0) for i, n in enumerate(linked.sum(axis=1))}


def test_few_links_among_many_alike_vectors_are_found(spark):
    """All vectors lie in a narrow cone, so projections hardly tell the few pairs above the threshold from others."""
    rng = np.random.default_rng(4)
    sides = rng.standard_normal((6000, 256))
    sides[-10:] = 0.45 * sides[:10] + 0.89 * sides[-10:]
    sides /= np.linalg.norm(sides, axis=1, keepdims=True)
    vectors = np.hstack([np.full((6000, 1), 3.5), sides])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = embeddings.near_duplicate_vectors(table).where("n_links > 0").collect()
    assert 20 <= (links > 0).sum() < 60
    assert {r.vec_id: r.n_links for r in found} == {i: n for i, n in enumerate(links.tolist()) if n}


def test_neighbour_lists_are_merged_without_comparing_all_entries(spark):
    """The best of several lists: copies count once, equal cosines of other nodes don't; no list stays empty."""
    lists = [(1, [(0.9, 2), (0.5, 3)]), (1, [(0.9, 2), (0.9, 4)]), (1, [(0.9, 2), (-1.0, 5)]), (2, []), (3, [(0.1 * i, i) for i in range(9)] * 2), (3, [(-0.1 * i, i) for i in range(9)])]
    merged = embeddings._merged(spark.createDataFrame(lists, embeddings._LISTS).repartition(3))
    found = {row.node: [tuple(x) for x in row.near] for row in merged.collect()}
    best = lambda node: sorted({x for n, near in lists if n == node for x in near}, reverse=True)[:embeddings.LIST_SIZE]
    assert found == {node: best(node) for node in (1, 2, 3)} and len(found[3]) == embeddings.LIST_SIZE
    assert "array_distinct" not in merged._jdf.queryExecution().executedPlan().toString()
