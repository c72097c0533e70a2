"""Extract the main text of web pages by deducing each host's template.

Every page is read as a nesting of containers with texts in them.  A
container's role is its path of tags and classes, and a text's role is the
container's with the text itself.  Over all pages of a host, a text that is on
every page with its container is part of the host's template, and so is a
container without any other text.  What varies is content.  Of the containers
that hold at least half of it, tags and telling classes choose the slot of the
article, then size, then the outer one.  Its text is taken without the template
and the menus, forms, adverts and comments in it.  Reader comments never count
as content, however long they are.  A page that lacks the slot is
judged by its own tags, and one without any gives all that isn't template.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.url_rules import url_host
from motorlake.operators.ids import materialize

CONTAINERS = frozenset("html body head main article section header footer nav aside div form ul ol dl table "
                       "figure fieldset details dialog".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr caption figcaption blockquote pre address hr summary".split())
SKIPPED = frozenset("head nav footer aside form dialog".split())
#: Tags that hold the article or are it, whatever their classes say.
HOLDERS = frozenset("html body main article".split())
#: Words in a class, id or role that mark what is no part of an article.
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement banner sponsored promo promotion cookie cookies consent notice notices "
                        "sidebar menu nav navigation breadcrumb breadcrumbs footer comment comments disqus reply replies share "
                        "sharing social related recommended newsletter subscribe popup modal login search".split())
#: Those of them that mark reader comments, also on an article tag.
COMMENT_WORDS = frozenset("comment comments disqus reply replies".split())
#: Those of them that mark an advert, also on a single paragraph.
ADVERT_WORDS = frozenset("ad ads advert adverts advertisement banner sponsored promo promotion".split())
ARTICLE_WORDS = frozenset("article articlebody main content maincontent post entry story".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|button|object)\b(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+)>"
    r"|<[!?][^>]*>", re.S | re.I)
_OPEN_END = re.compile(r"<[a-zA-Z/!?]")
_MARKS = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_NAME = re.compile(r"[a-z]+[0-9]{0,3}")
#: Classes like has-sidebar or comments-open tell what is elsewhere in the page.
_STATE = re.compile(r"(?:^|[-_])(?:has|no|with|without|open|closed|enabled|disabled)(?:[-_]|$)")
#: A text is template only if at least so many pages have it.
_REPEATS = 3


def _any_word(marks: str, words: frozenset[str]) -> bool:
    """Whether a class, id or role names one of ``words`` as what the tag holds."""
    return any(not words.isdisjoint(_WORD.findall(x)) for x in marks.split() if not _STATE.search(x))


class Container(NamedTuple):
    """A container of a page; ``rank`` is how much it looks like the article, 0 for not at all.

    ``comment`` is true for reader comments and all containers in them.
    """

    role: int
    parent: int
    depth: int
    rank: int
    skipped: bool
    aside: bool
    comment: bool


class Page:
    """A page's containers, outer ones first, and its blocks of text with the place of their container."""

    def __init__(self, html: str):
        self.containers = [Container(0, 0, 0, 0, False, False, False)]
        self.blocks: list[tuple[int, str]] = []
        # Of each open container: tag, place, and whether it is in a skipped, aside or article-like one.
        around: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, False)]
        open_tags: dict[str, int] = {}
        texts: list[str] = []
        at = 0
        advert = False  # the current paragraph is one

        def end_block() -> None:
            if texts and not advert and (text := " ".join(unescape("".join(texts)).split())):
                self.blocks.append((around[-1][1], text))
            texts.clear()

        for token in _TOKEN.finditer(html):
            if token.start() > at:
                texts.append(html[at:token.start()])
            at = token.end()
            tag = (token[3] or "").lower()
            if tag in ("br", "td", "th"):
                texts.append("\n")
            if tag not in BLOCKS:
                continue
            end_block()
            named = [(name.lower(), "".join(values).lower()) for name, *values in _MARKS.findall(token[4])] if token[4] and not token[2] else []
            marks = " ".join(value for _, value in named)
            # The id of a section or paragraph is its heading's, not what it is for.
            telling = " ".join(value for name, value in named if name != "id")
            advert = tag not in CONTAINERS and _any_word(telling, ADVERT_WORDS)
            if tag not in CONTAINERS:
                continue
            if not token[2]:
                words = set(_WORD.findall(marks))
                _, parent, in_skipped, in_aside, inside = around[-1]
                outer = self.containers[parent]
                role = xxhash.xxh3_64_intdigest(f"{tag} {' '.join(sorted(set(_NAME.findall(marks))))}", seed=outer.role) >> 1
                # A heading group inside an article is part of it; the page's own header is not.
                skipped = tag in SKIPPED or (tag == "header" and not inside)
                comment = tag in ("article", *(CONTAINERS - HOLDERS)) and _any_word(marks, COMMENT_WORDS)
                aside = comment or (tag not in HOLDERS and _any_word(telling if tag == "section" and inside else marks, ASIDE_WORDS))
                comment = comment or outer.comment
                in_skipped, in_aside = in_skipped or skipped, in_aside or aside
                looks = 2 if tag == "article" else int(tag == "main" or bool(words & ARTICLE_WORDS))
                rank = 0 if in_skipped or comment or not looks else looks if in_aside else looks + 2
                around.append((tag, len(self.containers), in_skipped, in_aside, inside or rank > 0))
                self.containers.append(Container(role, parent, outer.depth + 1, rank, skipped, aside, comment))
                open_tags[tag] = open_tags.get(tag, 0) + 1
            elif open_tags.get(tag):
                while True:
                    closed = around.pop()[0]
                    open_tags[closed] -= 1
                    if closed == tag:
                        break
        if at < len(html) and not _OPEN_END.match(html, at):
            texts.append(html[at:])
        end_block()
        if all(self.containers[place].comment for place, _ in self.blocks):
            # Something else than comments has that name here.
            self.containers = [x._replace(comment=False) for x in self.containers]

    def tokens(self) -> dict[int, list[int]]:
        """``[parent's role, depth, rank, occurrences, characters]`` by role; a text's rank is -1. Skipped parts are left out."""
        found: dict[int, list[int]] = {}
        skipped: list[bool] = []
        for x in self.containers:
            skipped.append(x.skipped or (x.depth > 0 and skipped[x.parent]))
            if not skipped[-1]:
                entry = found.setdefault(x.role, [self.containers[x.parent].role, x.depth, 0, 0, 0])
                entry[2], entry[3] = max(entry[2], x.rank), entry[3] + 1
        for place, text in self.blocks:
            x = self.containers[place]
            if not skipped[place] and not x.comment:
                found[x.role][4] += len(text)
                entry = found.setdefault(text_role(x.role, text), [x.role, x.depth + 1, -1, 0, 0])
                entry[3], entry[4] = entry[3] + 1, entry[4] + len(text)
        return found

    def text(self, slot: int | None = None, template: Collection[int] = ()) -> str:
        """The blocks in ``slot``, or else in the page's most article-like containers, or else all, without asides and template."""
        sizes = [0] * len(self.containers)
        for place, text in self.blocks:
            sizes[place] += 0 if self.containers[place].comment else len(text)
        for i in range(len(sizes) - 1, 0, -1):
            if not self.containers[i].skipped:
                sizes[self.containers[i].parent] += sizes[i]
        wanted = {i for i, x in enumerate(self.containers) if x.role == slot and sizes[i]}
        if not wanted:
            best = max((x.rank for x, size in zip(self.containers, sizes) if size), default=0)
            wanted = {i for i, x in enumerate(self.containers) if best and x.rank == best}
        everything = not wanted
        for strict in (True, False):
            taken = [everything]
            for i, x in enumerate(self.containers[1:], 1):
                # Without an article-like container, one with most of the text holds the article, whatever its name.
                aside = x.aside and not (everything and 2 * sizes[i] > sizes[0])
                taken.append(i in wanted or (taken[x.parent] and not x.skipped and not (strict and (aside or x.role in template))))
            texts = [text for place, text in self.blocks if taken[place]
                     and not (strict and everything and template and text_role(self.containers[place].role, text) in template)]
            if texts:
                break
        return "\n\n".join(texts)


def text_role(container: int, text: str) -> int:
    """The role of a text in a container with the role given."""
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace"), seed=container + 1) >> 1


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each role of each page; ``page`` tells different pages apart."""
    for batch in batches:
        for at in range(0, len(batch), 256):
            rows = []
            some = batch.slice(at, 256)
            for host, html in zip(some.column("host").to_pylist(), some.column("html")):
                html = html.as_py() or ""
                page = xxhash.xxh3_64_intdigest(html.encode("utf-8", "replace")) >> 1
                rows += [(host, page, role, *entry) for role, entry in Page(html).tokens().items()]
            columns = zip(*rows) if rows else [[]] * 8
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i else pa.string()) for i, c in enumerate(columns)],
                                             ["host", "page", "role", "parent", "depth", "rank", "n", "size"])


def _deduce(roles: pa.Table) -> pa.Table:
    """The slot and template of one host from its containers and the texts that all pages with their container have."""
    rows = roles.to_pylist()
    varying = {r["role"]: r["size"] for r in rows if r["rank"] >= 0}
    template = [r["role"] for r in rows if r["rank"] < 0]
    fixed = set()
    for r in rows:
        if r["rank"] < 0:
            varying[r["parent"]] -= r["size"]
            fixed.add(r["parent"])
    containers = sorted((r for r in rows if r["rank"] >= 0), key=lambda r: -r["depth"])
    for r in containers:
        if r["depth"]:
            varying[r["parent"]] += varying[r["role"]]
            if r["role"] in fixed:
                fixed.add(r["parent"])
    template += [r["role"] for r in containers if r["depth"] and not r["rank"] and r["role"] in fixed and not varying[r["role"]]]
    held = [(r["rank"], varying[r["role"]], -r["depth"], r["role"]) for r in containers
            if r["rank"] and r["most"] == 1 and 2 * varying[r["role"]] >= varying[0] > 0]
    return pa.table({"host": pa.array([rows[0]["host"]], pa.string()), "slot": pa.array([max(held)[-1] if held else None], pa.int64()),
                     "template": pa.array([template], pa.list_(pa.int64()))})


def host_templates(pages: DataFrame) -> DataFrame:
    """Each host's template: ``host``, ``slot`` (the role that holds the article, or null) and ``template`` (roles of what repeats).

    ``pages`` has ``host`` and ``html``.
    """
    found = pages.select("host", "html").mapInArrow(
        _tokens, "host string, page long, role long, parent long, depth long, rank long, n long, size long")
    roles = found.groupBy("host", "role").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.max("rank").alias("rank"), F.max("n").alias("most"),
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("pages"), (F.min("page") != F.max("page")).alias("differ"))
    roles = materialize(roles.where((F.col("rank") >= 0) | (F.col("differ") & (F.col("pages") >= _REPEATS))))
    containers = roles.where("rank >= 0")
    holders = containers.select("host", F.col("role").alias("parent"), "pages")
    fixed = roles.where("rank < 0").join(holders, ["host", "parent", "pages"], "left_semi")
    return (containers.unionByName(fixed).groupBy("host")
            .applyInArrow(_deduce, "host string, slot long, template array<long>"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of every row's whole ``html``.

    Blocks (paragraphs, headings, list items, table rows) are in page order with
    an empty line between them; white space in a block is one space, and
    character references are decoded.  A null or empty page, or one without
    text, gives an empty text.  Pages without a host form a host of their own.
    Other columns are ignored; repeated rows give repeated results.
    """
    pages = pages.select("page_id", "url", "html", url_host().alias("host"))
    templates = host_templates(pages).withColumnRenamed("host", "_host")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html.as_py() or "").text(slot.as_py(), frozenset(template.as_py() or ()))
                     for html, slot, template in zip(batch.column("html"), batch.column("slot"), batch.column("template"))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    joined = pages.join(templates, F.col("host") == F.col("_host"), "left").select("page_id", "url", "html", "slot", "template")
    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"page_id {kind}, url string, text string")
