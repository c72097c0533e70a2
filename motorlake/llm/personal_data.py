"""Find personal data in texts by anchor expansion.

One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs,
digits, URL schemes and words that announce an account.  From each anchor a
small deterministic parser expands to the boundaries of the address or number
and validates it.  Nothing else of the text is looked at twice, and each
kind's spans are leftmost and don't overlap.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order spans are listed.  The first four have fixed patterns; the others come with the anchors.
KINDS = ("email", "ip", "card", "phone", "iban", "account", "login")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters of an IBAN by country.
_IBAN_SIZES = {country: int(size) for size, countries in (x.split(":") for x in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA "
    "23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM "
    "28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU 31:MT,SC 32:LC 33:RU").split()) for country in countries.split(",")}
_ACCOUNT = re.compile(r"(?: (?:number|no\.?|nr\.?))?[ :#]{1,3}([0-9](?:[ -]?[0-9]){5,17})(?![ -]?[0-9])")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@")

_DIGITS = re.compile(r"[0-9]+")
_CUES = ("account", "acct", "passport", "kontonummer", "cuenta", "compte")


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for text in "0123456789":
        found.add_word(text, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    found.add_word("://", ("scheme", 3))
    for cue in _CUES:
        for text in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(text, ("cue", len(text)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _iban_valid(text: str) -> bool:
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _iban_end(text: str, start: int, end: int) -> int | None:
    """Where the IBAN at ``start`` ends: upper-case words may follow it up to ``end``.

    The country's length goes first, then each end of a group from the last.
    """
    ends = [at for at in range(end, start + 14, -1) if at == end or text[at] == " "]
    size = _IBAN_SIZES.get(text[start:start + 2])
    ends.sort(key=lambda at: at - start - text.count(" ", start, at) != size)
    return next((at for at in ends if _iban_valid(text[start:at])), None)


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data in a text, by kind and then start."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the next span of a kind may start
    run_end = 0

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            spans[kind].append((start, end))

    for last, (anchor, length) in anchors.iter(text):
        at = last + 1 - length
        if anchor == "digit":
            if at < run_end and at != free["ip"] and at != free["card"]:
                continue  # inside a run of digits that was parsed from its start
            run_end = _DIGITS.match(text, at).end()
            if at >= free["ip"] and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")))
            if at >= free["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 16 <= len(digits) <= 19 and _luhn(digits))
            start = at - 2
            if start >= free["iban"] and text[start:at].isupper() and not text[start - 1:start].isalnum():
                if (m := _IBAN.match(text, start)) and (end := _iban_end(text, start, m.end())):
                    take("iban", start, end)
        elif anchor == "at":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end())
        elif anchor == "plus":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 8 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "cue":
            if m := _ACCOUNT.match(text, last + 1):
                take("account", *m.span(1))
        elif m := _LOGIN.match(text, last + 1):
            take("login", last + 1, m.end() - 1)
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (array of kind, start, end) of every document's whole text.

    Positions count code points and ``end`` is exclusive.  Kinds: ``email``,
    ``ip`` (IPv4), ``card`` (16 to 19 digits that pass the Luhn check), ``phone``
    (international, 8 to 15 digits), ``iban`` (valid check digits), ``account`` (6 to 18
    digits after a word that announces an account or passport) and ``login``
    (user and password in a URL).  A null or empty text has no spans.  Other
    columns are ignored; repeated rows give repeated results.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _anchors()
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(text.as_py() or "", anchors)]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, spans array<struct<kind:string,start:long,end:long>>")


def _redacted(text: str | None, anchors: ahocorasick.Automaton) -> str | None:
    if not text or not (spans := find_spans(text, anchors)):
        return text
    pieces, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            pieces += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(pieces) + text[done:]


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, like ``[EMAIL]``.

    Overlapping pieces are replaced as one.  Texts without any, null ones
    included, and all other columns stay as they are, except that ``n_chars``,
    where there is one, is the new text's length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Callable = _anchors()
        for batch in batches:
            old = batch.column("text")
            new = [_redacted(text.as_py(), anchors) for text in old]
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array(new, old.type)
            if "n_chars" in columns:
                kept = columns["n_chars"]
                sizes = [n.as_py() if a.as_py() == b else len(b) for n, a, b in zip(kept, old, new)]
                columns["n_chars"] = pa.array(sizes, kept.type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, docs.schema)
