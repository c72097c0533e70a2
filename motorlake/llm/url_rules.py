"""Judge URLs by host and path rules, with built-in functions only.

Each URL is expanded into the expressions a rule could be written as: every
suffix of its host's labels with every leading folder of its path.  The
expressions meet the rules in an equi-join on four bytes of their SHA-256
digests, and whole digests confirm the match, so lists of millions of rules
join like any other table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.col(url), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains.  Its path ends with ``/`` and fits every path that starts
    with it; a path without that ending fits only an equal path.  The longest
    rule (host and path together) wins, then the one with the longer host, then
    ``block``.  ``rule`` is null and ``verdict`` is ``otherwise`` where no rule
    fits, as for null URLs and those without ``://``.  Repeated rows are judged
    each; other columns are ignored.
    """
    depth = rules.select(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))).first()
    labels, folders = (depth[0] or 1), (depth[1] or 1)

    digest = lambda text: F.sha2(text, 256)
    listed = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict",
        digest(F.concat("host", "path")).alias("digest")).withColumn("short", F.substring("digest", 1, 8))

    parts = pages.select("page_id", url_host().alias("host"), url_path().alias("path"), F.monotonically_increasing_id().alias("row"))
    # No rule has more labels or folders than these, so longer expressions can't match.
    suffixes = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in range(1, labels + 1))))
    slashes = F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))
    prefix = lambda n: F.when(slashes >= n, F.concat(F.substring_index("path", "/", n), F.lit("/")))
    prefixes = F.array_distinct(F.array_compact(F.array(*(prefix(n) for n in range(1, folders + 1)), F.col("path"))))
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))
    asked = (parts.withColumn("asked", F.explode(expressions)).withColumn("asked", digest(F.col("asked")))
             .withColumn("asked_short", F.substring("asked", 1, 8)))
    found = asked.join(listed, (F.col("asked_short") == F.col("short")) & (F.col("asked") == F.col("digest")), "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule"), "host_length", F.col("verdict"), F.col("rule"))))
    return (found.groupBy("row").agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"),
                                     F.first("path").alias("path"), best.alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
