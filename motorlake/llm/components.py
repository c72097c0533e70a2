"""Connected components of a link table, as alternating star contractions.

Every round replaces links by links to the smallest neighbour, first from
each node to its larger neighbours and then from each node to its smaller
ones, until nothing changes.  Groups of any size shrink to stars in a number
of rounds that grows with the logarithm of their diameter; no neighbour list
is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.operators.ids import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it sees."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _merge_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; links run from a down to b."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that has a link.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links don't matter, rows with a null are ignored.  An
    empty table gives an empty result.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        links = materialize(_merge_smaller(_to_smallest(links)))
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.unionByName(centres)
