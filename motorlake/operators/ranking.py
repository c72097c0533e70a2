"""Ranking within groups.

Rows are ranked by explicit sort expressions (with explicit NULL order), so
that results do not depend on an engine's default NULL placement.  The
window is partitioned by the group keys, so each group is ranked in one task;
callers apply it to already aggregated rows whose groups are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group of ``keys`` in ``order``.

    Numbers have no gaps or repeats, so ``order`` should end in a tie-breaker
    that makes it total.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def first_within(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """The first row of each group of ``keys`` in ``order``, numbered 1 in ``name``.

    The ``row_number() = 1`` filter lets Spark insert a partial per-group
    limit before the shuffle, so only one candidate row per group and map
    task crosses the network.
    """
    ranked = rank_within(df, keys, order, name)
    return ranked.where(F.col(name) == 1)
