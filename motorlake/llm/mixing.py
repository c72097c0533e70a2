"""Mix document sources to target weights, with built-in functions only.

Every source gets a share of all words by its weight, but at most a given
multiple of its own words; what it cannot take is shared among the others.
Documents are hashed into blocks.  A source's target is a whole number of
blocks plus part of one more, in as many passes over its blocks as needed.

The drawn blocks are dealt to output shards by a splitting tree: each node
holds so many block tickets of each source and sends a random, exactly sized
part of them to its left half, which is a multivariate hypergeometric draw.
Each shard then takes as many of a source's permuted blocks as it has tickets
for, so no block is drawn twice in a pass, and shuffles its documents locally.
Shards and blocks grow with the data, so each stays one task's work.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.operators.ids import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: There are 16 output shards, or as many as it takes for each to hold about so many words.
WORDS_PER_SHARD = 50_000_000
#: Documents are dealt to at least so many blocks, and to 8 for each shard.
LEAST_BLOCKS = 1024


def word_count(text: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(measured: DataFrame, weights: Sequence[int] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words, from rows with ``source`` and ``size``.

    The weights repeat over the sources in code point order, null last.  Targets
    add up to all words.  One above ``most`` times its source's words is cut to
    that, and the excess is shared by weight until none is above.  One row per
    source is sorted in one task.
    """
    totals = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    name = F.col("source").asc_nulls_last()
    turn = (F.row_number().over(Window.orderBy(name)) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    # Sources reach their limit in order of words per weight. `level` is the share of one unit of weight once
    # all before are at their limit; the first source that stays below its own limit has the right one.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), name)
    whole = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = (weighted.withColumn("turn", F.row_number().over(filling))
              .withColumn("level", (F.sum("source_size").over(whole) - full) / left))
    below = F.when(F.col("weight") * F.col("level") <= most * F.col("source_size"), F.struct("turn", "level"))
    target = F.least(most * F.col("source_size"), F.col("weight") * F.min(below).over(whole)["level"])
    return levels.select("source", "source_size", F.coalesce(target, F.lit(0.0)).cast("double").alias("target"))


def _deal(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """A shard for each of a source's ``quota`` tickets: ``source``, ``ticket`` (from 1, in shard order), ``shard``."""
    tickets = quotas.select("source", F.explode(F.sequence(F.lit(1), F.col("quota").cast("int"))).alias("ticket"),
                            F.lit(0).alias("low"), F.lit(shards).alias("high"))
    for level in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        draw = F.xxhash64(F.lit(seed), F.lit(level), "source", "ticket")
        place = F.row_number().over(Window.partitionBy("low").orderBy(draw, F.col("source").asc_nulls_last(), "ticket"))
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        to_left = F.round(F.count(F.lit(1)).over(Window.partitionBy("low")) * (middle - F.col("low")) / (F.col("high") - F.col("low")))
        tickets = (tickets.withColumn("middle", middle).withColumn("left", place <= to_left)
                   .select("source", "ticket",
                           F.when(F.col("high") - F.col("low") < 2, F.col("low")).when(F.col("left"), F.col("low")).otherwise(F.col("middle")).alias("low"),
                           F.when(F.col("high") - F.col("low") < 2, F.col("high")).when(F.col("left"), F.col("middle")).otherwise(F.col("high")).alias("high")))
    in_order = Window.partitionBy("source").orderBy("low", "ticket")
    return tickets.select("source", F.row_number().over(in_order).alias("ticket"), F.col("low").alias("shard"))


def draw_documents(measured: DataFrame, weights: Sequence[int] = (5, 2, 1), most: float = 3.0,
                   shards: int | None = None, seed: int = 17) -> DataFrame:
    """Every row with its source's ``source_size`` and ``target`` and what the mix draws of it.

    ``measured`` has ``doc_id``, ``source`` and ``size`` (words); other columns
    are kept unless they carry one of the new names.  ``draws`` holds one
    ``(pass, shard, words)`` for each time the document is drawn: all its words,
    except for the one document of a source where the target is reached, which
    gives its first words.  A null source is a source of its own, and documents without
    words are never drawn.  The same rows and seed give the same draws, and
    rows that agree in doc_id, source and size are interchangeable.
    """
    measured = measured.drop("source_size", "target", "draws", "_block")
    targets = materialize(source_targets(measured, weights, most))
    every = Window.partitionBy()
    shards = shards or max(16, (targets.agg(F.sum("source_size")).first()[0] or 0) // WORDS_PER_SHARD)
    share = F.col("source_size") / F.greatest(F.sum("source_size").over(every), F.lit(1))
    targets = targets.withColumn("_blocks", F.greatest(F.ceil(share * max(LEAST_BLOCKS, 8 * shards)), F.lit(1)))

    def of_source(x: DataFrame, y: DataFrame, *same: str) -> DataFrame:
        """``x`` with the columns of ``y`` for its source and the columns named."""
        y = y.withColumnRenamed("source", "_source")
        for name in same:
            y = y.withColumnRenamed(name, f"_{name}")
        on = F.col("source").eqNullSafe(F.col("_source"))
        for name in same:
            on = on & (F.col(name) == F.col(f"_{name}"))
        return x.join(y, on, "left").drop("_source", *(f"_{name}" for name in same))

    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.col("_blocks"))
    rows = of_source(measured, targets).withColumn("_block", block).drop("_blocks")

    blocks = rows.groupBy("source", "_block").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed + 1), "_block"), "_block")
    start = F.coalesce(F.sum("words").over(permuted.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    quota = F.least("source_size", F.round("target").cast("long") - F.col("pass") * F.col("source_size"))
    drawn = (blocks.withColumn("start", start)
             .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))))
             .withColumn("take", F.least("words", quota - F.col("start"))).where("take > 0"))
    number = F.row_number().over(Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed + 2), "pass", "_block"), "pass", "_block"))
    drawn = materialize(drawn.select("source", "_block", "pass", "take", "words", number.alias("ticket")))
    dealt = _deal(drawn.groupBy("source").agg(F.count(F.lit(1)).alias("quota")), shards, seed + 3)
    plan = (of_source(drawn, dealt, "ticket").groupBy("source", "_block")
            .agg(F.sort_array(F.collect_list(F.struct("pass", "shard", "take", "words"))).alias("_plan"),
                 F.max(F.col("take") < F.col("words")).alias("_cut")))
    rows = of_source(rows, materialize(plan), "_block")

    # Only a block that is taken in part needs its documents in order.
    in_block = (Window.partitionBy("source", "_block").orderBy(F.xxhash64(F.lit(seed + 4), "doc_id"), "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    whole = rows.where(~F.coalesce("_cut", F.lit(False))).withColumn("_before", F.lit(0).cast("long"))
    cut = rows.where("_cut").withColumn("_before", F.coalesce(F.sum("size").over(in_block), F.lit(0)))
    words = lambda d: F.when(d["take"] == d["words"], F.col("size")).otherwise(F.least("size", d["take"] - F.col("_before")))
    draws = F.transform("_plan", lambda d: F.struct(d["pass"].alias("pass"), d["shard"].alias("shard"), words(d).alias("words")))
    draws = F.filter(F.coalesce(draws, F.array().cast("array<struct<pass:int,shard:int,words:bigint>>")), lambda d: d["words"] > 0)
    return whole.unionByName(cut).withColumn("draws", draws).drop("_plan", "_cut", "_before", "_block")


def mix_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: float = 3.0,
                  shards: int | None = None, seed: int = 17) -> DataFrame:
    """The mixed documents: a row for each time one is drawn, dealt to ``mix_shard`` and shuffled in it.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are kept, and
    one named ``mix_shard`` is replaced.  Texts stay whole: the document in
    which a source's target is reached is taken if at least half of its words
    have room, so a source misses its target by half a document at most.
    """
    names = [c for c in docs.columns if c != "mix_shard"]
    packed = docs.select("doc_id", "source", word_count().alias("size"), F.struct(*names).alias("_row"))
    drawn = draw_documents(packed, weights, most, shards, seed).withColumn("_draw", F.explode("draws")) \
        .where(2 * F.col("_draw.words") >= F.col("size"))
    mixed = drawn.select("_row", F.col("_draw.shard").alias("mix_shard"), F.xxhash64(F.lit(seed), "doc_id", "_draw.pass").alias("_order"))
    return (mixed.repartition("mix_shard").sortWithinPartitions("mix_shard", "_order")
            .select("_row.*", "mix_shard"))
