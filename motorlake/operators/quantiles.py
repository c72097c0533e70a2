"""Exact quantiles by distributed selection.

Distinct values are counted, dealt to tasks by value range and counted again
per range.  The ranges' running totals tell which few of them hold a wanted
rank, and only those are sorted.  No task ever holds all values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlake.operators.ids import materialize


def exact_quantiles(values: DataFrame, keys: list[str], value: str, quantiles: list[float]) -> DataFrame:
    """Each group's ``quantiles`` as an array of that name, beside its ``keys``.

    With sorted values v0 to v(n-1), a quantile q lies at position q * (n - 1),
    between neighbours in proportion.  NULL values are skipped and NaN is the
    largest value; a group without values has no row.  ``keys`` must not be NULL.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    ranged = materialize(counts.repartitionByRange(*keys, "_v").withColumn("_range", F.spark_partition_id()))

    # One row for each group and range.
    sizes = ranged.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sizes.select(*keys, "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"), "_size",
                          (F.sum("_size").over(Window.partitionBy(*keys)) - 1).alias("_last"))
    at = [F.col("_last") * F.lit(q) for q in quantiles]
    wanted = F.array(*[F.struct(F.lit(i).alias("number"), F.lit(upper).alias("upper"), rank.alias("rank"), position.alias("position"))
                       for i, position in enumerate(at) for upper, rank in ((False, F.floor(position)), (True, F.ceil(position)))])
    hit = ranges.withColumn("_wanted", F.filter(wanted, lambda w: (w["rank"] >= F.col("_start")) & (w["rank"] < F.col("_start") + F.col("_size")))) \
        .where(F.size("_wanted") > 0).drop("_size", "_last")

    by_value = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(hit, [*keys, "_range"]).withColumn("_end", F.col("_start") + F.sum("_n").over(by_value))
    found = ranked.select(*keys, "_v", F.explode(F.filter("_wanted", lambda w: (w["rank"] >= F.col("_end") - F.col("_n")) & (w["rank"] < F.col("_end")))).alias("w"))
    pairs = found.groupBy(*keys, F.col("w.number").alias("_number")).agg(
        F.max(F.when(~F.col("w.upper"), F.col("_v"))).alias("_low"), F.max(F.when(F.col("w.upper"), F.col("_v"))).alias("_high"),
        F.max("w.position").alias("_position"))
    part = F.col("_position") - F.floor("_position")
    between = F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise((1 - part) * F.col("_low") + part * F.col("_high"))
    return pairs.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(F.struct("_number", between.alias("v")))), lambda p: p["v"]).alias("quantiles"))
