"""Join operators for the sales / catalogue relationship.

Sales rows and catalogue rows relate by exact ``(Make, Model)`` text; NULL
matches nothing and ``Year`` plays no part.  The relationship is many to many,
so the pair join fans out: a sale matching k catalogue rows appears k times.

Two ways keep that join cheap at scale:

* reports that only need aggregates over the pairs pre-aggregate *both* sides
  per key before joining (eager aggregation) and multiply by the other side's
  row counts, so the fan-out never materializes and a hot key is reduced by
  the map-side partial aggregate before any shuffle;
* the full pair join salts hot sales keys, so no single task receives one.

Arriving sales rows can't be reduced first, so :func:`lookup_join` looks their
keys up in the reduced catalogue without sorting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH_KEYS = ["Make", "Model"]

# Lookup tables up to this size go to every executor, about 10 MB of short rows.
BROADCAST_ROWS = 100_000


def with_match_keys(df: DataFrame) -> DataFrame:
    """Rows whose match keys are both present; NULL keys can never match."""
    return df.where(F.col("Make").isNotNull() & F.col("Model").isNotNull())


def hot_keys(df: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """Keys of ``df`` that hold more than one task's share of its rows, and their salt counts.

    A share is all rows divided by ``tasks``, so fewer than ``tasks`` keys can
    be hot and the result can always be broadcast.  ``_salts`` is the number of
    shares a key is spread over.
    """
    share = df.agg(F.greatest(F.count(F.lit(1)) / F.lit(tasks), F.lit(1.0))).scalar()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_share", share)
    return counts.where(F.col("_rows") > F.col("_share")).select(
        *keys, F.ceil(F.col("_rows") / F.col("_share")).cast("int").alias("_salts"))


def skew_safe_join(big: DataFrame, small: DataFrame, keys: list[str], salt_by: Column,
                   tasks: int | None = None) -> DataFrame:
    """Inner equi-join that splits hot keys of ``big`` over several tasks.

    Each row of a hot key on the big side gets a salt in ``[0, salts)``
    derived deterministically from ``salt_by`` (so a re-run task computes the
    same salt), and the small side's rows of that key are copied once per
    salt.  Other keys use salt 0 and are not copied, so every pair is produced
    exactly once.  ``keys`` must be non-NULL on both sides.  ``tasks`` is the number of
    tasks to spread the rows over, by default the session's shuffle partitions.
    """
    tasks = tasks or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_keys(big, keys, tasks))
    big_salted = (
        big.join(hot, keys, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(salt_by), F.col("_salts")).cast("int")
            ),
        )
        .drop("_salts")
    )
    small_salted = (
        small.join(hot, keys, "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
                    F.sequence(F.lit(0), F.col("_salts") - 1)
                )
            ),
        )
        .drop("_salts")
    )
    return big_salted.join(small_salted, keys + ["_salt"], "inner").drop("_salt")


def pair_sales_with_catalogue(sales: DataFrame, cars: DataFrame,
                              tasks: int | None = None) -> DataFrame:
    """Every (sales row, catalogue row) pair with equal Make and Model.

    Output columns: ``sales_id, car_id, Country, Make, Model, sales_year,
    Review_Score, Sales_Volume, car_year, Price, Engine_Type``.
    """
    s = with_match_keys(sales).select(
        F.col("Id").alias("sales_id"), "Country", "Make", "Model",
        F.col("Year").alias("sales_year"), "Review_Score", "Sales_Volume",
    )
    c = with_match_keys(cars).select(
        F.col("Id").alias("car_id"), "Make", "Model",
        F.col("Year").alias("car_year"), "Price", "Engine_Type",
    )
    joined = skew_safe_join(s, c, MATCH_KEYS, F.col("sales_id"), tasks)
    return joined.select(
        "sales_id", "car_id", "Country", "Make", "Model", "sales_year",
        "Review_Score", "Sales_Volume", "car_year", "Price", "Engine_Type",
    )


def eager_join(sales_agg: DataFrame, cars_agg: DataFrame) -> DataFrame:
    """Join per-key sales aggregates to per-key catalogue aggregates.

    Both inputs are already reduced to at most one row per key and grouping
    value; adaptive execution picks the join from their measured sizes.
    """
    return sales_agg.join(cars_agg, MATCH_KEYS, "inner")


def lookup_join(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Inner equi-join of many rows, also of a stream, with a smaller fixed table.

    ``lookup`` is copied to every executor, or split by key if it has more than
    ``BROADCAST_ROWS`` rows.  A task keeps its part of ``lookup`` only and passes
    ``rows`` through unsorted, so its memory doesn't grow with them.
    """
    small = lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(lookup.hint("broadcast" if small else "shuffle_hash"), keys)
