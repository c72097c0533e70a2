"""One spelling for each name.

Values are spellings of one name if they agree in lower case and composed
Unicode form, with only letters, marks and numbers kept.  Each name takes its
most frequent spelling.  Only distinct values are normalized and compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.text import nfc


def spelling_key(column: Column) -> Column:
    """What all spellings of a name have in common; empty without any letter, mark or number."""
    return F.regexp_replace(nfc(F.lower(column)), r"[^\p{L}\p{M}\p{N}]", "")


def preferred_spellings(columns: list[DataFrame]) -> DataFrame:
    """``value`` and ``preferred`` for each value that should be written another way.

    ``columns`` are one-column tables whose values belong together.  A name's
    preferred spelling is the one in most rows, the first in code point order
    of equally frequent ones.  NULLs and values without a key are left out.
    """
    values = reduce(DataFrame.unionByName, [c.toDF("value").groupBy("value").count() for c in columns])
    counted = values.where("value is not null").groupBy("value").agg(F.sum("count").alias("n")) \
        .withColumn("key", spelling_key(F.col("value"))).where("key <> ''")
    preferred = counted.groupBy("key").agg(F.min(F.struct(-F.col("n"), "value"))["value"].alias("preferred"))
    return counted.join(preferred, "key").where("value <> preferred").select("value", "preferred")


def with_preferred_spelling(df: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """``df`` with the values of ``column`` replaced by their preferred spellings."""
    mapped = spellings.select(F.col("value").alias(column), F.col("preferred").alias("_preferred"))
    joined = df.join(mapped, column, "left")
    return joined.select(*[F.coalesce("_preferred", column).alias(c) if c == column else F.col(f"`{c}`") for c in df.columns])
