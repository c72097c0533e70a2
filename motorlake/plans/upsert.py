"""Merge batches of new sales rows into a stored table of per-country, per-model totals.

Merging adds a batch's totals to the stored totals with the same (Country,
Make, Model) - NULL matching NULL - and inserts unseen combinations.  Sums
skip NULLs, so a NULL batch total leaves a stored total unchanged and a
number added to a stored NULL gives the number.  Combinations are kept in
buckets by their hash.  A merge reads and rewrites only the buckets that the
batch has combinations in, and shuffles one row per combination and task.

Every batch has a token and is merged once: the merged buckets are written
as new versions (see :mod:`motorlake.sources.versions`) and recorded
together with the batch's token.  A rerun after a stop either
finds the token recorded and skips the batch, or merges it afresh from the
last recorded version, so no batch is added twice and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlake.operators.ids import materialize
from motorlake.plans.reports import sales_by_country_model
from motorlake.sources import versions
from motorlake.sources.tables import table_location

TOTALS = "sales_totals"
BUCKETS = 64

TOTALS_SCHEMA = T.StructType([
    T.StructField("Country", T.StringType(), True),
    T.StructField("Make", T.StringType(), True),
    T.StructField("Model", T.StringType(), True),
    T.StructField("total_cars", T.LongType(), True),
])


def merged_totals(stored: DataFrame, batch_totals: DataFrame) -> DataFrame:
    """Stored totals plus a batch's totals, per (Country, Make, Model)."""
    return stored.unionByName(batch_totals).groupBy(
        "Country", "Make", "Model"
    ).agg(F.sum("total_cars").cast("bigint").alias("total_cars"))


def merge_batch(spark: SparkSession, warehouse: str, batch_sales: DataFrame, token: str) -> bool:
    """Merge one batch of sales rows into the totals table; False if already merged.

    The merged totals become new versions of their buckets, recorded with the
    batch's token, so a batch whose versions are recorded is never added again.
    """
    root = table_location(warehouse, TOTALS)
    if versions.has_token(spark, root, token):
        return False
    bucket = F.pmod(F.hash("Country", "Make", "Model"), F.lit(BUCKETS)).alias("bucket")
    totals = materialize(sales_by_country_model(batch_sales))
    touched = sorted(row["bucket"] for row in totals.select(bucket).distinct().collect())
    stored = versions.read_buckets(spark, root, TOTALS_SCHEMA, touched)
    versions.publish_buckets(spark, merged_totals(stored, totals).select("*", bucket), root, token, touched)
    return True


def stored_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored totals table (empty before the first merge)."""
    return versions.read_buckets(spark, table_location(warehouse, TOTALS), TOTALS_SCHEMA)
