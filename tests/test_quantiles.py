"""Exact quantiles against Spark's own percentile, which holds all values of a group in one task."""

import random

from pyspark.sql import functions as F

from motorlake.operators.quantiles import exact_quantiles

QUANTILES = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]


def test_quantiles_equal_percentile(spark):
    rnd = random.Random(4)
    values = [("many", rnd.gauss(0, 1e6)) for _ in range(3000)] + [("ties", float(rnd.randrange(4))) for _ in range(2000)]
    values += [("one", 5.0), ("two", 1.0), ("two", 2.0), ("odd", float("nan")), ("odd", 1.0), ("odd", float("-inf")), ("none", None), ("ties", None)]
    df = spark.createDataFrame(values, "k string, x double").repartition(7)
    percentile = F.percentile("x", F.array(*[F.lit(q) for q in QUANTILES]))
    expected = df.where("x is not null").groupBy("k").agg(percentile.alias("quantiles"))
    found = exact_quantiles(df, ["k"], "x", QUANTILES)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) and found.count() == 5
    assert exact_quantiles(df.limit(0), ["k"], "x", QUANTILES).collect() == []
