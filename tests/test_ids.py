"""Gap-free consecutive ids over many partitions."""

from pyspark.sql import functions as F

from motorlake.operators.ids import assign_consecutive_ids


def test_ids_follow_order_without_gaps(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    out = assign_consecutive_ids(df, [F.col("k")], "Id", base=F.lit(100))
    rows = sorted((r.k, r.Id) for r in out.collect())
    assert [i for _, i in rows] == list(range(101, 5101))


def test_ids_per_group(spark):
    df = spark.range(0, 3000, numPartitions=5).select(
        F.col("id").alias("k"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("g"))
    out = assign_consecutive_ids(df, [F.col("k")], "Id", group_col="g")
    for g in ["a", "b"]:
        rows = sorted((r.k, r.Id) for r in out.where(F.col("g") == g).collect())
        assert [i for _, i in rows] == list(range(1, len(rows) + 1))


def test_repeated_content_gets_distinct_ids(spark):
    df = spark.createDataFrame([("x", 1)] * 50 + [("y", 2)] * 50, "a string, n int")
    out = assign_consecutive_ids(df.withColumn("pos", F.monotonically_increasing_id()),
                                 [F.col("pos")], "Id")
    assert sorted(r.Id for r in out.collect()) == list(range(1, 101))
