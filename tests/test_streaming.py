"""Streaming totals and CSV ingest across a stop and restart."""

import os

import pytest

from motorlake.operators import joins
from motorlake.plans import jobs
from motorlake.schemas import CAR_DATA_SCHEMA, CONSUMER_DATA_SCHEMA
from motorlake.sources.tables import read_cars, read_sales
from motorlake.streaming import sales_stream as S
from tests.helpers import normalize


def rows(df):
    return normalize([tuple(r) for r in df.collect()])


def test_totals_survive_restart(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/odd"
    sales = read_sales(spark, folder)
    arrivals, out, ckpt = (os.path.join(scratch_dir, x) for x in ("in", "out", "ckpt"))
    out2, ckpt2 = os.path.join(scratch_dir, "out2"), os.path.join(scratch_dir, "ckpt2")
    cars = read_cars(spark, folder)
    halves = [sales.where("Id % 2 = 0"), sales.where("Id % 2 = 1")]
    for i, part in enumerate(halves):
        part.repartition(3).write.parquet(f"{arrivals}/wave{i}")
        S.start_country_model_totals(spark, f"{arrivals}/*", out, ckpt, max_files_per_trigger=2,
                                     available_now=True).awaitTermination()
        S.start_year_engine_totals(spark, f"{arrivals}/*", cars, out2, ckpt2,
                                   available_now=True).awaitTermination()
    assert rows(S.read_totals(spark, out)) == rows(jobs.sales_by_country_model(spark, folder))
    assert rows(S.read_totals(spark, out2)) == rows(jobs.sales_by_year_engine(spark, folder))


@pytest.mark.parametrize("broadcast_rows, join", [(100_000, "BroadcastHashJoin"), (0, "ShuffledHashJoin")])
def test_yearly_totals_do_not_sort_arriving_rows(spark, scratch_dir, monkeypatch, capsys, broadcast_rows, join):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    sales = spark.createDataFrame([(1, "USA", "A", "X", 2020, 1.5, 3), (2, None, "A", "X", 2020, None, 4), (3, "USA", "A", "Y", 2021, 2.0, None),
                                   (4, "USA", None, "X", 2021, 2.0, 9), (5, "USA", "B", "X", 2021, 2.0, 9)], CONSUMER_DATA_SCHEMA)
    cars = spark.createDataFrame([(1, "A", "X", 2019, 10, "Electric"), (2, "A", "X", 2020, 20, "Electric"), (3, "A", "X", 2020, 20, None),
                                  (4, "A", "Y", 2020, 20, "Thermal"), (5, None, "X", 2020, 20, "Thermal")], CAR_DATA_SCHEMA)
    arrivals, out, ckpt = (os.path.join(scratch_dir, x) for x in ("in", "out", "ckpt"))
    sales.write.parquet(arrivals)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query = S.start_year_engine_totals(spark, arrivals, cars, out, ckpt, available_now=True)
        query.awaitTermination()
        query.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert join in plan and "SortMergeJoin" not in plan
    assert rows(S.read_totals(spark, out)) == normalize([(2020, "Electric", 14), (2020, None, 7), (2021, "Thermal", None)])
