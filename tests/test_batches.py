"""Totals merge, report refresh and the JDBC exchange."""

import uuid

import pytest
from pyspark.sql import functions as F

from motorlake.plans import jobs, refresh, upsert
from motorlake.sources.tables import read_cars, read_sales
from tests.helpers import normalize


def rows(df):
    return normalize([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("cuts", [[], [3000], [10, 4000, 4001, 8000]])
def test_merge_in_any_split_equals_full_totals(spark, data_dir, scratch_dir, cuts):
    folder = f"{data_dir}/odd"
    sales = read_sales(spark, folder)
    bounds = [0] + cuts + [10**12]
    for lo, hi in zip(bounds, bounds[1:]):
        batch = sales.where((F.col("Id") > lo) & (F.col("Id") <= hi))
        assert upsert.merge_batch(spark, scratch_dir, batch, f"{lo}-{hi}")
    assert not upsert.merge_batch(spark, scratch_dir, batch, f"{lo}-{hi}")
    assert rows(upsert.stored_totals(spark, scratch_dir)) == rows(jobs.sales_by_country_model(spark, folder))


def test_merge_null_rules(spark, scratch_dir):
    schema = "Id long, Country string, Make string, Model string, Year int, Review_Score double, Sales_Volume int"
    first = spark.createDataFrame([(1, "USA", "A", None, 2020, 1.0, None),
                                   (2, "USA", "B", "X", 2020, 1.0, 5)], schema)
    second = spark.createDataFrame([(3, "USA", "A", None, 2021, 1.0, 4),
                                    (4, "USA", "B", "X", 2021, 1.0, None)], schema)
    upsert.merge_batch(spark, scratch_dir, first, "a")
    upsert.merge_batch(spark, scratch_dir, second, "b")
    assert rows(upsert.stored_totals(spark, scratch_dir)) == normalize(
        [("USA", "A", None, 4), ("USA", "B", "X", 5)])


def test_refresh_matches_direct_reports(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/odd"
    summary = refresh.refresh_reports(spark, read_sales(spark, folder), read_cars(spark, folder),
                                      scratch_dir)
    assert {r.report for r in summary.collect()} == set(refresh.REPORT_NAMES)
    for name in refresh.REPORT_NAMES:
        written = refresh.read_report(spark, scratch_dir, name)
        assert rows(written) == rows(getattr(jobs, name)(spark, folder)), name


def test_refresh_twice_keeps_earlier_versions(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    sales, cars = read_sales(spark, folder), read_cars(spark, folder)
    first = {r.report: r.location for r in refresh.refresh_reports(spark, sales, cars, scratch_dir).collect()}
    second = {r.report: r.location for r in refresh.refresh_reports(spark, sales, cars, scratch_dir).collect()}
    for name in refresh.REPORT_NAMES:
        assert first[name] != second[name]
        assert rows(spark.read.parquet(first[name])) == rows(spark.read.parquet(second[name]))
