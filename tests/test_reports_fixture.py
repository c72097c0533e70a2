"""Reports on a small hand-worked catalogue and sales table."""

import pytest

from motorlake.plans import reports
from motorlake.schemas import CAR_DATA_SCHEMA, CONSUMER_DATA_SCHEMA
from tests.helpers import normalize

# A small made-up catalogue and sales table, worked out by hand.
CARS = [
    (1, "Arno", "One", 2019, 10000, "Electric"),
    (2, "Arno", "One", 2020, 20000, "Electric"),
    (3, "Arno", "One", 2021, 60000, "Thermal"),
    (4, "Brio", "500", 2020, 30000, "Thermal"),
    (5, "Brio", "One", 2020, 40000, "Electric"),
    (6, "Cora", "Unsold", 2020, 90000, "Gas"),
]
SALES = [
    (1, "USA", "Arno", "One", 2021, 4.0, 10),
    (2, "USA", "Arno", "One", 2022, 2.0, 5),
    (3, "France", "Arno", "One", 2021, 3.0, 15),
    (4, "USA", "Brio", "500", 2021, 5.0, 7),
    (5, "Japan", "Brio", "500", 2022, None, None),
    (6, "USA", "Brio", "One", 2022, 1.0, 0),
    (7, "USA", "Dax", None, 2021, 2.0, 3),
    (8, "France", "Dax", None, 2021, 2.0, 4),
]


@pytest.fixture(scope="module")
def tables(spark):
    cars = spark.createDataFrame(CARS, CAR_DATA_SCHEMA)
    sales = spark.createDataFrame(SALES, CONSUMER_DATA_SCHEMA)
    return sales, cars


def rows(df):
    return normalize([tuple(r) for r in df.collect()], 6)


def test_sales_by_country_model(tables):
    sales, _ = tables
    df = reports.sales_by_country_model(sales)
    assert df.columns == ["Country", "Make", "Model", "total_cars"]
    assert rows(df) == normalize([
        ("USA", "Arno", "One", 15), ("France", "Arno", "One", 15), ("USA", "Brio", "500", 7),
        ("Japan", "Brio", "500", None), ("USA", "Brio", "One", 0), ("USA", "Dax", None, 3),
        ("France", "Dax", None, 4),
    ])


def test_top_country_tie_and_null_total(tables):
    sales, _ = tables
    df = reports.top_country_per_model(sales)
    assert df.columns == ["Country", "Make", "Model", "sv", "row_number"]
    assert rows(df) == normalize([
        ("France", "Arno", "One", 15, 1), ("Japan", "Brio", "500", None, 1),
        ("USA", "Brio", "One", 0, 1), ("France", "Dax", None, 4, 1),
    ])


def test_country_rank_runs_one_to_n(tables):
    sales, _ = tables
    df = reports.country_rank_per_model(sales)
    got = {(r.Country, r.Make, r.Model): r.rank_in_model for r in df.collect()}
    assert got[("France", "Arno", "One")] == 1 and got[("USA", "Arno", "One")] == 2
    assert got[("Japan", "Brio", "500")] == 1 and got[("USA", "Brio", "500")] == 2
    top = {(r.Country, r.Make, r.Model) for r in reports.top_country_per_model(sales).collect()}
    assert top == {k for k, v in got.items() if v == 1}


def test_models_sold_in_not_in(tables):
    sales, _ = tables
    df = reports.models_sold_in_not_in(sales)
    assert df.columns == ["Model", "Make"]
    assert rows(df) == normalize([("500", "Brio"), ("One", "Brio"), (None, "Dax")])


def test_avg_price_weights_pairs(tables):
    sales, cars = tables
    df = reports.avg_price_by_country_engine(sales, cars)
    assert df.columns == ["Country", "Engine_Type", "avg"]
    assert rows(df) == normalize([
        ("USA", "Electric", 20000.0), ("USA", "Thermal", 50000.0),
        ("France", "Electric", 15000.0), ("France", "Thermal", 60000.0),
        ("Japan", "Thermal", 30000.0),
    ], 6)


def test_avg_review_by_engine(tables):
    sales, cars = tables
    df = reports.avg_review_by_engine(sales, cars)
    assert rows(df) == normalize([("Electric", 2.714286), ("Thermal", 3.5)], 6)


def test_sales_by_year_engine_fans_out_and_orders(tables):
    sales, cars = tables
    df = reports.sales_by_year_engine(sales, cars)
    got = [tuple(r) for r in df.collect()]
    assert got == [(2021, "Electric", 50), (2021, "Thermal", 32), (2022, "Electric", 10),
                   (2022, "Thermal", 5)]


def test_series_pivots_yearly_totals(tables):
    sales, cars = tables
    got = [tuple(r) for r in reports.sales_year_engine_series(sales, cars).collect()]
    assert got == [(2021, 50, 32), (2022, 10, 5)]


def test_pairs_fan_out(tables):
    sales, cars = tables
    pairs = reports.sales_catalogue_join(sales, cars)
    assert pairs.count() == 12
    assert pairs.where("sales_id = 1").count() == 3


def test_pairs_equal_with_salted_join(tables):
    sales, cars = tables
    from motorlake.operators.joins import pair_sales_with_catalogue
    salted = pair_sales_with_catalogue(sales, cars, tasks=100)
    plain = pair_sales_with_catalogue(sales, cars, tasks=1)
    assert rows(salted) == rows(plain)
