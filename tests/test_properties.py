"""Properties on random small tables: the Spark jobs equal brute-force Python over the pairs."""

from collections import defaultdict

import pytest

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from motorlake.operators.joins import pair_sales_with_catalogue
from motorlake.plans import reports
from motorlake.schemas import CAR_DATA_SCHEMA, CONSUMER_DATA_SCHEMA
from tests.helpers import normalize

MAKES = st.sampled_from(["A", "a", "B", None])
MODELS = st.sampled_from(["X", "X ", "Y", None])
ENGINES = st.sampled_from(["Electric", "Thermal", "electric", None])
COUNTRIES = st.sampled_from(["USA", "France", " USA", None])

CAR = st.tuples(MAKES, MODELS, st.sampled_from([2020, 2021, None]),
                st.one_of(st.none(), st.integers(0, 90000)), ENGINES)
SALE = st.tuples(COUNTRIES, MAKES, MODELS, st.sampled_from([2021, 2022, None]),
                 st.one_of(st.none(), st.sampled_from([0.0, 1.5, 4.0, 10.0])),
                 st.one_of(st.none(), st.integers(-5, 250000)))

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frames(spark, cars, sales):
    c = spark.createDataFrame([(i + 1,) + r for i, r in enumerate(cars)], CAR_DATA_SCHEMA)
    s = spark.createDataFrame([(i + 1,) + r for i, r in enumerate(sales)], CONSUMER_DATA_SCHEMA)
    return s, c


def pairs(cars, sales):
    return [(s, c) for s in sales for c in cars
            if s[1] is not None and s[2] is not None and s[1] == c[0] and s[2] == c[1]]


def nullsum(values):
    present = [v for v in values if v is not None]
    return sum(present) if present else None


def mean(values):
    present = [v for v in values if v is not None]
    return sum(present) / len(present) if present else None


def grouped(items, key, value, agg):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(value(item))
    return normalize([k + (agg(v),) for k, v in groups.items()], 6)


@SETTINGS
@given(st.lists(CAR, max_size=8), st.lists(SALE, max_size=25))
def test_joined_reports_equal_brute_force(spark, cars, sales):
    s, c = frames(spark, cars, sales)
    p = pairs(cars, sales)
    assert normalize([tuple(r) for r in reports.avg_price_by_country_engine(s, c).collect()], 6) == \
        grouped(p, lambda sc: (sc[0][0], sc[1][4]), lambda sc: sc[1][3], mean)
    assert normalize([tuple(r) for r in reports.avg_review_by_engine(s, c).collect()], 6) == \
        grouped(p, lambda sc: (sc[1][4],), lambda sc: sc[0][4], mean)
    assert normalize([tuple(r) for r in reports.sales_by_year_engine(s, c).collect()]) == \
        grouped(p, lambda sc: (sc[0][3], sc[1][4]), lambda sc: sc[0][5], nullsum)


@SETTINGS
@given(st.lists(CAR, max_size=6), st.lists(SALE, max_size=30))
def test_salted_pair_join_equals_brute_force(spark, cars, sales):
    s, c = frames(spark, cars, sales)
    salted = pair_sales_with_catalogue(s, c, tasks=10)
    got = sorted((r.sales_id, r.car_id) for r in salted.collect())
    expected = sorted((si + 1, ci + 1) for si, sv in enumerate(sales) for ci, cv in enumerate(cars)
                      if sv[1] is not None and sv[2] is not None and (sv[1], sv[2]) == (cv[0], cv[1]))
    assert got == expected


@SETTINGS
@given(st.lists(SALE, min_size=1, max_size=30))
def test_country_totals_and_ranking_laws(spark, sales):
    s, _ = frames(spark, [], sales)
    totals = [tuple(r) for r in reports.sales_by_country_model(s).collect()]
    assert normalize(totals) == grouped(sales, lambda r: (r[0], r[1], r[2]), lambda r: r[5], nullsum)
    ranks = reports.country_rank_per_model(s).collect()
    by_model = defaultdict(list)
    for r in ranks:
        by_model[(r.Make, r.Model)].append(r.rank_in_model)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_model.values())
    top = {(r.Country, r.Make, r.Model) for r in reports.top_country_per_model(s).collect()}
    assert top == {(r.Country, r.Make, r.Model) for r in ranks if r.rank_in_model == 1}


def test_hot_key_holding_a_third_of_rows_is_split_and_exact(spark):
    cars = [("A", "X", 2020, 100, "Electric"), ("A", "X", 2021, 200, "Thermal"),
            ("B", "Y", 2020, 300, "Gas")]
    sales = [("USA", "A", "X", 2021, 1.0, 1)] * 400 + [("USA", "B", "Y", 2021, 1.0, 1)] * 800
    s, c = frames(spark, cars, sales)
    salted = pair_sales_with_catalogue(s, c, tasks=24)
    assert salted.count() == 400 * 2 + 800
    assert salted.where("Make = 'A'").select("sales_id").distinct().count() == 400


def test_salted_and_plain_pair_joins_agree_on_sample_tables(spark, data_dir):
    from pyspark.sql import functions as F

    from motorlake.sources.tables import read_cars, read_sales
    folder = f"{data_dir}/odd"
    s, c = read_sales(spark, folder), read_cars(spark, folder)

    def digest(df):
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns))).first())

    salted = pair_sales_with_catalogue(s, c, tasks=500)
    assert digest(salted) == digest(pair_sales_with_catalogue(s, c, tasks=1))


@pytest.mark.parametrize("layout", ["one", "many"])
def test_partitioning_changes_no_report(spark, data_dir, layout):
    from motorlake.sources.tables import read_cars, read_sales
    folder = f"{data_dir}/odd"
    s, c = read_sales(spark, folder), read_cars(spark, folder)
    shuffled = s.coalesce(1) if layout == "one" else s.repartition(13, "Id")
    def pairs_per_type(sales, cars):
        return reports.sales_catalogue_join(sales, cars).groupBy("Engine_Type").count()

    two_table = [reports.avg_price_by_country_engine, reports.avg_review_by_engine,
                 reports.sales_by_year_engine, reports.sales_year_engine_series,
                 reports.engine_share_by_country, reports.engine_mix_by_model, pairs_per_type]
    one_table = [reports.sales_by_country_model, reports.top_country_per_model,
                 reports.country_rank_per_model, reports.models_sold_in_not_in]
    for fn in two_table + [lambda sales, _cars, f=f: f(sales) for f in one_table]:
        base = normalize([tuple(r) for r in fn(s, c).collect()], 6)
        assert normalize([tuple(r) for r in fn(shuffled, c).collect()], 6) == base


def test_every_hot_key_is_split(spark):
    from motorlake.operators.joins import hot_keys
    rows = spark.createDataFrame([(k,) for k in range(40) for _ in range(20)] + [(k,) for k in range(40, 240)], "k int")
    salts = {r.k: r._salts for r in hot_keys(rows, ["k"], 100).collect()}
    assert salts == dict.fromkeys(range(40), 2)
