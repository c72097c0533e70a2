"""One spelling for each name in both tables."""

import os

from motorlake.operators.spelling import preferred_spellings
from motorlake.plans.clean import unify_spellings
from motorlake.schemas import CAR_DATA, CAR_DATA_SCHEMA, CONSUMER_DATA, CONSUMER_DATA_SCHEMA

COUNTRIES = ["USA", "USA", " USA", "usa", "U.S.A.", "Germany", "Deutschland", "germany", None, " - ", "?"]


def test_most_frequent_spelling_wins_over_both_tables(spark, scratch_dir):
    makes = ["Citroën", "Citroën", "CITROËN", "Arno", "arno", "arno", None, "", "B-1", "b1", "B 1"]
    sales = spark.createDataFrame([(i, c, m, " X ", 2020, 1.0, 1) for i, (c, m) in enumerate(zip(COUNTRIES, makes))], CONSUMER_DATA_SCHEMA)
    cars = spark.createDataFrame([(1, "Arno", "arno", 1, 1, "electric"), (2, "Arno", None, 1, 1, "Electric"), (3, "citroën", None, 1, 1, "Electric")],
                                 CAR_DATA_SCHEMA)
    before = sorted(map(tuple, sales.collect()))
    tables = unify_spellings(spark, sales, cars, os.path.join(scratch_dir, "clean"))
    rows = tables[CONSUMER_DATA].orderBy("Id").collect()
    assert [r.Country for r in rows] == ["USA"] * 5 + ["Germany", "Deutschland", "Germany", None, " - ", "?"]
    # Ties go to the first in code point order.
    assert [r.Make for r in rows] == ["CITROËN"] * 3 + ["Arno"] * 3 + [None, ""] + ["B 1"] * 3
    assert {r.Model for r in rows} == {" X "} and tables[CONSUMER_DATA].columns == sales.columns
    assert [(r.Make, r.Model, r.Engine_Type) for r in tables[CAR_DATA].orderBy("Id").collect()] == [
        ("Arno", "arno", "Electric"), ("Arno", None, "Electric"), ("CITROËN", None, "Electric")]
    assert sorted(map(tuple, sales.collect())) == before
    again = unify_spellings(spark, tables[CONSUMER_DATA], tables[CAR_DATA], os.path.join(scratch_dir, "again"))
    for name, table in tables.items():
        assert sorted(map(str, again[name].collect())) == sorted(map(str, table.collect()))


def test_no_values_give_no_spellings(spark):
    assert preferred_spellings([spark.createDataFrame([], "v string"), spark.createDataFrame([(None,)], "v string")]).collect() == []
