"""Running SQL written with double-quoted column names."""

import pytest
from pyspark.errors import AnalysisException, ParseException

from motorlake.plans import jobs
from motorlake.plans.sql_runner import run_quoted_sql
from motorlake.sources.tables import read_sales
from tests.helpers import normalize


def test_quoted_names_resolve_and_settings_are_restored(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.ansi.doubleQuotedIdentifiers")
    sales = read_sales(spark, folder)
    df = run_quoted_sql(spark, 'SELECT "Country", COUNT(*) FROM consumer_data '
                               'WHERE "Country" = \'USA\' GROUP BY "Country"',
                        {"consumer_data": sales})
    assert df.columns == ["Country", "count"]
    assert df.first()["count"] == sales.where("Country = 'USA'").count()
    assert spark.conf.get("spark.sql.ansi.doubleQuotedIdentifiers") == before
    assert "consumer_data" not in {t.name for t in spark.catalog.listTables()}


def test_quoted_average_price_statement_gives_report(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = jobs.run_postgres_style_sql(spark, folder)
    assert got.columns == ["Country", "Engine_Type", "avg"]
    expected = jobs.avg_price_by_country_engine(spark, folder)
    assert normalize([tuple(r) for r in got.collect()]) == normalize(
        [tuple(r) for r in expected.collect()])


def test_unknown_column_and_bad_syntax_raise(spark, data_dir):
    sales = read_sales(spark, f"{data_dir}/sf0.001")
    with pytest.raises(AnalysisException):
        run_quoted_sql(spark, 'SELECT "Nope" FROM consumer_data', {"consumer_data": sales})
    with pytest.raises(ParseException):
        run_quoted_sql(spark, 'SELEC "Country" FROM consumer_data', {"consumer_data": sales})
    assert spark.conf.get("spark.sql.ansi.doubleQuotedIdentifiers") in ("false", None)


def test_existing_view_of_same_name_is_kept(spark):
    spark.range(3).createOrReplaceTempView("consumer_data")
    other = spark.createDataFrame([("USA",)], "Country string")
    run_quoted_sql(spark, 'SELECT "Country" FROM consumer_data', {"consumer_data": other})
    assert spark.table("consumer_data").count() == 3
    spark.catalog.dropTempView("consumer_data")
