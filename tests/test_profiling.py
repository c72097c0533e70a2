"""Column profiles and numeric descriptions against pandas."""

import pandas as pd
import pytest

from motorlake.operators import profiling
from motorlake.plans import jobs
from motorlake.sources.tables import read_sales


def test_describe_matches_pandas(spark):
    values = [10, 20, 30, 40, None]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = profiling.describe_numeric(df, "t", ["x"]).first()
    s = pd.Series(values, dtype="float64").describe()
    assert got["count"] == 4
    assert got["mean"] == pytest.approx(s["mean"])
    assert got["std"] == pytest.approx(s["std"])
    assert (got["p25"], got["p50"], got["p75"]) == pytest.approx((17.5, 25.0, 32.5))
    assert (got["min"], got["max"]) == (10.0, 40.0)


def test_describe_single_and_no_values(spark):
    df = spark.createDataFrame([(7, None)], "a int, b double")
    rows = {r.column_name: r for r in profiling.describe_numeric(df, "t", ["a", "b"]).collect()}
    assert rows["a"]["count"] == 1 and rows["a"]["std"] is None and rows["a"]["p50"] == 7.0
    assert rows["b"]["count"] == 0 and rows["b"]["mean"] is None and rows["b"]["p25"] is None


def test_approx_quartiles_are_column_values_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {(r.table_name, r.column_name): r for r in jobs.describe_numeric_approx(spark, folder).collect()}
    exact = {(r.table_name, r.column_name): r for r in jobs.describe_numeric_columns(spark, folder).collect()}
    sales = read_sales(spark, folder).toPandas()
    for col in ["Year", "Review_Score", "Sales_Volume"]:
        a, e = approx[("consumer_data", col)], exact[("consumer_data", col)]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        assert a["mean"] == pytest.approx(e["mean"], rel=1e-9)
        values = sales[col].dropna().sort_values().to_numpy()
        n = len(values)
        for q, got in [(0.25, a["p25"]), (0.5, a["p50"]), (0.75, a["p75"])]:
            assert got in set(values.tolist())
            lo = (values < got).sum()
            hi = (values <= got).sum()
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_profile_counts_empty_string_as_value(spark):
    df = spark.createDataFrame([("",), (None,)], "s string")
    row = profiling.profile_columns(df, "t").first()
    assert (row["rows"], row["non_null"], row["data_type"]) == (2, 1, "STRING")
