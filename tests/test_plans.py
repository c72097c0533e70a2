"""Physical plans stay JVM-side and never pair rows without keys."""

import pytest

from motorlake.plans import jobs

JOBS = ["sales_by_country_model", "top_country_per_model", "country_rank_per_model",
        "models_sold_in_not_in", "sales_catalogue_join", "avg_price_by_country_engine",
        "avg_review_by_engine", "sales_by_year_engine", "sales_year_engine_series",
        "check_primary_key", "repeated_load_rows", "sales_without_catalogue_match",
        "join_fanout_by_model", "profile_table_columns", "describe_numeric_columns"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_cartesian_product(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = jobs.models_sold_in_not_in(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(Country), EqualTo(Country,USA)]" in text
    assert "ReadSchema: struct<Country:string,Make:string,Model:string>" in text


@pytest.mark.parametrize("name", ["avg_price_by_country_engine", "avg_review_by_engine",
                                  "sales_by_year_engine", "engine_share_by_country"])
def test_joined_reports_aggregate_before_joining(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "SortMergeJoin" not in text
    # Sales rows are reduced by a partial aggregate before any exchange.
    assert "partial_" in text


@pytest.mark.parametrize("name", JOBS)
def test_no_single_partition_exchange_over_table_rows(spark, data_dir, name):
    lines = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the final merge of a global aggregate: one partial row per task.
            child = lines[i + 1]
            assert "Aggregate" in child and "partial_" in child, child
