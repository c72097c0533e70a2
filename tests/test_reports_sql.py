"""Each report and check equals its plain SQL statement, run by DuckDB on the same tables."""

import pytest

from motorlake.plans import jobs
from motorlake.plans import sql_equivalents as sql
from tests.helpers import duckdb_rows, normalize, spark_rows

CASES = [
    ("sales_by_country_model", sql.SALES_BY_COUNTRY_MODEL_SQL),
    ("country_rank_per_model", sql.COUNTRY_RANK_PER_MODEL_SQL),
    ("sales_catalogue_join", sql.SALES_CATALOGUE_PAIRS_SQL),
    ("check_primary_key", sql.PRIMARY_KEY_VIOLATIONS_SQL),
    ("repeated_load_rows", sql.REPEATED_LOAD_ROWS_SQL),
    ("sales_without_catalogue_match", sql.SALES_WITHOUT_CATALOGUE_MATCH_SQL),
    ("join_fanout_by_model", sql.JOIN_FANOUT_BY_MODEL_SQL),
    ("profile_table_columns", sql.PROFILE_TABLE_COLUMNS_SQL),
    ("describe_numeric_columns", sql.DESCRIBE_NUMERIC_COLUMNS_SQL),
    ("engine_share_by_country", sql.ENGINE_SHARE_BY_COUNTRY_SQL),
    ("late_sales_rows", sql.LATE_SALES_ROWS_SQL),
    ("sales_by_country_model_year", sql.SALES_BY_COUNTRY_MODEL_YEAR_SQL),
    ("engine_mix_by_model", sql.ENGINE_MIX_BY_MODEL_SQL),
    ("country_name_variants", sql.COUNTRY_NAME_VARIANTS_SQL),
    ("make_name_variants", sql.MAKE_NAME_VARIANTS_SQL),
    ("unify_spellings", sql.UNIFIED_SALES_SQL),
    ("electric_lead_by_country", sql.ELECTRIC_LEAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_job_equals_sql(spark, data_dir, folder, name, statement):
    tables = f"{data_dir}/{folder}"
    cols, got = spark_rows(getattr(jobs, name)(spark, tables))
    exp_cols, expected = duckdb_rows(tables, statement)
    assert cols == exp_cols
    assert normalize(got) == normalize(expected)


def test_yearly_rows_come_in_year_order(spark, data_dir):
    got = [r.Year for r in jobs.sales_by_year_engine(spark, f"{data_dir}/sf0.01").collect()]
    present = [y for y in got if y is not None]
    assert present == sorted(present)
    assert None not in got[: len(present)]
