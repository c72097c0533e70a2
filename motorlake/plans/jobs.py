"""Jobs over a tables folder.

Each job takes a SparkSession and the folder holding ``car_data`` and
``consumer_data`` (see :mod:`motorlake.sources.tables`) and returns the
lazy result DataFrame of one report or check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlake.operators import checks, profiling
from motorlake.plans import clean, reports, sql_runner
from motorlake.schemas import CAR_DATA, CONSUMER_DATA, NUMERIC_COLUMNS
from motorlake.session import scratch_path
from motorlake.sources.tables import read_cars, read_sales


def sales_by_country_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cars sold per country, make and model."""
    return reports.sales_by_country_model(read_sales(spark, tables_dir))


def sales_by_country_model_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cars sold per country, make, model and sales year."""
    return reports.sales_by_country_model_year(read_sales(spark, tables_dir))


def top_country_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's leading country by total volume."""
    return reports.top_country_per_model(read_sales(spark, tables_dir))


def country_rank_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country's total per model with its rank in the model."""
    return reports.country_rank_per_model(read_sales(spark, tables_dir))


def models_sold_in_not_in(spark: SparkSession, tables_dir: str, sold_in: str = "USA",
                          not_in: str = "France") -> DataFrame:
    """Models sold in ``sold_in`` but never in ``not_in``."""
    return reports.models_sold_in_not_in(read_sales(spark, tables_dir), sold_in, not_in)


def sales_catalogue_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sales / catalogue pairs of equal make and model."""
    return reports.sales_catalogue_join(read_sales(spark, tables_dir), read_cars(spark, tables_dir))


def avg_price_by_country_engine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean catalogue price per sales country and engine type over joined rows."""
    return reports.avg_price_by_country_engine(
        read_sales(spark, tables_dir), read_cars(spark, tables_dir)
    )


def avg_review_by_engine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean review score per engine type over joined rows."""
    return reports.avg_review_by_engine(read_sales(spark, tables_dir), read_cars(spark, tables_dir))


def sales_by_year_engine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume per sales year and engine type over joined rows, ordered by year."""
    return reports.sales_by_year_engine(read_sales(spark, tables_dir), read_cars(spark, tables_dir))


def engine_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each engine type's share of joined sales volume per country."""
    return reports.engine_share_by_country(
        read_sales(spark, tables_dir), read_cars(spark, tables_dir)
    )


def engine_mix_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine types of each model with their catalogue rows and share of joined volume."""
    return reports.engine_mix_by_model(read_sales(spark, tables_dir), read_cars(spark, tables_dir))


def electric_lead_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first year electric cars outsold thermal ones per country, and since when without a break."""
    return reports.electric_lead_by_country(read_sales(spark, tables_dir), read_cars(spark, tables_dir))


def sales_year_engine_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly Electric / Thermal chart series."""
    return reports.sales_year_engine_series(
        read_sales(spark, tables_dir), read_cars(spark, tables_dir)
    )


def _project_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {CAR_DATA: read_cars(spark, tables_dir), CONSUMER_DATA: read_sales(spark, tables_dir)}


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id values of either table that are NULL or used more than once."""
    return checks.primary_key_violations(_project_tables(spark, tables_dir))


def repeated_load_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every column but Id, with the group's first Id."""
    return checks.repeated_rows_of(_project_tables(spark, tables_dir))


def sales_without_catalogue_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per make and model that no catalogue row matches."""
    return checks.unmatched_sales(read_sales(spark, tables_dir), read_cars(spark, tables_dir))


def join_fanout_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows, sales rows and joined pairs per make and model in both tables."""
    return checks.join_fanout(read_sales(spark, tables_dir), read_cars(spark, tables_dir))


def late_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows with an older Year than a row loaded before them."""
    return checks.late_rows(read_sales(spark, tables_dir))


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales Country values that differ only in case, spaces or punctuation."""
    return checks.name_variants(read_sales(spark, tables_dir), "Country")


def make_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make values that differ only in case or Unicode form, with rows per table."""
    return checks.make_variants(read_sales(spark, tables_dir), read_cars(spark, tables_dir))


def unify_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table with one spelling for each country and make.

    Both cleaned tables are written to a new folder below the checkpoint folder.
    """
    sales, cars = read_sales(spark, tables_dir), read_cars(spark, tables_dir)
    return clean.unify_spellings(spark, sales, cars, scratch_path(spark, "cleaned"))[CONSUMER_DATA]


def profile_table_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and per-column type and non-NULL count of both tables."""
    return profiling.profile_tables(_project_tables(spark, tables_dir))


def _numeric_tables(spark: SparkSession, tables_dir: str) -> dict:
    t = _project_tables(spark, tables_dir)
    return {name: (t[name], cols) for name, cols in NUMERIC_COLUMNS.items()}


def describe_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact numeric description of every numeric non-key column of both tables."""
    return profiling.describe_tables(_numeric_tables(spark, tables_dir))


def describe_numeric_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric description with sketch-based quartiles for very large columns."""
    return profiling.describe_tables(_numeric_tables(spark, tables_dir), approx=True)


# The catalogue's average price per sales country and engine type, as written
# for PostgreSQL with double-quoted column names.
AVG_PRICE_QUOTED_STATEMENT = (
    'SELECT consumer_data."Country", car_data."Engine_Type", AVG(car_data."Price") '
    'FROM car_data INNER JOIN consumer_data ON car_data."Make" = consumer_data."Make" '
    'AND car_data."Model" = consumer_data."Model" '
    'GROUP BY car_data."Engine_Type", consumer_data."Country"'
)


def run_postgres_style_sql(spark: SparkSession, tables_dir: str,
                      statement: str = AVG_PRICE_QUOTED_STATEMENT) -> DataFrame:
    """Run a double-quoted-identifier SQL statement over both tables."""
    return sql_runner.run_quoted_sql(spark, statement, _project_tables(spark, tables_dir))
