"""The sales and review reports.

Each report is a function from the ``consumer_data`` (sales) and, where
needed, ``car_data`` (catalogue) DataFrames to a result DataFrame.  Text
keys compare exactly (binary: case, spaces and Unicode form matter) and NULL
forms its own group in every grouping.

Reports over joined sales and catalogue rows keep the fan-out of the
many-to-many ``(Make, Model)`` join - a sale matching k catalogue rows counts
k times - but compute it without building the pairs: each side is reduced
per key first and the other side's row counts act as weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlake.operators.joins import (
    MATCH_KEYS,
    eager_join,
    pair_sales_with_catalogue,
    with_match_keys,
)
from motorlake.operators.ranking import first_within, rank_within

# Order that decides a model's leading country: the largest total first, a
# NULL total ranked above every number, ties broken by Country in binary
# order with a NULL Country last.
def country_order() -> list:
    return [F.desc_nulls_first("sv"), F.asc_nulls_last("Country")]


def sales_by_country_model(sales: DataFrame) -> DataFrame:
    """Total cars sold per (Country, Make, Model) over all years.

    ``total_cars`` sums the non-NULL volumes (zeros and negatives included)
    and is NULL when every volume of the group is NULL.
    """
    return sales.groupBy("Country", "Make", "Model").agg(
        F.sum("Sales_Volume").cast("bigint").alias("total_cars")
    )


def sales_by_country_model_year(sales: DataFrame) -> DataFrame:
    """Total cars sold per (Country, Make, Model, Year); NULL forms its own group."""
    return sales.groupBy("Country", "Make", "Model", "Year").agg(
        F.sum("Sales_Volume").cast("bigint").alias("total_cars")
    )


def _country_totals(sales: DataFrame) -> DataFrame:
    return sales_by_country_model(sales).withColumnRenamed("total_cars", "sv")


def rank_countries(totals: DataFrame) -> DataFrame:
    """Rank (Country, Make, Model, sv) rows within each model as ``rank_in_model``."""
    ranked = rank_within(totals, MATCH_KEYS, country_order(), "rank_in_model")
    return ranked.select("Country", "Make", "Model", "sv", "rank_in_model")


def leading_countries(totals: DataFrame) -> DataFrame:
    """The first-ranked country of each model from (Country, Make, Model, sv) rows."""
    top = first_within(totals, MATCH_KEYS, country_order(), "row_number")
    return top.select("Country", "Make", "Model", "sv", "row_number")


def country_rank_per_model(sales: DataFrame) -> DataFrame:
    """Every country's total per model, ranked from best to worst as ``rank_in_model``."""
    return rank_countries(_country_totals(sales))


def top_country_per_model(sales: DataFrame) -> DataFrame:
    """For each (Make, Model) the country whose total ranks first; ``row_number`` is 1."""
    return leading_countries(_country_totals(sales))


def models_sold_in_not_in(sales: DataFrame, sold_in: str = "USA",
                          not_in: str = "France") -> DataFrame:
    """(Model, Make) pairs with a sales row in ``sold_in`` and none in ``not_in``.

    Countries match by exact text.  Any row counts as sold, whatever its
    volume.  A pair with a NULL Make or Model can match nothing and so always
    survives; output pairs are distinct with NULLs counted as equal.
    """
    sold = sales.where(F.col("Country") == F.lit(sold_in)).select("Model", "Make").distinct()
    absent_from = (
        with_match_keys(sales.where(F.col("Country") == F.lit(not_in)))
        .select("Make", "Model")
        .distinct()
    )
    return sold.join(absent_from, MATCH_KEYS, "left_anti").select("Model", "Make")


def sales_catalogue_join(sales: DataFrame, cars: DataFrame) -> DataFrame:
    """Every pairing of a sales row with a catalogue row of the same make and model."""
    return pair_sales_with_catalogue(sales, cars)


def _catalogue_per_engine(cars: DataFrame) -> DataFrame:
    """Catalogue rows per (Make, Model, Engine_Type): row count and price sums."""
    return with_match_keys(cars).groupBy("Make", "Model", "Engine_Type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("Price").cast("decimal(38,0)")).alias("price_sum"),
        F.count("Price").alias("price_n"),
    )


def avg_price_by_country_engine(sales: DataFrame, cars: DataFrame) -> DataFrame:
    """Mean catalogue price per sales Country and Engine_Type over the joined pairs.

    Each pair counts once (not weighted by volume).  A sales group of m rows
    joined to a catalogue group with price sum ps over pn prices contributes
    ps*m to the numerator and pn*m to the denominator.
    """
    per_country = with_match_keys(sales).groupBy("Make", "Model", "Country").agg(
        F.count(F.lit(1)).alias("m")
    )
    return avg_price_from_counts(per_country, cars)


def avg_price_from_counts(per_country: DataFrame, cars: DataFrame) -> DataFrame:
    """:func:`avg_price_by_country_engine` from sales row counts ``m`` per (Make, Model, Country)."""
    joined = eager_join(per_country, _catalogue_per_engine(cars))
    m = F.col("m").cast("decimal(38,0)")
    return joined.groupBy("Country", "Engine_Type").agg(
        F.try_divide(
            F.sum(F.col("price_sum") * m).cast("double"),
            F.sum(F.col("price_n") * m).cast("double"),
        ).alias("avg")
    )


def avg_review_by_engine(sales: DataFrame, cars: DataFrame) -> DataFrame:
    """Mean review score per Engine_Type over the joined pairs, each pair once."""
    per_model = with_match_keys(sales).groupBy("Make", "Model").agg(
        F.sum("Review_Score").alias("score_sum"),
        F.count("Review_Score").alias("score_n"),
    )
    return avg_review_from_sums(per_model, cars)


def avg_review_from_sums(per_model: DataFrame, cars: DataFrame) -> DataFrame:
    """:func:`avg_review_by_engine` from ``score_sum``, ``score_n`` per (Make, Model)."""
    joined = eager_join(per_model, _catalogue_per_engine(cars))
    return joined.groupBy("Engine_Type").agg(
        F.try_divide(
            F.sum(F.col("score_sum") * F.col("n")),
            F.sum(F.col("score_n") * F.col("n")).cast("double"),
        ).alias("avg_review_score")
    )


def _unordered_year_engine(sales: DataFrame, cars: DataFrame) -> DataFrame:
    per_year = with_match_keys(sales).groupBy("Make", "Model", "Year").agg(
        F.sum(F.col("Sales_Volume").cast("bigint")).alias("volume")
    )
    return year_engine_from_volumes(per_year, cars)


def year_engine_from_volumes(per_year: DataFrame, cars: DataFrame) -> DataFrame:
    """Unordered yearly totals per engine type from ``volume`` per (Make, Model, Year)."""
    joined = eager_join(per_year, _catalogue_per_engine(cars))
    return joined.groupBy("Year", "Engine_Type").agg(
        F.sum(F.col("volume") * F.col("n")).cast("bigint").alias("total")
    )


def sales_by_year_engine(sales: DataFrame, cars: DataFrame) -> DataFrame:
    """Cars sold per sales Year and Engine_Type over the joined pairs, by Year (NULL last).

    A sale matching k catalogue rows of an engine type adds its volume k
    times; ``total`` is NULL when every volume of the group is NULL.
    """
    return _unordered_year_engine(sales, cars).orderBy(
        F.asc_nulls_last("Year"), F.asc_nulls_last("Engine_Type")
    )


def series_from_yearly(yearly: DataFrame, engine_types: tuple[str, ...] = ("Electric", "Thermal")
                       ) -> DataFrame:
    """Reshape (Year, Engine_Type, total) rows into one row per Year.

    Each listed engine type (matched exactly) gets its own column; a year
    without that engine type, or with a NULL total, holds NULL, never 0.
    """
    cells = [
        F.max(F.when(F.col("Engine_Type") == F.lit(e), F.col("total"))).cast("bigint").alias(e)
        for e in engine_types
    ]
    return yearly.groupBy("Year").agg(*cells).orderBy(F.asc_nulls_last("Year"))


def sales_year_engine_series(sales: DataFrame, cars: DataFrame) -> DataFrame:
    """The chart series: one row per sales Year with Electric and Thermal totals."""
    return series_from_yearly(_unordered_year_engine(sales, cars))


def engine_share_by_country(sales: DataFrame, cars: DataFrame) -> DataFrame:
    """Each engine type's joined volume per sales country and its share of the country's volume.

    ``total`` sums volumes over the joined pairs (fan-out kept, as in
    :func:`sales_by_year_engine`); ``share`` divides it by the country's
    total over all engine types and is NULL when that total is NULL or 0.
    The window only runs over the aggregated (Country, Engine_Type) rows.
    """
    per_country = with_match_keys(sales).groupBy("Make", "Model", "Country").agg(
        F.sum(F.col("Sales_Volume").cast("bigint")).alias("volume")
    )
    joined = eager_join(per_country, _catalogue_per_engine(cars))
    totals = joined.groupBy("Country", "Engine_Type").agg(
        F.sum(F.col("volume") * F.col("n")).cast("bigint").alias("total")
    )
    country_total = F.sum("total").over(Window.partitionBy("Country"))
    return totals.select(
        "Country", "Engine_Type", "total",
        F.try_divide(F.col("total").cast("double"),
                     F.nullif(country_total, F.lit(0)).cast("double")).alias("share"),
    )


def engine_mix_by_model(sales: DataFrame, cars: DataFrame) -> DataFrame:
    """Per (Make, Model) and Engine_Type: catalogue rows, joined volume and share of the model.

    Only models present in both tables appear.  ``joined_volume`` counts a
    sale once per matching catalogue row of that engine type (the report
    join's fan-out); ``share`` divides it by the model's joined volume over
    all engine types, NULL when that is NULL or 0.
    """
    per_model = with_match_keys(sales).groupBy("Make", "Model").agg(
        F.sum(F.col("Sales_Volume").cast("bigint")).alias("volume")
    )
    joined = eager_join(per_model, _catalogue_per_engine(cars))
    model_total = F.sum("joined_volume").over(Window.partitionBy("Make", "Model"))
    return joined.select(
        "Make", "Model", "Engine_Type", F.col("n").alias("catalogue_rows"),
        (F.col("volume") * F.col("n")).cast("bigint").alias("joined_volume"),
    ).select(
        "*",
        F.try_divide(F.col("joined_volume").cast("double"),
                     F.nullif(model_total, F.lit(0)).cast("double")).alias("share"),
    )


def electric_lead_by_country(sales: DataFrame, cars: DataFrame) -> DataFrame:
    """When electric cars outsold thermal ones in each country, over the joined pairs.

    ``first_lead_year`` is the first year in which they did.  ``lead_since`` is
    the year from which they did in each of the country's years up to its last,
    NULL if they didn't in the last.  A tie is no lead and a missing volume is 0.
    Pairs without a sales Year are left out.
    """
    per_year = with_match_keys(sales).where("Year is not null").groupBy("Make", "Model", "Country", "Year").agg(
        F.coalesce(F.sum(F.col("Sales_Volume").cast("bigint")), F.lit(0)).alias("volume"))
    joined = eager_join(per_year, _catalogue_per_engine(cars))
    total = lambda engine: F.sum(F.when(F.col("Engine_Type") == engine, F.col("volume") * F.col("n")).otherwise(0))
    years = joined.groupBy("Country", "Year").agg((total("Electric") > total("Thermal")).alias("leads"))
    countries = years.groupBy("Country").agg(
        F.min(F.when(F.col("leads"), F.col("Year"))).alias("first_lead_year"),
        F.max(F.when(~F.col("leads"), F.col("Year"))).alias("last_break"),
        F.collect_list(F.when(F.col("leads"), F.col("Year"))).alias("lead_years"))
    unbroken = F.filter("lead_years", lambda year: F.col("last_break").isNull() | (year > F.col("last_break")))
    return countries.select("Country", "first_lead_year", F.array_min(unbroken).alias("lead_since"))
