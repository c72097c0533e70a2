"""Cleaned copies of the catalogue and sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlake.operators.spelling import preferred_spellings, with_preferred_spelling
from motorlake.schemas import CAR_DATA, CONSUMER_DATA
from motorlake.session import scratch_path
from motorlake.sources.tables import table_location


def unify_spellings(spark: SparkSession, sales: DataFrame, cars: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write both tables to the new folder ``output`` with one spelling for each country, make and engine type.

    Makes are compared over both tables.  All other columns and the given tables
    stay as they are.  Returns the cleaned tables by name.
    """
    columns = {"Country": [sales], "Make": [sales, cars], "Engine_Type": [cars]}
    cleaned = {CONSUMER_DATA: sales, CAR_DATA: cars}
    for column, tables in columns.items():
        # Written to storage, the few values to replace have a known size, so Spark can choose the join by it.
        path = scratch_path(spark, f"spellings-{column}")
        preferred_spellings([t.select(column) for t in tables]).write.parquet(path)
        spellings = spark.read.parquet(path)
        cleaned = {name: with_preferred_spelling(df, column, spellings) if column in df.columns else df
                   for name, df in cleaned.items()}
    for name, df in cleaned.items():
        df.write.parquet(table_location(output, name))
    return {name: spark.read.parquet(table_location(output, name)) for name in cleaned}
