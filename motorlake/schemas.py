"""Schemas of the stored tables.

``car_data`` is the vehicle catalogue and ``consumer_data`` holds per-country
sales and reviews.  Both carry a generated ``Id`` key that is never NULL; all
other columns are nullable.  ``sample_table`` is a small demo table without a
key that the generic CSV loader can target.
"""

from __future__ import annotations

from pyspark.sql import types as T

CAR_DATA = "car_data"
CONSUMER_DATA = "consumer_data"
SAMPLE_TABLE = "sample_table"

ID = "Id"

CAR_DATA_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType(), False),
        T.StructField("Make", T.StringType(), True),
        T.StructField("Model", T.StringType(), True),
        T.StructField("Year", T.IntegerType(), True),
        T.StructField("Price", T.IntegerType(), True),
        T.StructField("Engine_Type", T.StringType(), True),
    ]
)

CONSUMER_DATA_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType(), False),
        T.StructField("Country", T.StringType(), True),
        T.StructField("Make", T.StringType(), True),
        T.StructField("Model", T.StringType(), True),
        T.StructField("Year", T.IntegerType(), True),
        T.StructField("Review_Score", T.DoubleType(), True),
        T.StructField("Sales_Volume", T.IntegerType(), True),
    ]
)

SAMPLE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("Make", T.StringType(), True),
        T.StructField("Model", T.StringType(), True),
        T.StructField("Year", T.LongType(), True),
        T.StructField("Sales_Volume", T.LongType(), True),
    ]
)

# The two project tables, in the order they are created.
PROJECT_TABLES: dict[str, T.StructType] = {
    CAR_DATA: CAR_DATA_SCHEMA,
    CONSUMER_DATA: CONSUMER_DATA_SCHEMA,
}

# Field names a file's columns take by position when its header is ignored.
CATALOGUE_FIELDS = ["Make", "Model", "Year", "Price", "Engine_Type"]
SALES_FIELDS = ["Country", "Make", "Model", "Year", "Review_Score", "Sales_Volume"]

# Numeric, non-key columns described by the profiling jobs.
NUMERIC_COLUMNS: dict[str, list[str]] = {
    CAR_DATA: ["Year", "Price"],
    CONSUMER_DATA: ["Year", "Review_Score", "Sales_Volume"],
}


def sql_type_name(data_type: T.DataType) -> str:
    """Upper-case SQL name of a Spark type (BIGINT, INT, STRING, DOUBLE, ...)."""
    return data_type.simpleString().upper()


def data_columns(schema: T.StructType) -> list[str]:
    """Column names of a table schema without the generated key."""
    return [f.name for f in schema.fields if f.name != ID]
