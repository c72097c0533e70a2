"""Table folders.

A *tables folder* holds one Parquet table per name, either as
``<folder>/<name>.parquet`` (a file or folder) or as ``<folder>/<name>``.
A *warehouse* is a tables folder the loads write to; its tables are always
plain folders ``<warehouse>/<name>`` of Parquet files that appends add to.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from motorlake.schemas import CAR_DATA, CONSUMER_DATA


def table_location(folder: str, name: str) -> str:
    """Folder of a warehouse table."""
    return f"{folder.rstrip('/')}/{name}"


def _is_missing_path(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a tables folder (``name.parquet`` or ``name``)."""
    base = folder.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/{name}.parquet")
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
    return spark.read.parquet(f"{base}/{name}")


def try_read_table(spark: SparkSession, folder: str, name: str,
                   schema: T.StructType | None = None) -> DataFrame | None:
    """Read a warehouse table, or ``None`` when it does not exist yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(table_location(folder, name))
    except AnalysisException as err:
        if _is_missing_path(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_cars(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue table of a tables folder."""
    return read_table(spark, folder, CAR_DATA)


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales and reviews table of a tables folder."""
    return read_table(spark, folder, CONSUMER_DATA)
