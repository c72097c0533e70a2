"""Build upload manifests and lines for tests from plain CSV text."""

import datetime as dt

from pyspark.sql import types as T

FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("target_table", T.StringType(), False),
    T.StructField("column_list", T.ArrayType(T.StringType()), False),
    T.StructField("uploaded_at", T.TimestampType(), False),
])
LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

CATALOGUE = ["Make", "Model", "Year", "Price", "Engine_Type"]
SALES = ["Country", "Make", "Model", "Year", "Review_Score", "Sales_Volume"]


def uploads(spark, specs):
    """specs: list of (file_id, target_table, column_list, text, day)."""
    files, lines = [], []
    for file_id, target, columns, text, day in specs:
        files.append((file_id, f"uploads/{target}/f{file_id}.csv", target, columns,
                      dt.datetime(2024, 1, 1) + dt.timedelta(days=day)))
        if text:
            body = text[:-1] if text.endswith("\n") else text
            for i, line in enumerate(body.split("\n"), start=1):
                lines.append((file_id, i, line))
    return (spark.createDataFrame(files, FILES_SCHEMA),
            spark.createDataFrame(lines, LINES_SCHEMA))
