"""Profile an uploaded or stored CSV file before loading it.

Each column gets an inferred type and a numeric description:

* ``BIGINT`` when no value is missing and every value is an integer literal,
* ``DOUBLE`` when every non-missing value is a number,
* ``STRING`` otherwise.

Rows are exploded into ``(position, value)`` pairs and aggregated per
position in one job, so the work is spread over all tasks and only one row
per column reaches the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.functions import csv_fields as C
from motorlake.operators.ids import materialize
from motorlake.operators.profiling import QUARTILES
from motorlake.operators.quantiles import exact_quantiles
from motorlake.sources import csv_files, uploads


def header_names(file: DataFrame, lines: DataFrame) -> list[str]:
    """Header names of one file with spaces replaced by underscores, case kept."""
    header = uploads.header_fields(lines.join(file.select("file_id"), "file_id")).first()
    if header is None:
        return []
    return [name.replace(" ", "_") for name in header["header"]]


def explore_upload(file: DataFrame, lines: DataFrame, names: list[str]) -> DataFrame:
    """Describe the data rows of one upload whose fields take ``names`` by position."""
    return _describe_fields(uploads.data_lines(lines.join(file.select("file_id"), "file_id")), names)


def profile_csv_files(spark: SparkSession, path: str, names: DataFrame | None = None) -> DataFrame:
    """Describe every column of every CSV file at ``path``, a single file or a folder.

    Columns take their names from a file's first line that isn't blank, with
    spaces turned into ``_``.  Files listed in ``names`` (``file_name,
    column_list``, file names as :func:`motorlake.sources.csv_files.list_files`
    gives them) take those names by position instead, and their line 1 is
    skipped, even if blank.

    One row per file and column: ``file_name`` and the columns of
    :func:`explore_upload`.  A file without a header, or with more fields in a
    row than names, can't be read; it gives one row with only its name and
    doesn't stop the others.
    """
    given = names if names is not None else spark.createDataFrame([], "file_name string, column_list array<string>")
    files = csv_files.list_files(spark, path).join(given.select("file_name", "column_list"), "file_name", "left")
    # Like every table here with a row per file, it is sent to the lines.
    listed = F.broadcast(given.select("file_name").distinct().withColumn("listed", F.lit(True)))
    lines = csv_files.file_lines(spark, path).join(listed, "file_name", "left")
    header, rows = csv_files.split_header(lines, own_names=F.col("listed").isNull())
    header = header.join(listed, "file_name", "left_anti")
    own_names = F.transform("header", lambda name: F.replace(name, F.lit(" "), F.lit("_")))
    widest = rows.groupBy("file_name").agg(F.max(F.size("_fields")).alias("widest"))
    files = files.join(header, "file_name", "left").join(widest, "file_name", "left") \
        .select("file_name", "widest", F.coalesce("column_list", own_names).alias("names"))
    readable = F.col("names").isNotNull() & (F.coalesce("widest", F.lit(0)) <= F.size("names"))
    # Cells are grouped and sorted by a file's number, as paths are long and begin alike.
    files = materialize(files.select("*", readable.alias("readable"), F.monotonically_increasing_id().alias("file")))
    columns = files.where("readable").select("file", F.posexplode("names").alias("pos", "column_name"))
    sizes = files.where("readable").select("file_name", "file", F.size("names").alias("width"))
    cells = rows.join(F.broadcast(sizes), "file_name").select("file", F.posexplode(_padded(F.col("_fields"), F.col("width"))).alias("pos", "value")) \
        .withColumn("value", C.missing_to_null(F.col("value")))
    described = files.select("file", "file_name").join(_describe(cells, columns, ["file"]), "file").drop("file")
    return described.unionByName(files.where("not readable").select("file_name"), allowMissingColumns=True)


def _padded(fields: Column, width: Column) -> Column:
    """The first ``width`` fields, with NULLs where a row is too short."""
    return F.transform(F.sequence(F.lit(1), width), lambda i: F.try_element_at(fields, i))


def _describe_fields(data: DataFrame, names: list[str]) -> DataFrame:
    """One row per name; ``data`` has the rows' values by position in the array ``fields``."""
    cells = data.select(F.posexplode(_padded(F.col("fields"), F.lit(len(names)))).alias("pos", "value"))
    columns = data.sparkSession.createDataFrame([(i, n) for i, n in enumerate(names)], "pos int, column_name string")
    return _describe(cells, columns, [])


def _describe(cells: DataFrame, columns: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each of ``columns``, from all cells with its ``keys`` and ``pos``."""
    at = [*keys, "pos"]
    # Each value is parsed once, not once for each figure.
    parsed = cells.select(*at, "value", C.is_number(F.col("value")).alias("is_number"), C.to_double(F.col("value")).alias("number"))
    per_column = parsed.groupBy(*at).agg(
        F.count("value").alias("non_null"),
        F.count(F.lit(1)).alias("rows"),
        F.bool_and(F.coalesce(F.col("is_number") & C.is_integer_literal(F.col("value")), F.lit(True))).alias("ints"),
        F.bool_and(F.coalesce("is_number", F.lit(True))).alias("nums"),
        F.avg("number").alias("mean"),
        F.stddev_samp("number").alias("std"),
        F.min("number").alias("min"),
        F.max("number").alias("max"),
    )
    quartiles = exact_quantiles(parsed.select(*at, "number"), at, "number", QUARTILES)
    joined = columns.join(per_column, at, "left").join(quartiles, at, "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    non_null = F.coalesce(F.col("non_null"), F.lit(0))
    dtype = (
        F.when(rows == 0, F.lit("STRING"))
        .when((non_null == rows) & F.col("ints"), F.lit("BIGINT"))
        .when(F.col("nums"), F.lit("DOUBLE"))
        .otherwise(F.lit("STRING"))
    )

    def stat(name, value):
        return F.when(dtype != "STRING", value).cast("double").alias(name)

    return joined.select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("position"),
        "column_name",
        dtype.alias("data_type"),
        rows.cast("bigint").alias("rows"),
        non_null.cast("bigint").alias("non_null"),
        *[stat(name, F.col(name)) for name in ("mean", "std", "min")],
        *[stat(name, F.col("quantiles")[i]) for i, name in enumerate(("p25", "p50", "p75"))],
        stat("max", F.col("max")),
    )
