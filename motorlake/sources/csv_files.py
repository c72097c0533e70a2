"""CSV files in storage.

Files are read as lines, so large ones are split across tasks, and parsed with
the column expressions of :mod:`motorlake.functions.csv_fields`, like uploads.
A header is found by its place in the file: Spark's own CSV reader would take
the first line that isn't blank, and so lose a row where line 1 is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlake.functions import csv_fields as C
from motorlake.operators.ids import materialize
from motorlake.sources.uploads import convert


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` of every file at ``path`` (a file, a folder or a pattern), also of empty ones.

    Spark's readers leave out empty files, so the file system is asked.  Names
    that start with ``_`` or ``.`` are hidden, as they are for Spark.
    """
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(path)
    system = pattern.getFileSystem(sc._jsc.hadoopConfiguration())
    names = []
    for root in system.globStatus(pattern) or []:
        top = root.getPath().toString()
        found = system.listFiles(root.getPath(), True)
        while found.hasNext():
            name = found.next().getPath().toString()
            if not any(part.startswith(("_", ".")) for part in name[len(top):].split("/")):
                names.append((name,))
    return spark.createDataFrame(names, "file_name string")


def _file_name() -> Column:
    """The path of a row's file, with spaces and other characters as they are."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def file_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Parsed lines of the CSV file(s) at ``path``: ``file_name``, ``_position``, ``_fields`` and ``_blank``.

    ``_position`` follows the order of lines within each file.  The result is
    stored, so positions stay the same whenever it is used.
    """
    text = C.line_text(F.col("value"))
    return materialize(spark.read.option("lineSep", "\n").text(path).select(
        _file_name().alias("file_name"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("_position"),
        F.transform(C.raw_fields(text), C.unquote).alias("_fields"), (text == "").alias("_blank")))


def split_header(lines: DataFrame, own_names: bool | Column = False) -> tuple[DataFrame, DataFrame]:
    """The header of each file (``file_name, header``) and the lines after it that aren't blank.

    The header is line 1, blank or not, or with ``own_names`` the first line
    that isn't blank.  A column can tell this for each file.
    """
    own = own_names if isinstance(own_names, Column) else F.lit(own_names)
    firsts = lines.where(~F.col("_blank") | ~own).groupBy("file_name", F.col("_position.block").alias("block")).agg(F.min("_position.row").alias("row")) \
        .groupBy("file_name").agg(F.min(F.struct("block", "row")).alias("_first"))
    # A row per file, so that lines needn't be shuffled; stored, as all that use the header or the rows need it.
    placed = lines.join(F.broadcast(materialize(firsts)), "file_name")
    header = placed.where(F.col("_position") == F.col("_first")).select("file_name", F.col("_fields").alias("header"))
    return header, placed.where((F.col("_position") > F.col("_first")) & ~F.col("_blank")).drop("_first", "_blank")


def named_fields(rows: DataFrame, names: list[str]) -> DataFrame:
    """Text fields of parsed rows as columns ``names`` by position; missing values are NULL."""
    return rows.select("file_name", "_position", F.size("_fields").alias("_n_fields"),
                       *[C.missing_to_null(F.try_element_at("_fields", F.lit(i))).alias(n) for i, n in enumerate(names, start=1)])


def read_csv_fields(spark: SparkSession, path: str | list[str], names: list[str]) -> DataFrame:
    """Data rows of the CSV file(s) at ``path`` as text, without line 1 and blank lines (see :func:`named_fields`)."""
    return named_fields(split_header(file_lines(spark, path))[1], names)


def checked_rows(raw: DataFrame, names: list[str], schema: T.StructType) -> DataFrame:
    """Typed ``schema`` columns of text rows plus ``too_many`` and ``not_number`` flags.

    A schema column missing from ``names`` is NULL; text keeps every
    character; numeric text is converted as the loads do.
    """
    typed, bad = [], []
    for f in schema.fields:
        value = F.col(f"`{f.name}`") if f.name in names else F.lit(None).cast("string")
        converted = convert(value, f.dataType)
        typed.append(converted.alias(f.name))
        if not isinstance(f.dataType, T.StringType):
            bad.append(value.isNotNull() & converted.isNull())
    not_number = F.lit(False)
    for b in bad:
        not_number = not_number | b
    return raw.select("file_name", "_position", *typed, (F.col("_n_fields") > len(names)).alias("too_many"),
                      F.coalesce(not_number, F.lit(False)).alias("not_number"))


def infer_schema(raw: DataFrame, names: list[str]) -> T.StructType:
    """Column types of text rows, decided in one pass.

    A column is BIGINT when no value is missing and each is an integer
    literal, DOUBLE when every non-missing value is a number, else STRING.
    """
    aggs = []
    for i, n in enumerate(names):
        v = C.missing_to_null(F.col(f"`{n}`"))
        aggs += [F.bool_and(F.coalesce(C.is_integer_literal(v), F.lit(False))).alias(f"i{i}"),
                 F.bool_and(F.coalesce(C.is_number(v), F.lit(True))).alias(f"d{i}")]
    row = raw.agg(*aggs).first()
    kinds = [T.LongType() if row[f"i{i}"] else T.DoubleType() if row[f"d{i}"] else T.StringType() for i in range(len(names))]
    return T.StructType([T.StructField(n, kind, True) for n, kind in zip(names, kinds)])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file read with its own header and inferred column types.

    Names come from the header with spaces replaced by underscores; values
    follow the missing-value and number rules of the loads.  Raises ``ValueError``
    for a file without a header, rows with surplus fields and integers beyond 64 bits.
    """
    header, rows = split_header(file_lines(spark, path), own_names=True)
    first = header.first()
    if first is None:
        raise ValueError(f"'{path}' has no header")
    names = [name.replace(" ", "_") for name in first["header"]]
    raw = named_fields(rows, names)
    typed = checked_rows(raw, names, infer_schema(raw, names))
    lost = typed.agg(F.count(F.when(F.col("too_many"), 1)), F.count(F.when(F.col("not_number"), 1))).first()
    if any(lost):
        raise ValueError(f"'{path}' has {lost[0]} rows with too many fields and {lost[1]} with numbers out of range")
    return typed.select(*names)
