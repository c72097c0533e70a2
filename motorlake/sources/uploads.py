"""Uploaded CSV files: parsing, validation and typed rows.

An upload is described by a manifest row (``file_id, file_name,
target_table, column_list, uploaded_at``) and its content by line rows
(``file_id, line_no, line``): the file is its lines in ``line_no`` order.
Line 1 is a header and is ignored; field i takes the name
``column_list[i]``.  All files of a batch are parsed together in one
distributed pass; the per-file outcome comes from one aggregation.

Problems found per data line or per file:

* ``no_data_rows``   - no non-blank line after line 1
* ``unknown_column`` - a list name the target table does not have
* ``too_many_fields`` / ``too_few_fields`` - field count differs from the list
* ``not_a_number``   - a non-missing value in a numeric column that is no number

Short rows are padded with NULLs; every other problem rejects the file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlake.functions import csv_fields as C

NO_DATA_ROWS = "no_data_rows"
UNKNOWN_COLUMN = "unknown_column"
TOO_MANY_FIELDS = "too_many_fields"
TOO_FEW_FIELDS = "too_few_fields"
NOT_A_NUMBER = "not_a_number"

# Problems that reject a whole file; a short row is only padded.
REJECTING = [NO_DATA_ROWS, UNKNOWN_COLUMN, TOO_MANY_FIELDS, NOT_A_NUMBER]

_INTEGER_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header with their field values.

    Output: ``file_id, line_no, n_fields, fields`` where ``fields`` holds the
    unquoted values with missing values as NULL.
    """
    text = C.line_text(F.col("line"))
    raw = C.raw_fields(text)
    return lines.where((F.col("line_no") > 1) & (text != "")).select(
        "file_id", "line_no", F.size(raw).alias("n_fields"), C.field_values(raw).alias("fields")
    )


def header_fields(lines: DataFrame) -> DataFrame:
    """Line 1 of each file split into names: ``file_id, header``."""
    text = C.line_text(F.col("line"))
    return lines.where(F.col("line_no") == 1).select(
        "file_id", F.transform(C.raw_fields(text), C.unquote).alias("header")
    )


def field_of(name: str, column_list: Column, fields: Column) -> Column:
    """The value a row holds for column ``name``: NULL if unlisted or past a short row's end."""
    pos = F.array_position(column_list, F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(fields, pos))


def convert(raw: Column, data_type: T.DataType) -> Column:
    """Text value converted to a table column type (NULL where it is no valid value)."""
    if isinstance(data_type, _INTEGER_TYPES):
        return C.to_integer(raw, data_type.simpleString())
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return C.to_double(raw).cast(data_type)
    return raw.cast(data_type)


def typed_values(fields: Column, column_list: Column, schema: T.StructType
                 ) -> tuple[list[Column], Column]:
    """Typed columns of ``schema`` for one row and a flag for a bad number.

    Returns the converted value columns (aliased to the schema's names) and a
    boolean column that is true when a non-missing value of a numeric column
    did not convert.
    """
    values = []
    bad = []
    for f in schema.fields:
        raw = field_of(f.name, column_list, fields)
        value = convert(raw, f.dataType)
        values.append(value.alias(f.name))
        if isinstance(f.dataType, _INTEGER_TYPES):
            # Numeric text can still overflow the integer type.
            bad.append(raw.isNotNull() & value.isNull())
        elif not isinstance(f.dataType, T.StringType):
            bad.append(raw.isNotNull() & ~C.is_number(raw))
    flag = reduce(lambda a, b: a | b, bad) if bad else F.lit(False)
    return values, F.coalesce(flag, F.lit(False))


def _unknown_names(column_list: Column, schema: T.StructType) -> Column:
    names = F.array(*[F.lit(f.name) for f in schema.fields])
    return F.array_except(column_list, names)


def parse_uploads(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines of the given uploads, parsed once, with their manifest fields.

    Output: ``file_id, line_no, n_fields, fields, target_table, column_list``.
    """
    return data_lines(lines).join(
        files.select("file_id", "target_table", "column_list"), "file_id"
    )


def _number_problem(schemas: dict[str, T.StructType]) -> Column:
    """True when a row's target has a numeric column whose value is no number."""
    expr = F.lit(False)
    for target, schema in schemas.items():
        numeric = T.StructType([f for f in schema.fields if not isinstance(f.dataType, T.StringType)])
        if not numeric.fields:
            continue
        _, bad = typed_values(F.col("fields"), F.col("column_list"), numeric)
        expr = F.when(F.col("target_table") == F.lit(target), bad).otherwise(expr)
    return expr


def problems_of_parsed(files: DataFrame, parsed: DataFrame, schemas: dict[str, T.StructType]
                       ) -> DataFrame:
    """:func:`line_problems` from lines already parsed by :func:`parse_uploads`."""
    width = F.size("column_list")
    found = F.array(
        F.when(F.col("n_fields") > width, F.lit(TOO_MANY_FIELDS)),
        F.when(F.col("n_fields") < width, F.lit(TOO_FEW_FIELDS)),
        F.when(_number_problem(schemas), F.lit(NOT_A_NUMBER)),
    )
    per_line = parsed.select(
        "file_id", "line_no", F.explode(F.filter(found, lambda p: p.isNotNull())).alias("problem")
    )
    with_rows = parsed.select("file_id").distinct()
    empty = files.join(with_rows, "file_id", "left_anti").select(
        "file_id", F.lit(None).cast("int").alias("line_no"), F.lit(NO_DATA_ROWS).alias("problem")
    )
    unknown_expr = F.lit(False)
    for target, schema in schemas.items():
        unknown_expr = F.when(
            F.col("target_table") == F.lit(target),
            F.size(_unknown_names(F.col("column_list"), schema)) > 0,
        ).otherwise(unknown_expr)
    unknown = files.where(unknown_expr).select(
        "file_id", F.lit(None).cast("int").alias("line_no"), F.lit(UNKNOWN_COLUMN).alias("problem")
    )
    return per_line.unionByName(empty).unionByName(unknown).select(
        F.col("file_id").cast("bigint"), F.col("line_no").cast("int"), "problem"
    )


def line_problems(files: DataFrame, lines: DataFrame, schemas: dict[str, T.StructType]
                  ) -> DataFrame:
    """Every upload problem per file and line: ``file_id, line_no, problem``.

    ``schemas`` gives the columns of each target table; a file whose target
    has no schema there is only checked for its shape (no data rows, field
    counts).  File-level problems have a NULL ``line_no``.  Lines are parsed
    once; all line problems come from one projection.
    """
    return problems_of_parsed(files, parse_uploads(files, lines), schemas)


def file_verdicts(files: DataFrame, problems: DataFrame) -> DataFrame:
    """Per file: ``file_id, rejected`` (true when any rejecting problem was found)."""
    rejected = problems.where(F.col("problem").isin(REJECTING)).select("file_id").distinct()
    return files.select("file_id").join(
        rejected.withColumn("rejected", F.lit(True)), "file_id", "left"
    ).select("file_id", F.coalesce("rejected", F.lit(False)).alias("rejected"))


def typed_rows(files: DataFrame, lines: DataFrame, target: str, schema: T.StructType) -> DataFrame:
    """Rows of the uploads for ``target`` as ``schema`` plus ``file_id, line_no``.

    ``schema`` holds the table's columns without a generated key.  No row
    is dropped or checked here; use :func:`line_problems` first.
    """
    return typed_of_parsed(parse_uploads(files.where(F.col("target_table") == target), lines),
                           schema)


def typed_of_parsed(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """:func:`typed_rows` from lines already parsed by :func:`parse_uploads`."""
    values, _ = typed_values(F.col("fields"), F.col("column_list"), schema)
    return parsed.select("file_id", "line_no", *values)
