"""Loading and scanning CSV files from storage."""

import os

import pytest
from pyspark.sql import functions as F

from motorlake.plans import loads
from motorlake.schemas import CAR_DATA, CONSUMER_DATA
from motorlake.sources import csv_files
from tests.test_loads import CATALOGUE_TEXT, SALES_TEXT
from tests.uploads_builder import CATALOGUE, SALES


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_sales_file_with_short_header(spark, scratch_dir):
    path = write(scratch_dir, "consumer_data.csv", SALES_TEXT)
    wh_dir = os.path.join(scratch_dir, "wh")
    got = loads.load_csv_file(spark, path, wh_dir, CONSUMER_DATA, SALES).orderBy("Id").collect()
    assert len(got) == 8
    assert tuple(got[0]) == (1, "USA", "Arno", "One", 2021, 4.0, 10)
    assert tuple(got[4]) == (5, "Japan", "Brio", "500", 2022, None, None)


# Made-up lines exercising quoting, spaces, CRLF, short rows and rounding.
@pytest.mark.parametrize("text,expected", [
    ('h\n"A ""x""",B,2020,2.5,Gas\n', ("A \"x\"", "B", 2020, 3, "Gas")),
    ("h\r\n A ,B,2020,NA,Gas\r\n\r\n", (" A ", "B", 2020, None, "Gas")),
    ("h\nA,B,2020\n", ("A", "B", 2020, None, None)),
    ('h\n"A, Inc",B,-2.5,1,None\n', ("A, Inc", "B", -3, 1, None)),
    ("\nA,B,2020,0.49999999999,Gas\n", ("A", "B", 2020, 0, "Gas")),
    ("\r\n\r\nA,B,2020,1,Gas\r\n", ("A", "B", 2020, 1, "Gas")),
])
def test_parsing_rules(spark, scratch_dir, text, expected):
    path = write(scratch_dir, "f.csv", text)
    got = loads.load_csv_file(spark, path, os.path.join(scratch_dir, "wh"), CAR_DATA, CATALOGUE)
    assert [tuple(r)[1:] for r in got.collect()] == [expected]


def test_missing_file_and_unknown_column(spark, scratch_dir):
    wh_dir = os.path.join(scratch_dir, "wh")
    with pytest.raises(FileNotFoundError):
        loads.load_csv_file(spark, os.path.join(scratch_dir, "nope.csv"), wh_dir, CAR_DATA, CATALOGUE)
    path = write(scratch_dir, "f.csv", "h\nA,B,2020,Base\n")
    with pytest.raises(loads.UploadRejected, match="Trim"):
        loads.load_csv_file(spark, path, wh_dir, CAR_DATA, ["Make", "Model", "Year", "Trim"])


def test_scan_with_own_header_and_inferred_types(spark, scratch_dir):
    path = write(scratch_dir, "c.csv", CATALOGUE_TEXT)
    df = csv_files.read_csv_inferred(spark, path)
    assert df.columns == ["Make", "Model", "Year", "Price", "Engine_Type"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "string", "bigint", "bigint", "string"]
    assert df.count() == 6


def test_headers_of_both_kinds_are_found_in_one_pass(spark, scratch_dir):
    """Files with and without names of their own; reading the rows doesn't search for headers again."""
    for name, text in {"own": "\nA,B\n1,2\n", "named": "\n1,2\n\n3,4\n", "blank": "\n\n", "empty": ""}.items():
        write(scratch_dir, name, text)
    lines = csv_files.file_lines(spark, scratch_dir)
    header, rows = csv_files.split_header(lines, own_names=~F.col("file_name").endswith("named"))
    short = lambda df, column: sorted((os.path.basename(r.file_name), r[column]) for r in df.collect())
    assert short(header, "header") == [("named", [""]), ("own", ["A", "B"])]
    assert short(rows, "_fields") == [("named", ["1", "2"]), ("named", ["3", "4"]), ("own", ["1", "2"])]
    assert "Aggregate" not in rows._jdf.queryExecution().executedPlan().toString()
