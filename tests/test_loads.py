"""Loading uploads into warehouse tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlake.plans import loads
from motorlake.schemas import CAR_DATA, CONSUMER_DATA
from tests.uploads_builder import CATALOGUE, SALES, uploads

# Made-up catalogue and sales files for the tests.
CATALOGUE_TEXT = """Make,Model,Year,Price,Engine Type
Arno,One,2019,10000,Electric
Arno,One,2020,20000,Electric
Arno,One,2021,60000,Thermal
Brio,500,2020,30000,Thermal
Brio,One,2020,40000,Electric
Cora,Unsold,2020,90000,Gas
"""

# Header one name short, as the sales uploads arrive.
SALES_TEXT = """Country,Model,Year,Review Score,Sales Volume
USA,Arno,One,2021,4.0,10
USA,Arno,One,2022,2.0,5
France,Arno,One,2021,3.0,15
USA,Brio,500,2021,5.0,7
Japan,Brio,500,2022,,

USA,Brio,One,2022,1.0,0
USA,Dax,,2021,2.0,3
France,Dax,,2021,2.0,4
"""


def test_short_rows_padded_and_decimals_rounded(spark, scratch_dir):
    text = "h\nArno,One,2019.5\nArno,Two,2018,35.5,Gas\n"
    files, lines = uploads(spark, [(1, CAR_DATA, CATALOGUE, text, 0)])
    got = loads.load_upload(spark, files, lines, scratch_dir).orderBy("Id").collect()
    assert [tuple(r) for r in got] == [(1, "Arno", "One", 2020, None, None),
                                      (2, "Arno", "Two", 2018, 36, "Gas")]


def test_ids_of_a_rejected_file_stay_free(spark, scratch_dir):
    names = ["Id", *CATALOGUE]
    text = lambda *ids: "h\n" + "".join(f"{i},A,B,2020,1,Gas\n" for i in ids)
    files, lines = uploads(spark, [(1, CAR_DATA, names, text(1, 2), 0), (2, CAR_DATA, names, text(2, 3), 1),
                                   (3, CAR_DATA, names, text(3), 2), (4, CAR_DATA, names, text(4, 4), 3), (5, CAR_DATA, names, text(4), 4)])
    out = {r.file_id: r.status for r in loads.load_uploads(spark, files, lines, scratch_dir).collect()}
    assert out == {1: "loaded", 2: "rejected", 3: "loaded", 4: "rejected", 5: "loaded"}


def test_end_to_end_run_on_clean_uploads(spark, scratch_dir):
    # Made-up uploads without errors.
    files, lines = uploads(spark, [(1, CAR_DATA, CATALOGUE, "h\nA,X,2020,1,Electric\nB,Y,2020,1,Thermal\n", 0),
                                   (2, CONSUMER_DATA, SALES, "h\nUSA,A,X,2021,4.0,10\nUSA,B,Y,2021,4.0,5\n", 1)])
    again = files.withColumn("file_id", F.col("file_id") + 2), lines.withColumn("file_id", F.col("file_id") + 2).unionByName(lines)
    run = lambda files, lines, first: [tuple(r) for r in loads.load_and_chart(
        spark, files.where(F.col("file_id") == first), files.where(F.col("file_id") == first + 1), lines, scratch_dir).collect()]
    assert run(files, lines, 1) == [(2021, 10, 5)]
    assert run(*again, 3) == [(2021, 40, 20)]  # both tables hold every row twice
