"""Key, copy, match and fan-out checks, and their laws on the sample tables."""

from pyspark.sql import functions as F
from motorlake.plans import jobs
from motorlake.sources.tables import read_cars, read_sales


def test_removing_repeated_rows_leaves_no_copies(spark, data_dir):
    folder = f"{data_dir}/odd"
    listed = jobs.repeated_load_rows(spark, folder)
    for name, df in [("car_data", read_cars(spark, folder)), ("consumer_data", read_sales(spark, folder))]:
        drop = listed.where(F.col("table_name") == name).select("Id")
        kept = df.join(drop, "Id", "left_anti").drop("Id")
        assert kept.count() == kept.distinct().count()


def test_fanout_law(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    total = jobs.join_fanout_by_model(spark, folder).agg(F.sum("joined_rows")).first()[0]
    assert total == jobs.sales_catalogue_join(spark, folder).count()
