"""Recompute every report from the current tables into its own output table.

The sales table is read once: it is reduced to one row per (Country, Make,
Model, Year) holding row count, volume sum and review sum and count, and
that rollup is written to the output folder.  Every output is written as a
new version (see :mod:`motorlake.sources.versions`), so a refresh never
deletes or overwrites what an earlier refresh wrote.  All six reports and the chart
series are then derived from the rollup (much smaller than the sales table)
and the catalogue, so the cost of a refresh is one scan of the sales table
plus small jobs, instead of one scan per report.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.operators.joins import with_match_keys
from motorlake.plans import reports
from motorlake.sources import versions

ROLLUP = "_sales_rollup"

REPORT_NAMES = [
    "sales_by_country_model",
    "top_country_per_model",
    "models_sold_in_not_in",
    "avg_price_by_country_engine",
    "avg_review_by_engine",
    "sales_by_year_engine",
    "sales_year_engine_series",
]


def sales_rollup(sales: DataFrame) -> DataFrame:
    """Sales reduced per (Country, Make, Model, Year): rows, volume, review sum and count."""
    return sales.groupBy("Country", "Make", "Model", "Year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("Sales_Volume").cast("bigint")).alias("volume"),
        F.sum("Review_Score").alias("score_sum"),
        F.count("Review_Score").alias("score_n"),
    )


def reports_from_rollup(rollup: DataFrame, cars: DataFrame) -> dict[str, DataFrame]:
    """Every report computed from the sales rollup and the catalogue."""
    totals = rollup.groupBy("Country", "Make", "Model").agg(
        F.sum("volume").cast("bigint").alias("total_cars")
    )
    keyed = with_match_keys(rollup)
    per_country = keyed.groupBy("Make", "Model", "Country").agg(F.sum("rows").alias("m"))
    per_model = keyed.groupBy("Make", "Model").agg(
        F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n")
    )
    per_year = keyed.groupBy("Make", "Model", "Year").agg(F.sum("volume").alias("volume"))
    yearly = reports.year_engine_from_volumes(per_year, cars)
    return {
        "sales_by_country_model": totals,
        "top_country_per_model": reports.leading_countries(
            totals.withColumnRenamed("total_cars", "sv")),
        "models_sold_in_not_in": reports.models_sold_in_not_in(rollup),
        "avg_price_by_country_engine": reports.avg_price_from_counts(per_country, cars),
        "avg_review_by_engine": reports.avg_review_from_sums(per_model, cars),
        "sales_by_year_engine": yearly.orderBy(F.asc_nulls_last("Year"),
                                               F.asc_nulls_last("Engine_Type")),
        "sales_year_engine_series": reports.series_from_yearly(yearly),
    }


def refresh_reports(spark: SparkSession, sales: DataFrame, cars: DataFrame, output_dir: str
                    ) -> DataFrame:
    """Write every report into a new version of the report set at ``output_dir``.

    The set is one folder holding the sales rollup and one table per
    report; it is recorded as the newest version once every report is
    written, so readers never see a half-refreshed set.  Returns one row per
    report: ``report, rows, location``.  :func:`read_report` reads the newest.
    """
    run = f"refresh-{uuid.uuid4().hex}"
    folder = versions.new_version_path(output_dir)
    sales_rollup(sales).write.parquet(f"{folder}/{ROLLUP}")
    rollup = spark.read.parquet(f"{folder}/{ROLLUP}")
    written = []
    for name, df in reports_from_rollup(rollup, cars).items():
        df.write.parquet(f"{folder}/{name}")
        written.append((name, f"{folder}/{name}"))
    versions.record(spark, output_dir, folder, run)
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("location"))
        for name, path in written
    ]
    return reduce(DataFrame.unionByName, parts)


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame | None:
    """One report from the newest refreshed report set."""
    folder = versions.latest_path(spark, output_dir)
    return spark.read.parquet(f"{folder}/{name}") if folder else None
