"""Column profiles and numeric descriptions of a DataFrame.

Each profile is one aggregation over the input (a partial aggregate per
task and one small final merge) whose single wide result row is reshaped
into one row per column.  Exact quartiles come from a distributed selection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.operators.quantiles import exact_quantiles
from motorlake.schemas import sql_type_name

QUARTILES = [0.25, 0.5, 0.75]
# percentile_approx accuracy: the rank error is at most n / accuracy.
DEFAULT_APPROX_ACCURACY = 10_000


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and, per column, position, name, SQL type and non-NULL count.

    Output columns: ``table_name, position, column_name, data_type, rows,
    non_null``; an empty string counts as a value.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)
    ]
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(sql_type_name(f.dataType)).alias("data_type"),
            F.col(f"_nn{i}").cast("bigint").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return wide.select(F.col("_rows").cast("bigint").alias("rows"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "position", "column_name", "data_type", "rows",
        "non_null",
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`profile_columns` of several tables."""
    return reduce(DataFrame.unionByName, [profile_columns(df, n) for n, df in tables.items()])


def describe_numeric(df: DataFrame, table_name: str, columns: list[str], approx: bool = False,
                     accuracy: int = DEFAULT_APPROX_ACCURACY) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of numeric columns.

    Exact quartiles interpolate linearly at position q*(n-1) of the sorted
    non-NULL values.  With ``approx`` the quartiles come from a bounded-size
    quantile sketch, in the same pass as the rest; their rank error is at most
    n/accuracy and they are values of the column.  ``std`` is NULL below two
    values; everything but ``count`` is NULL without values.
    """
    number = lambda c: F.col(f"`{c}`").cast("double")
    wide = df.agg(*[
        F.struct(
            F.lit(i).alias("i"), F.lit(c).alias("column_name"), F.count(number(c)).alias("count"), F.avg(number(c)).alias("mean"),
            F.stddev_samp(number(c)).alias("std"), F.min(number(c)).alias("min"), F.max(number(c)).alias("max"),
            *([F.percentile_approx(number(c), QUARTILES, accuracy).alias("quantiles")] if approx else []),
        ).alias(f"_c{i}") for i, c in enumerate(columns)
    ])
    described = wide.select(F.inline(F.array(*[f"_c{i}" for i in range(len(columns))])))
    if not approx:
        cells = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), number(c).alias("value")) for i, c in enumerate(columns)])))
        described = described.join(exact_quantiles(cells, ["i"], "value", QUARTILES), "i", "left")
    quartile = [F.col("quantiles")[i].cast("double").alias(name) for i, name in enumerate(("p25", "p50", "p75"))]
    return described.select(F.lit(table_name).alias("table_name"), "column_name", F.col("count").cast("bigint").alias("count"),
                            "mean", "std", "min", *quartile, "max")


def describe_tables(tables: dict[str, tuple[DataFrame, list[str]]], approx: bool = False,
                    accuracy: int = DEFAULT_APPROX_ACCURACY) -> DataFrame:
    """:func:`describe_numeric` of several tables, each with its numeric columns."""
    parts = [describe_numeric(df, n, cols, approx, accuracy) for n, (df, cols) in tables.items()]
    return reduce(DataFrame.unionByName, parts)
