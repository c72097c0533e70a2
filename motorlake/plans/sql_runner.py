"""Run caller-supplied SQL written with double-quoted column names.

Statements written for PostgreSQL quote identifiers with double quotes
(``consumer_data."Country"``).  Spark reads double-quoted text as a string
literal unless ``spark.sql.ansi.doubleQuotedIdentifiers`` is on (it needs
ANSI mode), in which case a filter on such a "column" would silently match
nothing.  The runner switches both settings on only while the statement is
parsed and analyzed, registers the given tables as temporary views for that
time, and restores the session afterwards.  Analysis is eager, so a
statement that fails to parse or names an unknown column raises at once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}
_UNALIASED_CALL = re.compile(r"^([A-Za-z_][A-Za-z0-9_]*)\(.*\)$", re.S)


def _temp_view_names(spark: SparkSession) -> set[str]:
    return {t.name for t in spark.catalog.listTables() if t.isTemporary}


def postgres_style_names(df: DataFrame) -> DataFrame:
    """Rename unaliased function columns such as ``avg(Price)`` to ``avg``.

    PostgreSQL names an unaliased call after the function; Spark uses the
    whole expression.  A name is only changed when the result stays unique.
    """
    names = df.columns
    wanted = []
    for name in names:
        m = _UNALIASED_CALL.match(name)
        wanted.append(m.group(1).lower() if m else name)
    final = [w if wanted.count(w) == 1 and (w == n or w not in names) else n
             for n, w in zip(names, wanted)]
    return df.toDF(*final) if final != names else df


def run_quoted_sql(spark: SparkSession, statement: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Analyze ``statement`` over ``tables`` with double quotes naming columns.

    ``tables`` maps the names the statement uses to DataFrames.  Settings and
    any temporary views of the same names are restored before returning.
    """
    saved = {k: spark.conf.get(k, None) for k in _SETTINGS}
    existing = _temp_view_names(spark)
    shadowed = {n: spark.table(n) for n in tables if n in existing}
    try:
        for k, v in _SETTINGS.items():
            spark.conf.set(k, v)
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        result = postgres_style_names(spark.sql(statement))
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, df in shadowed.items():
            df.createOrReplaceTempView(name)
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    return result
