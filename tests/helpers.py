"""Shared helpers for comparing results."""

import math

import duckdb


def normalize(rows, digits=9):
    """Rows as sorted tuples, doubles rounded, so results compare as multisets."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                vals.append(None if math.isnan(v) else round(v, digits))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def duckdb_rows(tables_dir, sql, names=("car_data", "consumer_data", "csv_files", "csv_lines")):
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM '{tables_dir}/{n}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]
