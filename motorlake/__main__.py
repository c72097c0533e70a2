"""Command line: run a report or check, profile or load a CSV file, or refresh all reports.

Examples::

    python -m motorlake report sales_by_year_engine --tables /data/tables --out /data/reports
    python -m motorlake profile-csv /landing/sales.csv
    python -m motorlake load-csv /landing/sales.csv --warehouse /data/wh --table consumer_data \\
        --columns Country,Make,Model,Year,Review_Score,Sales_Volume
    python -m motorlake refresh --tables /data/tables --out /data/reports

Report output is written as a new version of ``<out>/<name>`` (see
:mod:`motorlake.sources.versions`); the version folder is printed.
"""

from __future__ import annotations

import argparse
import sys
import uuid

from motorlake.plans import explore, jobs, loads, refresh
from motorlake.session import build_session
from motorlake.sources import versions
from motorlake.sources.tables import read_cars, read_sales

# Jobs of (spark, tables_dir) that the command line can run.
REPORTS = {
    name: getattr(jobs, name)
    for name in [
        "sales_by_country_model", "sales_by_country_model_year", "top_country_per_model",
        "country_rank_per_model", "models_sold_in_not_in", "sales_catalogue_join",
        "avg_price_by_country_engine", "avg_review_by_engine", "sales_by_year_engine",
        "sales_year_engine_series", "engine_share_by_country", "engine_mix_by_model",
        "electric_lead_by_country",
        "check_primary_key", "repeated_load_rows", "sales_without_catalogue_match",
        "join_fanout_by_model", "late_sales_rows", "country_name_variants", "make_name_variants",
        "profile_table_columns", "describe_numeric_columns", "describe_numeric_approx",
    ]
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="motorlake", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("report", help="run one report or check")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--tables", required=True, help="folder holding car_data and consumer_data")
    r.add_argument("--out", required=True, help="folder to write the result under")
    pc = sub.add_parser("profile-csv", help="show the columns of a CSV file, or of all files in a folder, with types and statistics")
    pc.add_argument("path")
    lc = sub.add_parser("load-csv", help="load CSV file(s) into a warehouse table")
    lc.add_argument("path")
    lc.add_argument("--warehouse", required=True)
    lc.add_argument("--table", required=True)
    lc.add_argument("--columns", required=True, help="comma-separated names, by position")
    rf = sub.add_parser("refresh", help="recompute every report from the current tables")
    rf.add_argument("--tables", required=True)
    rf.add_argument("--out", required=True)
    p.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "report":
        df = REPORTS[args.name](spark, args.tables)
        path = versions.publish(spark, df, f"{args.out.rstrip('/')}/{args.name}",
                                f"cli-{uuid.uuid4().hex}")
        print(path)
    elif args.command == "profile-csv":
        columns = explore.profile_csv_files(spark, args.path).orderBy("file_name", "position")
        print("\t".join(columns.columns))
        for row in columns.collect():
            print("\t".join("" if v is None else str(v) for v in row))
    elif args.command == "load-csv":
        columns = [c.strip() for c in args.columns.split(",")]
        appended = loads.load_csv_file(spark, args.path, args.warehouse, args.table, columns)
        print(f"{appended.count()} rows appended to {args.table}")
    else:
        summary = refresh.refresh_reports(spark, read_sales(spark, args.tables),
                                          read_cars(spark, args.tables), args.out)
        for row in summary.collect():
            print(f"{row.report}\t{row.rows}\t{row.location}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
