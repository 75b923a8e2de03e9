"""Run a named job from the command line.

    python -m tallyard list
    python -m tallyard run top_products --data /path/to/tables [--out /path/result]
    python -m tallyard build star --data /path/to/tables --into /path/star
    python -m tallyard refresh --delivery /path/to/csv --into /path/tables
    python -m tallyard sql "SELECT count(*) FROM fact_sales" --data /path/to/tables

``run`` and ``sql`` print the result (first rows) or write it as Parquet to ``--out``.  ``build``
and ``refresh`` leave their tables in ``--into``, replacing earlier ones, and print row counts.
"""

from __future__ import annotations

import argparse
import inspect

from tallyard import catalog
from tallyard.plans import jobs as delivery_jobs
from tallyard.plans.star import build_star
from tallyard.plans.warehouse import build_warehouse
from tallyard.session import build_session
from tallyard.sources.feed import type_feed
from tallyard.sources.tables import read_feed, read_star, star_sql

#: Sets of tables that can be built from the landed feed into a chosen folder.
BUILDS = {
    "star": lambda feed, into: build_star(type_feed(feed), into),
    "strict-star": lambda feed, into: build_star(type_feed(feed), into, keys="strict"),
    "warehouse": build_warehouse,
}


def _jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if fn.__module__ == catalog.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyard")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one named job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--rows", type=int, default=20)
    build = sub.add_parser("build", help="build a set of tables into a folder")
    build.add_argument("tables", choices=sorted(BUILDS))
    build.add_argument("--data", required=True, help="folder holding pet_feed.parquet")
    build.add_argument("--into", required=True, help="folder that receives the tables")
    refresh = sub.add_parser("refresh", help="land delivered CSV files, build star and reports")
    refresh.add_argument("--delivery", required=True, help="folder of CSV files")
    refresh.add_argument("--into", required=True, help="folder that receives the tables")
    sql = sub.add_parser("sql", help="answer a SELECT statement over the star")
    sql.add_argument("statement")
    sql.add_argument("--data", required=True, help="folder holding the star tables")
    sql.add_argument("--out", help="write the result as Parquet here")
    sql.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    spark = build_session("tallyard")
    if args.command == "build":
        BUILDS[args.tables](read_feed(spark, args.data), args.into).show(truncate=False)
        return
    if args.command == "refresh":
        delivery_jobs.refresh_all(spark, args.delivery, args.into).show(50, truncate=False)
        return
    result = (star_sql(read_star(spark, args.data), args.statement) if args.command == "sql"
              else jobs[args.job](spark, args.data))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
