"""Command line: run a month, backfill, or write one report.

    python -m tripyard run-month --deliveries PATH --lake PATH --period 2025-01 \\
        [--warehouse PATH --warehouse-db NAME] [--catalog-db NAME] [--listing PATH]
    python -m tripyard backfill --deliveries PATH --lake PATH [--catalog-db NAME]
    python -m tripyard report NAME --tables DIR --out PATH

Under ``spark-submit`` the master and resources come from the submit
command. ``report`` writes the job's result as Parquet to a new ``--out``
folder and refuses to replace an existing one.
"""

from __future__ import annotations

import argparse
import importlib
import json

from tripyard.schema import Period
from tripyard.session import build_session

REPORT_MODULES = ["profiles", "marts", "zones", "lake", "pipeline", "streams", "late", "upkeep", "demand"]


def find_report(name: str):
    for m in REPORT_MODULES:
        mod = importlib.import_module(f"tripyard.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == mod.__name__:
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="tripyard")
    sub = ap.add_subparsers(dest="cmd", required=True)
    rm = sub.add_parser("run-month")
    rm.add_argument("--deliveries", required=True)
    rm.add_argument("--lake", required=True)
    rm.add_argument("--period", required=True, type=Period.parse)
    rm.add_argument("--warehouse")
    rm.add_argument("--warehouse-db", default="trip_warehouse")
    rm.add_argument("--catalog-db")
    rm.add_argument("--listing", help="Parquet listing of objects the lake already holds")
    bf = sub.add_parser("backfill")
    bf.add_argument("--deliveries", required=True)
    bf.add_argument("--lake", required=True)
    bf.add_argument("--catalog-db")
    rp = sub.add_parser("report")
    rp.add_argument("name")
    rp.add_argument("--tables", required=True)
    rp.add_argument("--out", required=True)
    args = ap.parse_args(argv)

    spark = build_session()
    from tripyard.operators.warehouse import Warehouse
    from tripyard.plans import stages
    from tripyard.sources.lake import Lake

    if args.cmd == "run-month":
        lake = Lake(spark, args.lake)
        wh = Warehouse(spark, args.warehouse, args.warehouse_db) if args.warehouse else None
        listing = spark.read.parquet(args.listing) if args.listing else None
        summary = stages.run_one_month(
            spark, spark.read.parquet(args.deliveries), args.period, lake, wh, args.catalog_db, listing
        )
        print(json.dumps(summary))
    elif args.cmd == "backfill":
        done = stages.backfill(spark, spark.read.parquet(args.deliveries), Lake(spark, args.lake), catalog_database=args.catalog_db)
        print(json.dumps({"months": [str(p) for p in done]}))
    else:
        find_report(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
