"""Command line: run the warehouse refresh or one job over a folder of raw tables.

    python -m larder refresh SOURCE_DIR [--run-id ID]
    python -m larder job NAME SOURCE_DIR [--output PATH]

``refresh`` runs bronze, checks, silver, gold and views and prints every
table's row count; ``job`` runs one named job (for example
``report_sales_performance``) and prints it or writes it as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ["larder.plans.silver", "larder.plans.quality", "larder.plans.gold", "larder.plans.views",
           "larder.plans.reports", "larder.plans.audit", "larder.plans.analytics", "larder.plans.refresh",
           "larder.plans.landing", "larder.plans.history", "larder.plans.restatement", "larder.plans.replenishment",
           "larder.plans.recommendations", "larder.streaming.jobs"]


def find_job(name: str):
    for module in MODULES:
        job = getattr(importlib.import_module(module), name, None)
        if callable(job):
            return job
    raise SystemExit(f"no job named {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="larder")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("source_dir")
    r.add_argument("--run-id")
    j = sub.add_parser("job")
    j.add_argument("name")
    j.add_argument("source_dir")
    j.add_argument("--output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("larder").getOrCreate()
    if args.command == "refresh":
        from larder.plans.refresh import full_refresh
        full_refresh(spark, args.source_dir, run_id=args.run_id).show(100, truncate=False)
    else:
        df = find_job(args.name)(spark, args.source_dir)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
