"""Command line: run a job over a registry folder and print or store its result.

    python -m facstar load SOURCE_DIR [--warehouse-dir DIR]
    python -m facstar run JOB SOURCE_DIR [--output DIR]

(or `spark-submit facstar/__main__.py ...` on a cluster, with the package on the path).

`load` stores the star and the doctors extract and prints the stored row counts. `run` runs
one named job (any function in `facstar.plans` taking `(spark, source_dir)`), and either
shows its first rows or writes all of them as Parquet to `--output`.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from facstar.plans import matching, models, pages, records, reports, warehouse

MODULES = [records, warehouse, reports, pages, matching, models]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="facstar")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="store the star and the doctors extract")
    load.add_argument("source_dir")
    load.add_argument("--warehouse-dir")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--output", help="write the result as Parquet to this new folder instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("facstar").getOrCreate()
    if args.command == "load":
        warehouse.registry_warehouse_load(spark, args.source_dir, args.warehouse_dir).show()
    else:
        result = find_job(args.job)(spark, args.source_dir)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(20, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
