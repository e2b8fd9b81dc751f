"""Command line: run one job over a folder of raw extracts.

    python -m starmart sales_rollup /data/extracts --out /data/reports/sales_rollup
    python -m starmart --list

Without ``--out`` the first rows are printed. The session comes from
``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings apply;
set ``spark.checkpoint.dir`` to a folder the whole cluster can reach.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from starmart import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
        and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description="Run one warehouse or report job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet extracts")
    parser.add_argument("--out", help="write the result here as Parquet (replacing earlier output)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.source_dir:
        parser.error("give a job from --list and a source folder")

    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
