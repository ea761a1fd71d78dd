"""Run one job from the command line, for example under spark-submit.

    spark-submit --py-files tillroll.zip tillroll/__main__.py run_daily_sales_job s3://bucket/sales
    python -m tillroll revenue_per_product /data/sales --show 20
    python -m tillroll --list

The job's result is written to ``--output`` as Parquet when given, otherwise shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tillroll.plans import analytics, dashboard, feed, jobs, masterdata, quality, revenue, streaming

MODULES = [masterdata, revenue, dashboard, quality, feed, jobs, analytics, streaming]


def available_jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description="Run a tillroll job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in found or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    result = found[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
