"""Command line: run one job over a folder of tables.

    python -m ruletag gender_model /data/tags --show 20
    python -m ruletag catalog_run_all /data/tags --output /data/out/profile
    python -m ruletag --list

The session comes from ``spark-submit`` / the environment (master, ``spark.checkpoint.dir``
and other settings are taken as configured).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ruletag import jobs


def available_jobs() -> dict:
    """Public job functions of :mod:`ruletag.jobs` taking (spark, folder)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ruletag", description="Run a tagging job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", help="write the result as Parquet to this new location")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error("give a job name from --list and a folder of tables")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ruletag {args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
