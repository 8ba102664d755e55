"""Run one job from the command line and write its result as Parquet.

    python -m socialpulse JOB TABLES_DIR OUTPUT_DIR [--mode errorifexists|overwrite|append]
    python -m socialpulse --list

TABLES_DIR holds the input tables as <name>.parquet. The session comes from
spark-submit or the environment; spark.checkpoint.dir must name a folder all
executors can reach (jobs keep their working tables there).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from socialpulse.plans import jobs


def available_jobs() -> dict:
    """Every public job of socialpulse.plans.jobs taking (spark, tables_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        names = [p.name for p in params]
        rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
        if names[:2] == ["spark", "tables_dir"] and rest_optional:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="socialpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "overwrite", "append"],
                        help="what to do when OUTPUT_DIR exists (default: stop with an error)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("JOB, TABLES_DIR and OUTPUT_DIR are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"socialpulse-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    result.write.mode(args.mode).parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
