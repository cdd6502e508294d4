"""Run one job from the command line and store its result as Parquet.

    python -m strata <job> <tables_dir> <output_dir> [--overwrite]
    python -m strata --list

``<job>`` is a job name without its ``_job`` suffix (for example ``household_income``). The job
reads the named tables from ``<tables_dir>``; jobs that keep tables or stream state put them
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from strata.plans import benchmark, catalog, entries, generate, holdings, household_reports, households, settlement


def available_jobs() -> dict:
    jobs = {}
    for module in (households, household_reports, holdings, settlement, entries, benchmark, generate, catalog):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                params = list(inspect.signature(fn).parameters.values())
                required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
                if not required:
                    jobs[name[: -len("_job")]] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description="Run one strata job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--overwrite", action="store_true", help="replace the output folder if it exists")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(jobs))
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("job, tables_dir and output_dir are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
