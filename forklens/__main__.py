"""Run one job from the command line and write its result as parquet.

    spark-submit --py-files forklens.zip forklens/__main__.py merge_plan \\
        s3://bucket/export/2026-01-08 s3://bucket/results/merge_plan/2026-01-08

or, on one machine, ``python -m forklens <job> <tables> <result folder>``.
The result folder must not exist yet; nothing is overwritten.  ``--list``
prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from forklens.plans import approx_jobs, check_jobs, jobs, merge_jobs, refresh_jobs, report_jobs
from forklens.session import builder_with_defaults
from forklens.streaming import jobs as stream_jobs

MODULES = (jobs, merge_jobs, report_jobs, check_jobs, approx_jobs, refresh_jobs, stream_jobs)
HELPERS = {"history", "first_sightings", "first_deliveries", "check_failure_holdout"}


def available() -> dict:
    """Every job: a public function of (spark, data_dir, ...) in the job modules."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="forklens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding the exported tables")
    parser.add_argument("result", nargs="?", help="new folder for the result (parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs_by_name = available()
    if args.list or not args.job:
        for name in sorted(jobs_by_name):
            doc = (inspect.getdoc(jobs_by_name[name]) or "").split("\n")[0]
            print(f"{name:34} {doc}")
        return 0
    if args.job not in jobs_by_name or not args.tables or not args.result:
        parser.error("give a known job, the tables folder and a result folder (see --list)")
    spark = builder_with_defaults(SparkSession.builder.appName(f"forklens {args.job}")).getOrCreate()
    jobs_by_name[args.job](spark, args.tables).write.parquet(args.result)
    return 0


if __name__ == "__main__":
    sys.exit(main())
