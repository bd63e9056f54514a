"""Command line: run one named job over a folder of tables.

    python -m haulkit <job> <tables_dir> <output_dir>   # writes Parquet
    python -m haulkit --list

Jobs are the functions of ``haulkit.jobs`` taking ``(spark, tables_dir)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from haulkit.jobs import dispatch, fleet, insights, landing, publishing


def available_jobs() -> dict:
    jobs = {}
    for module in (dispatch, fleet, insights, landing, publishing):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="haulkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir or not args.output_dir:
        parser.error("give a known job, a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"haulkit-{args.job}").getOrCreate()
    jobs[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
