"""Run one job from the command line.

    python -m farebox --list
    python -m farebox hourly_demand_pickup /data/trips/2018 --show 20
    spark-submit --py-files farebox.zip -m farebox speed_by_hour s3://bucket/trips

The session comes from the environment (``spark-submit`` options or
defaults); set ``spark.checkpoint.dir`` and ``farebox.output.dir`` there for
a cluster. A job that publishes reports writes them under the output folder;
the command prints the result rows (``--show``) or writes them as Parquet
(``--out``); jobs that derive several reports from one pass give one
table (or one subfolder) per report.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from farebox.plans import demand, flows, maps, models, payments, planning, routes, travel, trips
from farebox.streaming import jobs as streaming

_MODULES = [flows, routes, demand, travel, payments, trips, maps, models, planning, streaming]


def available_jobs() -> dict:
    """Every public job ``name -> function(spark, data_dir)`` defined in the job modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m farebox", description="Run a farebox job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder with yellow_trips, trip_extract and taxi_zones")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result rows as Parquet to this new folder instead of printing")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error("give a job from --list and a data folder")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"farebox {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    # Jobs that derive several reports from one pass return them by name.
    results = result if isinstance(result, dict) else {None: result}
    for name, df in results.items():
        if args.out:
            df.write.mode("errorifexists").parquet(args.out if name is None else f"{args.out}/{name}")
        else:
            if name is not None:
                print(name)
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
