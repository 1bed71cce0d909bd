"""Run one named job from the command line.

    python -m eventide --list
    python -m eventide JOB FOLDER [--out PATH] [--show N]

``FOLDER`` holds the tables as ``<name>.parquet``. With ``--out`` the result
is written there as Parquet; otherwise its first rows are printed. The
Spark session comes from the environment (``spark-submit`` settings or a
local session).
"""

from __future__ import annotations

import argparse
import inspect

from eventide.plans import feed_reports, lateness_reports, progress_reports, replay, stream_jobs, table_jobs

_MODULES = (lateness_reports, feed_reports, progress_reports, replay, stream_jobs, table_jobs)


def jobs() -> dict:
    """Every public ``job(spark, folder)`` function of the plans modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m eventide", description="Run an eventide job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown job or missing folder; see --list ({args.job})")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"eventide-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    df = available[args.job](spark, args.folder)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
