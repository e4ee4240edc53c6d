"""Run one job from the command line.

    python -m slipway <job> <source_dir> [--output PATH] [--target PATH]

``source_dir`` holds the raw tables as ``<table>.parquet``. The job's result is written
to ``--output`` as Parquet when given, otherwise its first rows are printed. Jobs that
keep a stored table (loads, the mart, the gated refresh) take ``--target``; run them
daily with the same target and they resume from their committed progress.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from slipway import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="slipway", description="Run a slipway warehouse job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--target", help="stored-table folder for jobs that keep one")
    args = parser.parse_args(argv)
    # batch runs need no web UI; it stays off unless the submitting config turns it on
    spark = SparkSession.builder.appName(f"slipway-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    fn = known[args.job]
    kwargs = {"target": args.target} if args.target and "target" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
