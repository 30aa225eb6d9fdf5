"""Run one job from the command line.

    python -m wardflow extract_measurements /data/hospital --out /data/out/str

Prints the row count, or writes the result as Parquet to ``--out``.  The
Spark session comes from the environment (``spark-submit`` settings or a
local session).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from wardflow import jobs


def available_jobs() -> dict:
    """Every public job of ``wardflow.jobs``: functions of (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    runnable = available_jobs()
    parser = argparse.ArgumentParser(prog="wardflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(runnable))
    parser.add_argument("data_dir", help="folder holding one Parquet table per input")
    parser.add_argument("--out", help="write the result here as Parquet, replacing it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"wardflow-{args.job}").getOrCreate()
    result = runnable[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
