"""Run one query or job from the command line.

    spark-submit --py-files buslane.zip -m buslane end_to_end_refresh s3://bucket/bus/2026
    python -m buslane delayed_routes /data/bus/2026 --show 20
    python -m buslane route_daily_summary /data/bus/2026 --output s3://bucket/bus/out/daily

The session comes from the environment (spark-submit, a cluster's
defaults); locally one is created with the library's settings.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from buslane.plans import queries
from buslane.session import JOB_SETTINGS


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    jobs = available()
    parser = argparse.ArgumentParser(prog="buslane", description="Bus-operations analytics on Spark.")
    parser.add_argument("query", choices=sorted(jobs), help="query or job to run")
    parser.add_argument("data_dir", help="folder with the delivered tables (routes.parquet, trips.parquet, ...)")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--output", help="write the result as Parquet to this folder instead of printing")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"buslane {args.query}")
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = jobs[args.query](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    elif args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
