"""Run one job from the command line and store its result as Parquet.

    python -m tidewater hourly_hotspots /data/tables /data/out/hotspots
    spark-submit tidewater/cli.py recommend_user_based /data/tables /data/out/recs

Jobs are the public functions of the ``tidewater.plans`` modules that take
``(spark, tables_dir)``. Under spark-submit the session comes from the
submit settings; ``--master`` is for runs without it.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import demographics, fares, files, recommend, sensors, streams, text, trips
from tidewater.session import build_session

PLAN_MODULES = (fares, trips, demographics, sensors, files, streams, text, recommend)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public plan function whose first parameters are (spark, tables_dir)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="tidewater", description="Run one tidewater job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir", help="folder holding one Parquet file per table")
    parser.add_argument("out_path", help="new folder for the job's result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing result folder")
    args = parser.parse_args(argv)
    existing = SparkSession.getActiveSession()
    spark = existing or build_session(f"tidewater-{args.job}", master=args.master)
    result = known[args.job](spark, args.tables_dir)
    result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out_path)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
