"""Run one job over a folder of tables from the command line.

    python -m tripmetrics <module>.<job> <data_dir> [--out <folder>] [--format parquet|csv] [--show N]

``<module>`` is one of the ``tripmetrics.plans`` modules (``demand_reports``,
``operations_reports``, ``context_reports``, ``spatial_reports``,
``insight_reports``, ``forecast_jobs``, ``storage_jobs``, ``stream_jobs``); ``python -m tripmetrics --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from tripmetrics.session import build_session

MODULES = ["demand_reports", "operations_reports", "context_reports", "spatial_reports", "insight_reports",
           "forecast_jobs", "storage_jobs", "stream_jobs"]


def jobs() -> dict[str, object]:
    """Public functions of the plan modules that take ``(spark, data_dir)``."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"tripmetrics.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not fname.startswith("_") and params == ["spark", "data_dir"]:
                found[f"{name}.{fname}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripmetrics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result to this folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
