"""Run one job from the command line and store its result.

    python -m farebox --list
    python -m farebox monthly_zone_revenue /data/trips --output /data/marts/monthly
    spark-submit --py-files farebox.zip farebox/__main__.py trip_facts /data/trips
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from farebox import jobs


def all_jobs() -> dict[str, Callable]:
    """Public functions of (spark, root) in the modules of :mod:`farebox.jobs`, by name."""
    found = {}
    for module in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        for name, fn in inspect.getmembers(importlib.import_module(module.name), inspect.isfunction):
            own = fn.__module__ == module.name and not name.startswith(("_", "raw_"))
            if own and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farebox", description="Run a farebox job over a folder of trip tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. monthly_zone_revenue")
    parser.add_argument("root", nargs="?", help="folder holding <name>.parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it); default: print a sample")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, job in all_jobs().items():
            doc = job.__doc__ or ""
            print(f"{name}: {doc.strip().splitlines()[0] if doc.strip() else ''}")
        return 0
    if args.job not in all_jobs():
        parser.error(f"unknown job {args.job!r}")
    if not args.root:
        parser.error("the folder of tables is required")
    spark = SparkSession.builder.appName(f"farebox-{args.job}").getOrCreate()
    result = all_jobs()[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
