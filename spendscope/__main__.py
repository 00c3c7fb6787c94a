"""Run one job from the command line and save its result as Parquet.

    python -m spendscope <job> <source_dir> <output_dir>
    python -m spendscope filter_sku_analysis <source_dir> <output_dir> --department IT --cost-threshold 100
    python -m spendscope streaming_order_ingest <source_dir> <output_dir> --work-dir <dir>
    python -m spendscope --list

The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from spendscope.plans import jobs
from spendscope.streaming import jobs as streaming_jobs


def available() -> dict:
    """Every job taking (spark, source_dir), by name."""
    found = {}
    for module in (jobs, streaming_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            try:
                params = list(inspect.signature(fn).parameters)
            except (TypeError, ValueError):
                continue
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spendscope", description="Run one spendscope job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--department", action="append", dest="departments", help="may be repeated")
    parser.add_argument("--supplier", action="append", dest="suppliers", help="may be repeated")
    parser.add_argument("--cost-threshold", type=float)
    parser.add_argument("--work-dir", help="where a streaming job keeps its progress, so that it can go on later")
    args = parser.parse_args(argv)
    registry = available()
    if args.list:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.source_dir and args.output_dir):
        parser.error("job, source_dir and output_dir are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    names = ("departments", "suppliers", "cost_threshold", "work_dir")
    options = {name: getattr(args, name) for name in names if getattr(args, name) is not None}
    unknown = set(options).difference(inspect.signature(registry[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"spendscope-{args.job}").getOrCreate()
    registry[args.job](spark, args.source_dir, **options).write.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
