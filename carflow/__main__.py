"""Command line: list the jobs, or run one over a tables folder.

    python -m carflow list
    python -m carflow run total_cost_messages /data/tables --out /data/out/total_cost
    python -m carflow run brand_year_totals /data/tables --show 20
    python -m carflow run year_cost_report /data/tables --work /data/readers/year_cost

A job's result is written as Parquet to ``--out`` (replacing it), or shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from carflow.plans import batch, market, runs, streams


def jobs() -> dict:
    found = {}
    for module in (batch, streams, runs, market):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m carflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=0, help="show this many rows")
    run.add_argument("--work", help="go on where an earlier run in this folder stopped (jobs that keep a position)")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:42s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'python -m carflow list'", file=sys.stderr)
        return 2
    if args.work and "work" not in inspect.signature(available[args.job]).parameters:
        print(f"{args.job} keeps no position between runs", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from carflow.session import DEFAULT_CONF, build_session

    if args.master:
        spark = build_session(args.master)
    else:
        builder = SparkSession.builder.appName(f"carflow-{args.job}")
        for key, value in DEFAULT_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables_dir, **({"work": args.work} if args.work else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
