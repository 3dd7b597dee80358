"""Command line: run one job over a folder of tables and write its result as Parquet.

    python -m odoframe list
    python -m odoframe fleet_daily_report --tables /data/tables --out /data/out/report

The session comes from ``spark-submit`` settings when present (cluster), or a
local session otherwise; ``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from odoframe.plans import diagnostics, feeds, fleet, listings, panel, rainfall

MODULES = [fleet, feeds, listings, panel, rainfall, diagnostics]


def jobs() -> dict:
    """Every public job function of the plans (a function of spark and tables), by name.

    A name defined in several plans is qualified with its plan, e.g. ``panel.cleaned``.
    """
    found = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables"]:
                found.append((module.__name__.rsplit(".", 1)[-1], name, fn))
    counts = {}
    for _, name, _ in found:
        counts[name] = counts.get(name, 0) + 1
    return {(f"{plan}.{name}" if counts[name] > 1 else name): fn for plan, name, fn in found}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="odoframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--tables", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to (Parquet); prints rows when omitted")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is omitted")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.tables:
        parser.error("give a known job name and --tables (see 'list')")
    from pyspark.sql import SparkSession

    from odoframe.session import local_session

    spark = SparkSession.getActiveSession() or local_session()
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
